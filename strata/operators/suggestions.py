"""Accounts worth following: those that many of an account's own follows do follow.

Input: ``(line_id, user_id, follows array<string>)`` from ``strata.sources.follow.parse_follow_lines``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.common import ranked
from strata.operators.graph import follow_edges
from strata.session import temporary_tables

PATHS_PER_PART = 1_000_000


def follow_suggestions(parsed: DataFrame, k: int = 3, paths_per_part: int = PATHS_PER_PART) -> DataFrame:
    """``(user_id, rank, suggestion, shared)``: up to ``k`` accounts that each account does not follow yet.

    ``shared`` counts the accounts it follows that follow the suggestion; the largest comes first, ties go
    to the smaller id. Repeats count once and self-follows not at all. Accounts without a suggestion have
    no row. Accounts are counted as numbers that sort as the ids do.
    """
    with temporary_tables(parsed.sparkSession) as written:
        pairs = written(follow_edges(parsed).where("src <> dst").select("src", "dst"))
        ids = pairs.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct()
        accounts = written(ids.orderBy("user_id").withColumn("number", F.monotonically_increasing_id()))
        followers = accounts.select(F.col("user_id").alias("src"), F.col("number").alias("follower"))
        followed = accounts.select(F.col("user_id").alias("dst"), F.col("number").alias("followed"))
        numbered = written(pairs.join(followers, "src").join(followed, "dst").select("follower", "followed")
                           .repartition("follower", "followed").distinct())

        best = ranked(shared_follows(numbered, written, paths_per_part), ["follower"], [F.col("shared").desc(), F.col("followed")], k)
        names = accounts.select(F.col("number").alias("followed"), F.col("user_id").alias("suggestion"))
        return (best.join(accounts.withColumnRenamed("number", "follower"), "follower").join(names, "followed")
                .select("user_id", F.col("rank").cast("int").alias("rank"), "suggestion", "shared").checkpoint())


def shared_follows(numbered: DataFrame, written: Callable[..., DataFrame], paths_per_part: int) -> DataFrame:
    """``(follower, followed, shared)``: two-step paths between accounts that are not linked, counted.

    ``numbered`` holds each ``(follower, followed)`` once. The paths over an account grow with its followers
    times its follows, so there can be many more paths than follows. The number of tasks therefore grows with
    the paths, and each task finds or counts about ``paths_per_part`` of them. The paths over a busy account are
    found in several parts, and those from an account with very many are counted in several shares. All other
    accounts are counted in one task each, so that ranking needs only a few rows per account from it.
    """
    ends = F.array(F.struct(F.col("followed").alias("via"), F.lit(1).alias("came"), F.lit(0).alias("goes")),
                   F.struct(F.col("follower").alias("via"), F.lit(0).alias("came"), F.lit(1).alias("goes")))
    over = written(numbered.select(F.inline(ends)).groupBy("via").agg(F.sum("came").alias("came"), F.sum("goes").alias("goes"))
                   .where("came > 0 AND goes > 0").withColumn("paths", F.col("came") * F.col("goes")))
    total = over.agg(F.sum("paths")).first()[0] or 0
    tasks = max(int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / paths_per_part))

    def split(counted: DataFrame, account: str, parts: str) -> DataFrame:
        large = counted.where(F.col("paths") > paths_per_part)
        return written(large.select(account, F.ceil(F.col("paths") / paths_per_part).cast("int").alias(parts)))

    starting = numbered.withColumnRenamed("followed", "via").join(over, "via").groupBy("follower").agg(F.sum("goes").alias("paths"))
    busy, wide = split(over, "via", "parts"), split(starting, "follower", "shares")
    whole = F.lit(1)

    follows = numbered.join(wide, "follower", "left").select("follower", "followed", F.coalesce("shares", whole).alias("shares"))
    came = follows.withColumnRenamed("followed", "via").join(busy, "via", "left").select(
        "via", F.pmod(F.hash("follower"), F.coalesce("parts", whole)).alias("part"), "follower", "shares")
    goes = numbered.withColumnRenamed("follower", "via").join(busy, "via", "left").select(
        "via", F.explode(F.sequence(F.lit(0), F.coalesce("parts", whole) - 1)).alias("part"), "followed")
    paths = came.repartition(tasks, "via", "part").join(goes.repartition(tasks, "via", "part"), ["via", "part"])
    found = paths.where("follower <> followed").select("follower", "followed", "shares", F.lit(True).alias("new"))
    return (found.union(follows.withColumn("new", F.lit(False)))
            .select("follower", F.pmod(F.hash("followed"), "shares").alias("share"), "followed", "new")
            .repartition(tasks, "follower", "share").groupBy("follower", "share", "followed")
            .agg(F.count(F.lit(1)).alias("shared"), F.bool_and("new").alias("new"))
            .where("new").select("follower", "followed", "shared"))
