"""What travels along a follow graph in rounds: influence scores and the audience of posts.

Input: ``(line_id, user_id, follows array<string>)`` from ``strata.sources.follow.parse_follow_lines``.
In every round each account hands something to the accounts it follows: a share of its own score, or a
sketch of the accounts that it can pass posts on to. The links stay where they are, in buckets by the
account that hands out; only scores or sketches move. An account that follows very many others has its
links in several parts, so that no task holds them all.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.graph import follow_edges
from strata.session import temporary_tables

LINKS_PER_PART = 100_000


def linked_accounts(parsed: DataFrame, written: Callable[..., DataFrame], links_per_part: int,
                    name: str = "user_id") -> tuple[DataFrame, DataFrame]:
    """``links(sender, part, receiver, share)`` and ``accounts(id, user_id, degree, parts)``, as ``written`` tables.

    Links name accounts by ``name``: their ``user_id``, or the number ``id``, which takes less room in every round.
    Repeated targets are one link with a larger ``share`` of the sender's targets. ``degree`` is 0 for
    accounts that follow nobody, ``parts`` the number of parts that an account's links lie in.
    """
    follows = written(follow_edges(parsed).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times")))
    ends = F.array(F.struct(F.col("src").alias("user_id"), F.col("times").alias("degree"), F.lit(1).alias("links")),
                   F.struct(F.col("dst").alias("user_id"), F.lit(0).cast("long").alias("degree"), F.lit(0).alias("links")))
    silent = parsed.select("user_id", F.lit(0).cast("long").alias("degree"), F.lit(0).alias("links"))
    accounts = written(follows.select(F.inline(ends)).union(silent).groupBy("user_id").agg(
        F.sum("degree").alias("degree"), F.ceil(F.sum("links") / links_per_part).cast("int").alias("parts"))
        .withColumn("id", F.monotonically_increasing_id()))
    links = follows.join(accounts, F.col("src") == F.col("user_id")).select(
        F.col(name).alias("sender"), F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"),
        F.col("dst").alias("receiver"), (F.col("times") / F.col("degree")).alias("share"))
    if name != "user_id":
        named = accounts.select(F.col("user_id").alias("receiver"), F.col(name).alias("named"))
        links = links.join(named, "receiver").select("sender", "part", F.col("named").alias("receiver"), "share")
    return written(links, "sender", "part"), accounts


def handed_out(links: DataFrame, accounts: DataFrame, what: str, name: str = "user_id") -> DataFrame:
    """``links`` with the column ``what`` of their senders."""
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    sent = accounts.where(F.col("parts") > 0).select(
        F.col(name).alias("sender"), F.explode(parts).alias("part"), what)
    return links.join(sent, ["sender", "part"])


def still_to_move(largest: float, total: float, least: float, damping: float) -> float:
    """The most that all later rounds together can move a score, relative to itself.

    ``largest`` is the largest relative move of the last round, ``total`` the sum of all its moves and
    ``least`` a lower bound of the scores. Relative moves never grow, and their sum shrinks by ``damping``
    in every round, so from some round on the sum limits each single move.
    """
    if not largest:
        return 0.0
    rounds = max(0.0, math.log(total / (largest * least)) / -math.log(damping))
    return largest * (rounds + 1 / (1 - damping))


def influence_scores(parsed: DataFrame, damping: float = 0.85, tolerance: float = 8e-4,
                     links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``(user_id, score)``: how influential each account is; the scores sum to 1.

    A follower hands on ``damping`` of its score, in equal parts to all its targets; accounts that
    follow nobody hand it to everyone, and the rest is dealt out evenly. Every line, repeat and
    self-follow counts. No score is further than ``tolerance``, relative to itself, from the solution
    of these equations (see ``still_to_move``). No lines give no rows.
    """
    if not 0 < damping < 1 or not tolerance > 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    with temporary_tables(parsed.sparkSession) as written:
        links, accounts = linked_accounts(parsed, written, links_per_part, "id")
        n = accounts.count()
        if not n:
            return accounts.select("user_id", F.lit(0.0).alias("score")).checkpoint()
        move = F.abs(F.col("score") - F.col("before"))
        silent = F.coalesce(F.sum(F.when(F.col("degree") == 0, F.col("score"))), F.lit(0.0))
        scores = accounts.select("id", "degree", "parts", F.lit(1 / n).alias("score"))
        spare, left = scores.agg(silent).first()[0], math.inf
        while left > tolerance:
            gains = handed_out(links, scores, "score", "id").groupBy(F.col("receiver").alias("id")).agg(
                F.sum(F.col("share") * F.col("score")).alias("gain"))
            gain = F.coalesce("gain", F.lit(0.0))
            scores = written(scores.withColumnRenamed("score", "before").join(gains, "id", "left").select(
                "id", "degree", "parts", "before", (F.lit((1 - damping) / n) + damping * (gain + F.lit(spare / n))).alias("score")))
            spare, largest, total = scores.agg(silent, F.max(move / F.col("score")), F.sum(move)).first()
            scores, left = scores.drop("before"), still_to_move(largest, total, (1 - damping) / n, damping)
        return accounts.join(scores, "id").select("user_id", "score").checkpoint()


def audience_sizes(parsed: DataFrame, hops: int = 3, precision: int = 11,
                   links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``(user_id, reach)``: how many accounts can see an account's posts after ``hops`` steps to followers.

    The account itself counts. Audiences overlap, so they are kept as mergeable HyperLogLog sketches of
    ``2 ** precision`` registers (a standard error of 2.3% with 11): an account's audience is the union of
    its own and its followers' audiences of one step less. Repeats and self-follows change nothing.
    """
    with temporary_tables(parsed.sparkSession) as written:
        links, accounts = linked_accounts(parsed, written, links_per_part)
        sketches = accounts.groupBy("user_id", "parts").agg(F.hll_sketch_agg("user_id", precision).alias("sketch"))
        for _ in range(hops):
            passed = handed_out(links, sketches, "sketch").select(
                F.col("receiver").alias("user_id"), F.lit(None).cast("int").alias("parts"), "sketch")
            sketches = written(passed.union(sketches.select("user_id", "parts", "sketch")).groupBy("user_id")
                               .agg(F.max("parts").alias("parts"), F.hll_union_agg("sketch").alias("sketch")))
        return sketches.select("user_id", F.hll_sketch_estimate("sketch").cast("double").alias("reach")).checkpoint()
