"""Follow-graph degree statistics over parsed adjacency rows.

Input: ``(line_id, user_id, follows array<string>)`` from
``strata.sources.follow.parse_follow_lines``. Ids are compared as strings.
Every line, repeated line, repeated target and self-follow counts.

In-degrees are one ``groupBy`` over one row per listed user and per target
occurrence, taken in a single pass; Spark counts inside each task before the
shuffle, so an account followed by a large share of all edges costs one row
per task, not one per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.common import top_k


def out_degrees(parsed: DataFrame) -> DataFrame:
    """``(line_id, user_id, degree)``: the number of targets on each line; no shuffle."""
    return parsed.select("line_id", "user_id", F.size("follows").cast("long").alias("degree"))


def follow_edges(parsed: DataFrame) -> DataFrame:
    """``(line_id, pos, src, dst)``: one directed edge per listed target, position from 0."""
    return (parsed.select("line_id", F.col("user_id").alias("src"),
                          F.posexplode_outer("follows").alias("pos", "dst"))
            .where(F.col("dst").isNotNull())
            .select("line_id", F.col("pos").cast("int"), "src", "dst"))


def id_occurrences(parsed: DataFrame) -> DataFrame:
    """``(user_id, is_edge)``: every line's user (false) and each target it lists (true).

    One pass over the lines: the user id is put in front of the targets and
    the array exploded with positions, so position 0 is the listed user.
    ``posexplode_outer`` avoids an inferred filter that would re-evaluate the
    parse; the array is never empty, so it adds no null rows.
    """
    ids = F.concat(F.array(F.col("user_id")), F.col("follows"))
    return parsed.select(F.posexplode_outer(ids).alias("pos", "user_id")).select(
        "user_id", (F.col("pos") > 0).alias("is_edge"))


def in_degrees(parsed: DataFrame, include_zero: bool = True) -> DataFrame:
    """``(user_id, degree)`` for every id seen as a user or a target, 0 if never followed.

    With ``include_zero=False`` only followed ids (degree at least 1) are kept.
    """
    if not include_zero:
        return (parsed.select(F.explode_outer("follows").alias("user_id"))
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("degree")))
    return id_occurrences(parsed).groupBy("user_id").agg(
        F.count_if("is_edge").alias("degree"))


def top_followed(parsed: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, user_id, degree)``: the k most-followed ids, ties to the smaller id."""
    followed = in_degrees(parsed, include_zero=False)
    return top_k(followed, [F.col("degree").desc(), F.col("user_id").asc()], k).select(
        F.col("rank").cast("int"), "user_id", "degree")


def in_degree_distribution(parsed: DataFrame) -> DataFrame:
    """``(degree, accounts)``: how many distinct ids have each follower count, zero included."""
    return in_degrees(parsed).groupBy("degree").agg(F.count(F.lit(1)).alias("accounts"))


def out_degree_distribution(parsed: DataFrame) -> DataFrame:
    """``(degree, lines)``: how many well-formed lines list each number of targets."""
    return out_degrees(parsed).groupBy("degree").agg(F.count(F.lit(1)).alias("lines"))


def _arg_max(id_col: str, degree_col: str):
    """Aggregate: the id with the largest degree, ties to the smallest id."""
    best = F.min(F.struct((-F.col(degree_col)).alias("neg"), F.col(id_col).alias("id")))
    return best


def out_degree_report(parsed: DataFrame) -> DataFrame:
    """``(max_id, max_degree, avg_degree, zero_count)`` over well-formed lines, in one pass."""
    deg = out_degrees(parsed)
    r = deg.agg(_arg_max("user_id", "degree").alias("best"),
                F.avg("degree").alias("avg_degree"),
                F.count_if(F.col("degree") == 0).alias("zero_count"))
    return r.select(F.col("best.id").alias("max_id"), (-F.col("best.neg")).alias("max_degree"),
                    "avg_degree", F.col("zero_count").cast("long"))


def in_degree_report(parsed: DataFrame) -> DataFrame:
    """``(max_id, max_degree, avg_degree, zero_count)`` over every distinct id seen."""
    deg = in_degrees(parsed)
    r = deg.agg(_arg_max("user_id", "degree").alias("best"),
                F.sum("degree").alias("edges"), F.count(F.lit(1)).alias("ids"),
                F.count_if(F.col("degree") == 0).alias("zero_count"))
    return r.select(F.col("best.id").alias("max_id"), (-F.col("best.neg")).alias("max_degree"),
                    F.try_divide(F.col("edges").cast("double"), F.col("ids")).alias("avg_degree"),
                    F.col("zero_count").cast("long"))


def in_degree_report_listed(parsed: DataFrame) -> DataFrame:
    """Follower statistics with input lines as the population.

    ``avg_degree`` divides all target occurrences by the number of
    well-formed lines; ``zero_count`` is lines minus distinct followed ids
    (negative when users have several lines); ``listed_zero_count`` is the
    true number of distinct listed users nobody follows. One shuffle by id
    gives each id its follower count and its number of lines.
    """
    per_id = id_occurrences(parsed).groupBy("user_id").agg(
        F.count_if("is_edge").alias("degree"), F.count_if(~F.col("is_edge")).alias("lines"))
    r = per_id.agg(
        F.min(F.when(F.col("degree") > 0, F.struct((-F.col("degree")).alias("neg"),
                                                   F.col("user_id").alias("id")))).alias("best"),
        F.sum("degree").alias("edges"), F.sum("lines").alias("lines"),
        F.count_if(F.col("degree") > 0).alias("followed"),
        F.count_if((F.col("lines") > 0) & (F.col("degree") == 0)).alias("listed_zero"))
    return r.select(
        F.col("best.id").alias("max_id"), (-F.col("best.neg")).alias("max_degree"),
        F.try_divide(F.col("edges").cast("double"), F.col("lines")).alias("avg_degree"),
        (F.coalesce(F.col("lines"), F.lit(0)) - F.col("followed")).cast("long").alias("zero_count"),
        F.col("listed_zero").cast("long").alias("listed_zero_count"))
