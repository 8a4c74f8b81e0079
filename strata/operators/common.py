"""Helpers shared by the jobs: spreading work, ranking, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame over more tasks when its scan yields too few.

    A small file with heavy rows (whole texts, say) is read as one partition,
    which would put all the per-row work on one core. Large inputs already
    have enough partitions and are left untouched, so no shuffle is added;
    streams are left as they are.
    """
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def ranked(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
           rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows per group of ``by`` in ``order``, numbered from 1.

    Spark plans this as a per-partition group limit before the shuffle, so at
    most k rows per group and task are exchanged.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k numbered from 1: each task keeps its own top k, then one task merges.

    ``orderBy().limit()`` becomes a TakeOrderedAndProject, so only k rows per
    task reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def positive_fraction(value: str) -> Column:
    """Aggregate: the share of non-null values above zero (null when there is none)."""
    v = F.col(value)
    return F.avg(F.when(v.isNotNull(), (v > 0).cast("double")))


FIVE_NUMBER_SECTIONS = ("min", "q1", "median", "q3", "max")
FIVE_NUMBER_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


def ranked_values(df: DataFrame, value: str) -> DataFrame:
    """Non-null values with their 0-based rank in ascending order: ``(rank, value)``.

    The values are sorted over all tasks and written once: the counts of the sorted parts and the
    ranks have to come from the same parts. A running sum over one row per part then gives each part
    its first rank.
    """
    checkpoint_root(df.sparkSession)
    srt = (df.select(F.col(value).alias("v")).where(F.col("v").isNotNull()).orderBy("v")
           .withColumn("_part", F.spark_partition_id())
           .withColumn("_mono", F.monotonically_increasing_id())).checkpoint(eager=True)
    parts = srt.groupBy("_part").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (srt.join(starts.select("_part", "_first", "_start"), "_part")
            .select((F.col("_start") + F.col("_mono") - F.col("_first")).alias("rank"),
                    F.col("v").alias("value")))


def exact_quantiles(df: DataFrame, value: str, probs=FIVE_NUMBER_PROBS) -> DataFrame:
    """``(_i, value)``: exact quantiles, interpolated linearly at position p(n - 1).

    Picks the two order statistics around each position from ``ranked_values`` and interpolates.
    With no value every quantile is null.
    """
    ranks = ranked_values(df, value)
    n = ranks.count()
    around = []
    for p in probs:
        position = p * max(n - 1, 0)
        low = int(position)
        around.append((low, min(low + 1, max(n - 1, 0)), position - low))
    wanted = sorted({rank for low, high, _ in around for rank in (low, high)})
    picked = ranks.where(F.col("rank").isin(wanted)).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def between(low: int, high: int, part: float) -> Column:
        below, above = (F.try_element_at("at", F.lit(rank).cast("long")) for rank in (low, high))
        return below + (above - below) * F.lit(part)

    return picked.select(F.posexplode(F.array(*[between(*place) for place in around])).alias("_i", "value"))


def five_number_summary(df: DataFrame, value: str) -> DataFrame:
    """Exact min, quartiles, median and max of a column as ``(section, value)`` rows.

    Quantiles interpolate linearly between order statistics at p(n-1).
    """
    q = exact_quantiles(df, value)
    names = F.array(*[F.lit(s) for s in FIVE_NUMBER_SECTIONS])
    return q.select(F.element_at(names, F.col("_i") + 1).alias("section"), "value")
