"""Hash fingerprints, bucket quality and distinct-count sketches over key columns.

Keys are hashed with seeded MurmurHash3 x86_32 of their UTF-8 bytes
(``strata.functions.murmur``). A null key has a null hash and is left out of
every aggregate.

Bucket histograms and sketch registers are small (m rows per group), and
every aggregate below combines inside each task before its shuffle, so a key
that makes up a third of all rows adds nothing but one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.murmur import hash_hex, murmur3
from strata.functions.sketch import (check_registers, estimate_from_registers_agg,
                                     register_index, register_rank)
from strata.functions.text import strip_whitespace

# Seed used for the bucket-quality measurements.
QUALITY_SEED = 0xEE418B6C


def _key(df: DataFrame, key: str, strip: bool):
    k = F.col(key)
    return strip_whitespace(k) if strip else k


def hash_keys(df: DataFrame, key: str = "key", seed: int = 0, hash_col: str = "hash",
              hex_col: str | None = None, strip: bool = False) -> DataFrame:
    """Add the unsigned 32-bit hash of ``key`` (and optionally its ``0x%08x`` form)."""
    out = df.withColumn(hash_col, murmur3(_key(df, key, strip), seed))
    if hex_col:
        out = out.withColumn(hex_col, hash_hex(hash_col))
    return out


def bucket_counts(df: DataFrame, key: str = "key", m: int = 128, seed: int = QUALITY_SEED,
                  by: Sequence[str] = (), strip: bool = True) -> DataFrame:
    """``(by..., bucket, frequency)`` for the buckets that received keys."""
    check_registers(m)
    h = murmur3(_key(df, key, strip), seed)
    # Null keys are dropped before hashing: a filter on the hash itself would
    # be pushed below the projection and run the hash a second time. For the
    # same reason the bucket is declared non-null (the coalesce never fires),
    # so a join on it infers no null filter over the hash.
    return (df.where(F.col(key).isNotNull())
            .select(*by, F.coalesce(F.pmod(h, F.lit(m)), F.lit(-1).cast("long")).alias("bucket"))
            .groupBy(*by, "bucket").agg(F.count(F.lit(1)).alias("frequency")))


def hash_histogram(df: DataFrame, key: str = "key", m: int = 128, seed: int = QUALITY_SEED,
                   strip: bool = True) -> DataFrame:
    """``(bucket, frequency)`` for every bucket 0..m-1, empty ones with 0.

    The m bucket ids come from ``spark.range(m)``; the join has at most m
    rows on each side.
    """
    counts = bucket_counts(df, key, m, seed, strip=strip)
    spark = df.sparkSession
    buckets = spark.range(m).select(F.col("id").alias("bucket"))
    return (buckets.join(F.broadcast(counts), "bucket", "left")
            .select("bucket", F.coalesce("frequency", F.lit(0).cast("long")).alias("frequency")))


def bucket_stats(hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spread statistics from a histogram ``(by..., bucket, frequency)``.

    Columns: ``by..., n_keys, mean, stddev, collisions, key_pairs,
    probability``. ``mean`` and ``stddev`` (sample) are of the bucket number
    over keys, ``collisions`` sums c(c-1)/2 over buckets, ``key_pairs`` is
    n(n-1)/2. The sums are exact integers (decimal where a long could
    overflow); only the final ratios are floating point.
    """
    b = F.col("bucket").cast("decimal(38,0)")
    c = F.col("frequency").cast("decimal(38,0)")
    agg = hist.groupBy(*by).agg(
        F.sum(c).alias("n"), F.sum(b * c).alias("s1"), F.sum(b * b * c).alias("s2"),
        F.sum(c * (c - 1) / 2).alias("coll"))
    n = F.col("n")
    var_num = (n * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    pairs = (n * (n - 1) / 2)
    return agg.select(
        *by,
        n.cast("long").alias("n_keys"),
        F.try_divide(F.col("s1").cast("double"), n.cast("double")).alias("mean"),
        F.when(n >= 2, F.sqrt(var_num / (n.cast("double") * (n - 1).cast("double")))).alias("stddev"),
        F.col("coll").cast("long").alias("collisions"),
        pairs.cast("long").alias("key_pairs"),
        F.when(n >= 2, F.col("coll").cast("double") / pairs.cast("double")).alias("probability"))


def bucket_quality(df: DataFrame, key: str = "key", m: int = 128, seed: int = QUALITY_SEED,
                   by: Sequence[str] = (), strip: bool = True) -> DataFrame:
    """Bucket spread statistics of the hashed keys, per group of ``by``."""
    return bucket_stats(bucket_counts(df, key, m, seed, by, strip), by)


def sketch_coordinates(df: DataFrame, key: str = "key", m: int = 1024, seed: int = 0) -> DataFrame:
    """Add ``hash``, register ``j`` and rank ``r`` for every row."""
    out = df.withColumn("hash", murmur3(F.col(key), seed))
    return out.withColumn("j", register_index("hash", m)).withColumn("r", register_rank("hash"))


def hll_registers(df: DataFrame, key: str = "key", m: int = 1024, seed: int = 0,
                  by: Sequence[str] = (), dense: bool = False) -> DataFrame:
    """``(by..., j, register)``: the largest rank per register.

    Registers of parts merge by an element-wise max (see ``merge_registers``).
    With ``dense`` (only without ``by``) every j in 0..m-1 has a row, 0 when
    no key fell in it.
    """
    check_registers(m)
    keys = df.select(*by, key).where(F.col(key).isNotNull())
    # j is declared non-null (null keys are gone, the coalesce never fires) so
    # that no null filter on it is pushed down to run the hash twice.
    j = F.coalesce(F.col("j"), F.lit(-1)).alias("j")
    regs = sketch_coordinates(keys, key, m, seed).groupBy(*by, j).agg(F.max("r").alias("register"))
    if dense:
        if by:
            raise ValueError("dense registers are only built without groups")
        all_j = df.sparkSession.range(m).select(F.col("id").cast("int").alias("j"))
        regs = (all_j.join(F.broadcast(regs), "j", "left")
                .select("j", F.coalesce("register", F.lit(0)).cast("int").alias("register")))
    return regs


def merge_registers(*registers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Element-wise maximum of register tables ``(by..., j, register)``."""
    allr = registers[0]
    for r in registers[1:]:
        allr = allr.unionByName(r)
    return allr.groupBy(*by, "j").agg(F.max("register").alias("register"))


def estimate_distinct(registers: DataFrame, m: int = 1024, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., estimate)`` from sparse or dense register rows."""
    return registers.groupBy(*by).agg(estimate_from_registers_agg("register", m).alias("estimate"))


def hll_distinct(df: DataFrame, key: str = "key", m: int = 1024, seed: int = 0,
                 by: Sequence[str] = ()) -> DataFrame:
    """``(by..., estimate)``: distinct-count estimate of ``key`` per group."""
    return estimate_distinct(hll_registers(df, key, m, seed, by), m, by)


def exact_distinct(df: DataFrame, key: str = "key", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., exact_keys)``: exact distinct count (two aggregations, no per-group collection)."""
    return (df.where(F.col(key).isNotNull()).select(*by, key).distinct()
            .groupBy(*by).agg(F.count(F.lit(1)).alias("exact_keys")))


def approx_distinct(df: DataFrame, key: str = "key", by: Sequence[str] = (),
                    rsd: float = 0.01) -> DataFrame:
    """``(by..., approx_keys)`` with Spark's HyperLogLog++ at relative standard deviation ``rsd``."""
    return df.groupBy(*by).agg(F.approx_count_distinct(key, rsd).alias("approx_keys"))


def window_estimates(registers: DataFrame, m: int = 1024, days: int = 7) -> DataFrame:
    """``(day, estimate)``: distinct keys of each day and the ``days - 1`` before it, from daily registers.

    Input: ``(day, j, register)``. Each register counts for the windows of the next ``days`` days; the
    windows overlap, so registers are merged by maximum, not added. Every calendar day between the first
    and the last has a row, also those without keys.
    """
    ends = F.sequence(F.col("day"), F.date_add("day", days - 1))
    merged = registers.select(F.explode(ends).alias("day"), "j", "register").groupBy("day", "j").agg(
        F.max("register").alias("register"))
    span = registers.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return (calendar.join(estimate_distinct(merged, m, ["day"]), "day", "left")
            .select("day", F.coalesce("estimate", F.lit(0.0)).alias("estimate")))


def weekly_retention(keys: DataFrame, key: str = "key", seen: str = "seen_at") -> DataFrame:
    """``(cohort, week, keys, share)``: how many of the keys first seen in one week were seen in another.

    Weeks start on Monday and are named by that date. A key costs one row per task before the shuffle,
    however often it was logged, and holds no more weeks than the log has.
    """
    week = F.to_date(F.date_trunc("week", seen))
    weeks = keys.where(F.col(key).isNotNull() & F.col(seen).isNotNull()).groupBy(key).agg(F.collect_set(week).alias("weeks"))
    cohorts = (weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
               .groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("keys")))
    size = F.max("keys").over(Window.partitionBy("cohort"))
    return cohorts.select("cohort", "week", "keys", (F.col("keys") / size).alias("share"))
