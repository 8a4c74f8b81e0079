"""Queries over ``key_log``: logged keys with their source and time of sight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.murmur import hash_hex, murmur3
from strata.functions.sketch import estimate_from_registers_agg
from strata.operators import hashing as ops
from strata.plans.hash_sql import estimate_sql, murmur_sql, rank_sql, strip_sql
from strata.session import materialize, scratch_dir
from strata.sources.sinks import write_delimited, write_report
from strata.sources.tables import read_table

SKETCH_REGISTERS = 1024
QUALITY_BUCKETS = 128


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "key_log")


def murmur_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pos, hash, hash_hex)``: seed-0 fingerprint of every key as written."""
    keys = _keys(spark, tables_dir).select("pos", "key")
    return keys.select("pos", murmur3("key", 0).alias("hash")).withColumn(
        "hash_hex", hash_hex("hash"))


def key_registers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pos, key, hash, j, r)``: the sketch register and rank each key gets."""
    keys = _keys(spark, tables_dir).select("pos", "key")
    return ops.sketch_coordinates(keys, "key", SKETCH_REGISTERS, 0).select("pos", "key", "hash", "j", "r")


def hash_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(bucket, frequency)`` of stripped keys over 128 buckets, empty buckets included."""
    return ops.hash_histogram(_keys(spark, tables_dir), "key", QUALITY_BUCKETS, ops.QUALITY_SEED)


def bucket_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket spread statistics per log source."""
    stats = ops.bucket_quality(_keys(spark, tables_dir), "key", QUALITY_BUCKETS, ops.QUALITY_SEED,
                               by=["source"])
    return stats.select("source", "n_keys", "mean", "stddev", "collisions", "probability")


def bucket_quality_report(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Bucket spread of all keys; also writes the histogram and the report as text.

    Below ``output_dir`` (default: a fresh folder under the checkpoint root)
    ``histogram/`` gets 128 lines ``bucket frequency`` in bucket order and
    ``report/`` gets ``name: value`` lines of the statistics.
    """
    # The histogram has 128 rows; keep it so the two text outputs and the
    # returned statistics do not hash the whole log three times.
    hist = materialize(ops.hash_histogram(_keys(spark, tables_dir), "key", QUALITY_BUCKETS,
                                          ops.QUALITY_SEED))
    stats = ops.bucket_stats(hist)
    out = output_dir or scratch_dir(spark, "bucket-quality")
    write_delimited(hist, f"{out}/histogram", ["bucket", "frequency"], order_by=["bucket"],
                    single_file=True)
    write_report(stats, f"{out}/report")
    return stats


def hll_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(j, register)`` for all 1024 registers over every key."""
    return ops.hll_registers(_keys(spark, tables_dir), "key", SKETCH_REGISTERS, 0, dense=True)


def hll_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(estimate)``: distinct keys estimated from 1024 registers."""
    return ops.hll_distinct(_keys(spark, tables_dir), "key", SKETCH_REGISTERS, 0)


def distinct_keys_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, estimate)`` with one 1024-register sketch per source."""
    return ops.hll_distinct(_keys(spark, tables_dir), "key", SKETCH_REGISTERS, 0, by=["source"])


def daily_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, estimate)`` with one sketch per calendar day of ``seen_at``."""
    keys = _keys(spark, tables_dir).select(F.to_date("seen_at").alias("day"), "key")
    return ops.hll_distinct(keys, "key", SKETCH_REGISTERS, 0, by=["day"])


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, approx_keys)`` from Spark's HyperLogLog++ at 1% relative standard deviation."""
    return ops.approx_distinct(_keys(spark, tables_dir), "key", by=["source"], rsd=0.01)


def sketch_accuracy_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, exact_keys, estimate, rel_error)`` per source.

    One shuffle makes the keys distinct per source; each distinct key is
    then hashed once and feeds both the exact count and its register.
    """
    distinct = _keys(spark, tables_dir).select("source", "key").distinct()
    coords = ops.sketch_coordinates(distinct, "key", SKETCH_REGISTERS, 0)
    regs = coords.groupBy("source", "j").agg(F.max("r").alias("register"),
                                             F.count(F.lit(1)).alias("keys"))
    per = regs.groupBy("source").agg(
        F.sum("keys").cast("long").alias("exact_keys"),
        estimate_from_registers_agg("register", SKETCH_REGISTERS).alias("estimate"))
    return per.select("source", "exact_keys", "estimate",
                      ((F.col("estimate") - F.col("exact_keys")) / F.col("exact_keys")).alias("rel_error"))


def weekly_distinct_keys(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """``(day, estimate)``: distinct keys in the seven days up to each day.

    Writes one 1024-register sketch per day to ``store_dir`` (default: a fresh folder under the checkpoint
    root) and answers from these alone, so the log is read once for all windows.
    """
    keys = _keys(spark, tables_dir).select(F.to_date("seen_at").alias("day"), "key")
    store = f"{store_dir or scratch_dir(spark, 'daily-sketches')}/registers"
    ops.hll_registers(keys, "key", SKETCH_REGISTERS, 0, by=["day"]).write.parquet(store)
    return ops.window_estimates(spark.read.parquet(store), SKETCH_REGISTERS, days=7)


def key_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cohort, week, keys, share)``: how many keys first seen in a week return in later weeks."""
    return ops.weekly_retention(_keys(spark, tables_dir))


APPROX_DISTINCT_KEYS_SQL = """
SELECT source, count(DISTINCT key) AS approx_keys FROM key_log GROUP BY source
"""

_HASH0 = murmur_sql("key", 0)
_QUALITY_HASH = murmur_sql(strip_sql("key"), ops.QUALITY_SEED)
_M = SKETCH_REGISTERS

MURMUR_HASHES_SQL = f"""
SELECT pos, h AS hash, printf('0x%08x', h) AS hash_hex FROM (SELECT pos, {_HASH0} AS h FROM key_log)
"""

KEY_REGISTERS_REPORT_SQL = f"""
SELECT pos, key, h AS hash, CAST(h % {_M} AS INTEGER) AS j, {rank_sql("h")} AS r
FROM (SELECT pos, key, {_HASH0} AS h FROM key_log)
"""

_BUCKETS = f"buckets AS (SELECT source, {_QUALITY_HASH} % {QUALITY_BUCKETS} AS bucket FROM key_log)"

HASH_HISTOGRAM_SQL = f"""
WITH {_BUCKETS}, counts AS (SELECT bucket, count(*) AS frequency FROM buckets GROUP BY bucket)
SELECT r.range AS bucket, coalesce(c.frequency, 0) AS frequency
FROM range({QUALITY_BUCKETS}) r LEFT JOIN counts c ON c.bucket = r.range
"""


def _quality_sql(group: str, with_pairs: bool) -> str:
    keys = f"{group}, " if group else ""
    pairs = "CAST(n * (n - 1) / 2 AS BIGINT) AS key_pairs, " if with_pairs else ""
    return f"""
WITH {_BUCKETS},
per AS (SELECT {keys}bucket, count(*) AS c FROM buckets GROUP BY ALL),
stats AS (SELECT {keys}count(*) AS n, avg(bucket) AS mean, stddev_samp(bucket) AS stddev
          FROM buckets GROUP BY ALL),
coll AS (SELECT {keys}CAST(sum(c * (c - 1) / 2) AS BIGINT) AS collisions FROM per GROUP BY ALL)
SELECT {keys}CAST(n AS BIGINT) AS n_keys, mean, stddev, collisions, {pairs}
       CASE WHEN n >= 2 THEN collisions / (n * (n - 1) / 2) END AS probability
FROM stats {"JOIN coll USING (" + group + ")" if group else ", coll"}
"""


BUCKET_QUALITY_BY_SOURCE_SQL = _quality_sql("source", with_pairs=False)

BUCKET_QUALITY_REPORT_SQL = _quality_sql("", with_pairs=True)

_COORDS = f"coords AS (SELECT source, CAST(seen_at AS DATE) AS day, key, h % {_M} AS j, {rank_sql('h')} AS r FROM (SELECT *, {_HASH0} AS h FROM key_log))"

HLL_REGISTERS_SQL = f"""
WITH {_COORDS}, regs AS (SELECT j, max(r) AS register FROM coords GROUP BY j)
SELECT CAST(g.range AS INTEGER) AS j, CAST(coalesce(regs.register, 0) AS INTEGER) AS register
FROM range({_M}) g LEFT JOIN regs ON regs.j = g.range
"""

HLL_DISTINCT_SQL = f"""
WITH {_COORDS}, regs AS (SELECT j, max(r) AS register FROM coords GROUP BY j)
SELECT {estimate_sql("register", _M)} AS estimate FROM regs
"""

DISTINCT_KEYS_BY_SOURCE_SQL = f"""
WITH {_COORDS}, regs AS (SELECT source, j, max(r) AS register FROM coords GROUP BY source, j)
SELECT source, {estimate_sql("register", _M)} AS estimate FROM regs GROUP BY source
"""

DAILY_DISTINCT_KEYS_SQL = f"""
WITH {_COORDS}, regs AS (SELECT day, j, max(r) AS register FROM coords GROUP BY day, j)
SELECT day, {estimate_sql("register", _M)} AS estimate FROM regs GROUP BY day
"""

SKETCH_ACCURACY_BY_SOURCE_SQL = f"""
WITH {_COORDS}, regs AS (SELECT source, j, max(r) AS register FROM coords GROUP BY source, j),
est AS (SELECT source, {estimate_sql("register", _M)} AS estimate FROM regs GROUP BY source),
exact AS (SELECT source, count(DISTINCT key) AS exact_keys FROM key_log GROUP BY source)
SELECT source, exact_keys, estimate, (estimate - exact_keys) / exact_keys AS rel_error
FROM exact JOIN est USING (source)
"""

WEEKLY_DISTINCT_KEYS_SQL = f"""
WITH {_COORDS},
days AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM coords),
regs AS (SELECT d.day, c.j, max(c.r) AS register FROM days d JOIN coords c ON c.day BETWEEN d.day - 6 AND d.day
         GROUP BY d.day, c.j),
est AS (SELECT day, {estimate_sql("register", _M)} AS estimate FROM regs GROUP BY day)
SELECT day, coalesce(estimate, 0) AS estimate FROM days LEFT JOIN est USING (day)
"""

KEY_RETENTION_REPORT_SQL = """
WITH weeks AS (SELECT DISTINCT key, CAST(date_trunc('week', seen_at) AS DATE) AS week FROM key_log),
firsts AS (SELECT key, min(week) AS cohort FROM weeks GROUP BY key),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort)
SELECT cohort, week, count(*) AS keys, count(*) / any_value(size) AS share
FROM weeks JOIN firsts USING (key) JOIN sizes USING (cohort) GROUP BY cohort, week
"""
