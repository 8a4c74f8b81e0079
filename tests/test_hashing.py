"""MurmurHash3 fingerprints, bucket statistics and distinct-count sketches."""

from __future__ import annotations

import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.functions.murmur import murmur3, murmur3_bytes
from strata.functions.sketch import python_estimate, register_index, register_rank
from strata.functions.text import WHITESPACE_CHARS
from strata.operators import hashing
from strata.plans import keys as key_plans
from tests.scalar_hash import murmur3_32

STANDARD_VECTORS = [
    ("", 0, 0x00000000),
    ("", 1, 0x514E28B7),
    ("", 0xFFFFFFFF, 0x81F16F39),
    ("test", 0, 0xBA6BD213),
    ("test", 0x9747B28C, 0x704B81DC),
    ("ab", 0x9747B28C, 0x74875592),
    ("Hello, world!", 0, 0xC0363E43),
    ("The quick brown fox jumps over the lazy dog", 0, 0x2E4FF723),
    ("\u03c0" * 8, 0x9747B28C, 0xD58063C1),
]


@pytest.mark.parametrize("key,seed,expected", STANDARD_VECTORS)
def test_standard_vectors_in_spark(spark, key, seed, expected):
    df = spark.createDataFrame([(key,)], "key string")
    assert df.select(murmur3("key", seed)).first()[0] == expected


def test_kernel_matches_scalar_hash_on_random_keys():
    rng = random.Random(7)
    alphabet = "abcXYZ \t\u00e9\u03c0\u6f22\U0001f600\u200b"
    for _ in range(2000):
        key = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))).encode()
        seed = rng.randint(0, 0xFFFFFFFF)
        assert murmur3_bytes(key, seed) == murmur3_32(key, seed)


def test_lengths_zero_to_eight_null_and_negative_seed(spark):
    rows = [("abcdefgh"[:n],) for n in range(9)] + [(None,)]
    df = spark.createDataFrame(rows, "key string")
    got = df.select("key", murmur3("key", -1).alias("h")).collect()
    for r in got:
        if r.key is None:
            assert r.h is None
        else:
            assert r.h == murmur3_32(r.key.encode(), 0xFFFFFFFF)


def test_murmur_hashes_match_scalar_hash(spark, sf001):
    got = key_plans.murmur_hashes(spark, sf001).collect()
    keys = dict(spark.read.parquet(f"{sf001}/key_log.parquet").select("pos", "key").collect())
    assert len(got) == len(keys)
    for r in got:
        h = murmur3_32(keys[r.pos].encode("utf-8"), 0)
        assert r.hash == h and r.hash_hex == f"0x{h:08x}"


def test_register_index_and_rank(spark):
    df = spark.createDataFrame([(0x70FFEC73,), (1,), (0,), (0xFFFFFFFF,), (0x80000000,)], "h long")
    got = df.select(register_index("h", 1024).alias("j"), register_rank("h").alias("r")).collect()
    assert [(r.j, r.r) for r in got] == [(115, 2), (1, 32), (0, 0), (1023, 1), (0, 1)]


def test_register_count_must_be_power_of_two(spark):
    df = spark.createDataFrame([("a",)], "key string")
    with pytest.raises(ValueError):
        hashing.hll_registers(df, "key", m=3)
    one = hashing.hll_registers(df, "key", m=1, dense=True).collect()
    assert [r.j for r in one] == [0]


def _python_registers(keys, m=1024, seed=0):
    regs = [0] * m
    for k in keys:
        h = murmur3_32(k.encode("utf-8"), seed)
        r = 0 if h == 0 else 33 - h.bit_length()
        regs[h & (m - 1)] = max(regs[h & (m - 1)], r)
    return regs


def test_registers_and_estimate_match_brute_force(spark, sf001):
    keys = [r.key for r in spark.read.parquet(f"{sf001}/key_log.parquet").select("key").collect()]
    expected = _python_registers(keys)
    got = {r.j: r.register for r in key_plans.hll_registers(spark, sf001).collect()}
    assert [got[j] for j in range(1024)] == expected
    est = key_plans.hll_distinct(spark, sf001).first().estimate
    assert est == pytest.approx(python_estimate(expected), rel=1e-12)


def test_registers_merge_by_maximum(spark, sf001):
    log = spark.read.parquet(f"{sf001}/key_log.parquet")
    whole = hashing.hll_registers(log, "key")
    parts = [hashing.hll_registers(log.where(F.col("source") == s), "key")
             for s in ["web", "app", "api", "batch", "kiosk"]]
    merged = hashing.merge_registers(*parts)
    assert sorted(whole.collect()) == sorted(merged.collect())


def test_estimate_small_range_and_empty(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "key string")
    est = hashing.hll_distinct(df, "key").first().estimate
    regs = _python_registers(["a", "b"])
    assert est == pytest.approx(python_estimate(regs))
    assert est == pytest.approx(2.0, rel=0.01)


def _stripped(k):
    return k.strip(WHITESPACE_CHARS)


def test_bucket_quality_matches_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/key_log.parquet").select("key", "source").collect()
    for source in ["web", "kiosk"]:
        buckets = [murmur3_32(_stripped(r.key).encode(), hashing.QUALITY_SEED) % 128
                   for r in rows if r.source == source]
        n = len(buckets)
        mean = sum(buckets) / n
        sd = math.sqrt(sum((b - mean) ** 2 for b in buckets) / (n - 1))
        counts = [buckets.count(b) for b in range(128)]
        coll = sum(c * (c - 1) // 2 for c in counts)
        got = [r for r in key_plans.bucket_quality_by_source(spark, sf001).collect() if r.source == source][0]
        assert got.n_keys == n and got.collisions == coll
        assert got.mean == pytest.approx(mean, rel=1e-12)
        assert got.stddev == pytest.approx(sd, rel=1e-12)
        assert got.probability == pytest.approx(coll / (n * (n - 1) / 2), rel=1e-12)


def test_histogram_keeps_empty_buckets_and_sums_to_rows(spark, sf001):
    hist = key_plans.hash_histogram(spark, sf001).collect()
    assert sorted(r.bucket for r in hist) == list(range(128))
    total = spark.read.parquet(f"{sf001}/key_log.parquet").count()
    assert sum(r.frequency for r in hist) == total
    one = spark.createDataFrame([(" x ",)], "key string")
    small = hashing.hash_histogram(one, "key").collect()
    assert sum(1 for r in small if r.frequency == 0) == 127


def test_recorded_histogram_statistics(spark):
    """Statistics of a known histogram: mean and sample deviation of buckets, collisions."""
    freqs = [(b, 3000 + (b * 37) % 500) for b in range(128)]
    hist = spark.createDataFrame(freqs, "bucket long, frequency long")
    got = hashing.bucket_stats(hist).first()
    n = sum(f for _, f in freqs)
    mean = sum(b * f for b, f in freqs) / n
    var = sum(f * (b - mean) ** 2 for b, f in freqs) / (n - 1)
    assert got.n_keys == n
    assert got.mean == pytest.approx(mean, rel=1e-12)
    assert got.stddev == pytest.approx(math.sqrt(var), rel=1e-12)
    assert got.collisions == sum(f * (f - 1) // 2 for _, f in freqs)
    assert got.key_pairs == n * (n - 1) // 2


def test_single_key_statistics_are_null_where_undefined(spark):
    one = spark.createDataFrame([("k",)], "key string")
    got = hashing.bucket_quality(one, "key").first()
    assert got.n_keys == 1 and got.stddev is None and got.probability is None and got.collisions == 0


def test_approx_distinct_within_bound(spark, sf001):
    exact = dict(duckdb.sql(
        f"SELECT source, count(DISTINCT key) FROM '{sf001}/key_log.parquet' GROUP BY 1").fetchall())
    for r in key_plans.approx_distinct_keys(spark, sf001).collect():
        assert abs(r.approx_keys - exact[r.source]) <= 0.05 * exact[r.source]


def test_sketch_accuracy_reports_exact_counts(spark, sf001):
    exact = dict(duckdb.sql(
        f"SELECT source, count(DISTINCT key) FROM '{sf001}/key_log.parquet' GROUP BY 1").fetchall())
    est = {r.source: r.estimate for r in key_plans.distinct_keys_by_source(spark, sf001).collect()}
    for r in key_plans.sketch_accuracy_by_source(spark, sf001).collect():
        assert r.exact_keys == exact[r.source]
        assert r.estimate == pytest.approx(est[r.source], rel=1e-12)
        assert r.rel_error == pytest.approx((r.estimate - r.exact_keys) / r.exact_keys)


def test_daily_sketches_put_late_rows_on_their_own_day(spark, sf001):
    log = spark.read.parquet(f"{sf001}/key_log.parquet")
    days = {r.day: r.estimate for r in key_plans.daily_distinct_keys(spark, sf001).collect()}
    for day, keys in (log.groupBy(F.to_date("seen_at").alias("day"))
                      .agg(F.collect_list("key").alias("keys")).limit(5).collect()):
        assert days[day] == pytest.approx(python_estimate(_python_registers(keys)), rel=1e-12)


def test_key_registers_report(spark, sf001):
    got = key_plans.key_registers_report(spark, sf001).limit(500).collect()
    for r in got:
        h = murmur3_32(r.key.encode(), 0)
        assert (r.hash, r.j, r.r) == (h, h % 1024, 0 if h == 0 else 33 - h.bit_length())


def _corpus_vocabulary(spark, tables):
    rows = spark.read.parquet(f"{tables}/corpus_files.parquet").select("path", "text").collect()
    vocab = set()
    for r in rows:
        if r.path.endswith(".txt"):
            vocab.update(r.text.split())
    return vocab


def test_corpus_distinct_words_match_brute_force(spark, sf001):
    from strata.plans import corpus as corpus_plans
    vocab = _corpus_vocabulary(spark, sf001)
    got = corpus_plans.corpus_distinct_words(spark, sf001).first()
    assert got.distinct_words == len(vocab)
    assert got.estimate == pytest.approx(python_estimate(_python_registers(vocab)), rel=1e-12)


def test_vocabulary_bucket_quality_matches_brute_force(spark, sf001):
    from strata.plans import corpus as corpus_plans
    buckets = [murmur3_32(w.encode(), hashing.QUALITY_SEED) % 128 for w in _corpus_vocabulary(spark, sf001)]
    n = len(buckets)
    mean = sum(buckets) / n
    counts = [buckets.count(b) for b in range(128)]
    coll = sum(c * (c - 1) // 2 for c in counts)
    got = corpus_plans.vocabulary_bucket_quality(spark, sf001).first()
    assert (got.n_keys, got.collisions) == (n, coll)
    assert got.mean == pytest.approx(mean, rel=1e-12)
    assert got.stddev == pytest.approx(math.sqrt(sum((b - mean) ** 2 for b in buckets) / (n - 1)), rel=1e-12)
    assert got.probability == pytest.approx(coll / (n * (n - 1) / 2), rel=1e-12)


def test_bucket_quality_report_writes_histogram_and_report(spark, sf001, tmp_folder):
    import os
    keys = [r.key for r in spark.read.parquet(f"{sf001}/key_log.parquet").select("key").collect()]
    buckets = [murmur3_32(_stripped(k).encode(), hashing.QUALITY_SEED) % 128 for k in keys]
    counts = [buckets.count(b) for b in range(128)]
    out = f"{tmp_folder}/quality"
    stats = key_plans.bucket_quality_report(spark, sf001, output_dir=out).first()
    assert stats.n_keys == len(keys) and stats.collisions == sum(c * (c - 1) // 2 for c in counts)
    assert stats.key_pairs == len(keys) * (len(keys) - 1) // 2

    def lines(folder):
        part = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
        text = "".join(open(os.path.join(folder, p)).read() for p in part)
        return text.splitlines()

    assert lines(f"{out}/histogram") == [f"{b} {c}" for b, c in enumerate(counts)]
    report = lines(f"{out}/report")
    assert [line.split(": ")[0] for line in report] == [
        "n_keys", "mean", "stddev", "collisions", "key_pairs", "probability"]
    assert report[0] == f"n_keys: {len(keys)}"
