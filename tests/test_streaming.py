"""Streaming jobs: stop, restart and replay give the batch answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.sketch import python_estimate
from strata.operators import graph, hashing, words
from strata.sources.follow import parse_follow_lines
from strata.streaming import jobs
from strata.streaming.sink import BatchLog, latest_per_key, read_log


def test_word_counts_survive_restart(spark, tmp_folder):
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    rows = [(f"d/{i}.txt", dt.datetime(2023, 1, 1 + i), f"w{i % 3} common w{i}") for i in range(8)]
    rows.append(("d/skip.md", dt.datetime(2023, 2, 1), "not counted"))
    df = spark.createDataFrame(rows, jobs.CORPUS_SCHEMA)
    df.where(F.col("modified") >= dt.datetime(2023, 1, 5)).write.mode("append").parquet(landing)
    jobs.run_word_counts(spark, landing, state, max_files_per_trigger=1)
    # Earlier files arrive after later ones and still count; nothing is counted twice.
    df.where(F.col("modified") < dt.datetime(2023, 1, 5)).write.mode("append").parquet(landing)
    jobs.run_word_counts(spark, landing, state, max_files_per_trigger=1)
    jobs.run_word_counts(spark, landing, state)
    batch = words.word_counts(words.counted_files(df))
    assert sorted(jobs.word_count_result(spark, state).collect()) == sorted(batch.collect())


def test_replayed_batch_overwrites_its_log_entry(spark, tmp_folder):
    log = BatchLog(f"{tmp_folder}/log")
    one = spark.createDataFrame([("a", 1)], "word string, count long")
    log(one, 0)
    log(spark.createDataFrame([("a", 3), ("b", 1)], "word string, count long"), 1)
    log(spark.createDataFrame([("a", 3), ("b", 1)], "word string, count long"), 1)
    cur = latest_per_key(read_log(spark, f"{tmp_folder}/log", jobs.WORD_COUNT_LOG), ["word"], ["count"])
    assert sorted(cur.collect()) == [("a", 3), ("b", 1)]


def test_in_degrees_stream_quarantines_malformed_lines(spark, tmp_folder):
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    lines = spark.createDataFrame([(1, "1: 2 3"), (2, "bad"), (3, "2: 3 3"), (4, "4:")],
                                  jobs.FOLLOW_SCHEMA)
    lines.where("line_id <= 2").write.mode("append").parquet(landing)
    jobs.run_in_degrees(spark, landing, state)
    lines.where("line_id > 2").write.mode("append").parquet(landing)
    jobs.run_in_degrees(spark, landing, state)
    parsed, _ = parse_follow_lines(lines)
    assert sorted(jobs.in_degrees_result(spark, state).collect()) == sorted(
        graph.in_degrees(parsed).collect())
    assert [tuple(r) for r in jobs.quarantined_lines(spark, state).collect()] == [(2, "bad")]


def test_hourly_means_stream(spark, tmp_folder):
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    schema = "hr int, cnt long"
    hours = spark.createDataFrame([(1, 10), (1, None), (2, 4), (1, 20), (3, None)], schema)
    hours.write.mode("append").parquet(landing)
    jobs.run_hourly_means(spark, landing, state, hours.schema)
    got = {r.hr: (r.rows, r.avg_hourly) for r in jobs.hourly_means_result(spark, state).collect()}
    assert got == {1: (3, 15.0), 2: (1, 4.0), 3: (1, None)}


def test_daily_sketches_accept_late_rows(spark, tmp_folder):
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    t0 = dt.datetime(2024, 1, 1, 23, 30)
    early = [(i, f"k{i}", "web", t0 + dt.timedelta(hours=i)) for i in range(60)]
    # Rows two days behind the latest event time still reach their own day.
    late = [(100 + i, f"late{i}", "app", t0 + dt.timedelta(hours=59 - 48 + i)) for i in range(5)]
    df = spark.createDataFrame(early + late, jobs.KEY_LOG_SCHEMA)
    df.where("pos < 100").write.mode("append").parquet(landing)
    jobs.run_daily_key_sketches(spark, landing, state)
    df.where("pos >= 100").write.mode("append").parquet(landing)
    jobs.run_daily_key_sketches(spark, landing, state)
    got = {r.day: r.estimate for r in jobs.daily_key_estimates(spark, state).collect()}
    batch = hashing.hll_distinct(df.select(F.to_date("seen_at").alias("day"), "key"), "key", by=["day"])
    assert got == {r.day: r.estimate for r in batch.collect()}
    per_day = {}
    for _, key, _, ts in early + late:
        per_day.setdefault(ts.date(), set()).add(key)
    regs = jobs.daily_key_registers(spark, state)
    for day, keys in per_day.items():
        m = {r.j: r.register for r in regs.where(F.col("day") == day).collect()}
        full = [m.get(j, 0) for j in range(1024)]
        assert got[day] == python_estimate(full)


def test_files_with_old_modification_times_still_count(spark, tmp_folder):
    import os

    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    lines = spark.createDataFrame([(1, "1: 2"), (2, "2: 1")], jobs.FOLLOW_SCHEMA)
    lines.where("line_id = 1").write.mode("append").parquet(landing)
    jobs.run_in_degrees(spark, landing, state)
    before = set(os.listdir(landing))
    lines.where("line_id = 2").write.mode("append").parquet(landing)
    for name in set(os.listdir(landing)) - before:
        os.utime(os.path.join(landing, name), (0, 0))
    jobs.run_in_degrees(spark, landing, state)
    assert sorted(jobs.in_degrees_result(spark, state).collect()) == [("1", 1), ("2", 1)]
