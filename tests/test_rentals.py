"""Hourly rental statistics on hand-built rows."""

from __future__ import annotations

import datetime as dt

from strata.operators import rentals

COLS = "system string, dteday date, yr int, mnth int, hr int, workingday int, cnt long"


def _hours(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_report_ties_nulls_and_missing_days(spark):
    d1, d2 = dt.date(2012, 1, 1), dt.date(2012, 1, 3)
    rows = [("s", d1, 1, 1, 5, 1, 10), ("s", d1, 1, 1, 6, 1, 10), ("s", d1, 1, 1, 7, 1, None),
            ("s", d2, 1, 1, 5, 0, 4), ("s", d2, 1, 1, 6, 0, 4), ("s", d2, 1, 1, 7, 0, None),
            ("s", dt.date(2012, 1, 4), 1, 1, 8, 0, None),
            ("t", dt.date(2011, 1, 1), 0, 1, 9, 0, 100)]
    got = rentals.rental_report(_hours(spark, rows)).collect()
    by = {(r.metric, r["rank"]): (r.hr, r.value) for r in got}
    assert by[("row_count", None)] == (None, 8.0)
    assert by[("avg_hourly", None)] == (None, 128 / 5)
    assert [by[("busiest_hour", k)] for k in range(1, 6)] == [
        (9, 100.0), (5, 7.0), (6, 7.0), (7, None), (8, None)]
    # Two days with totals (20 and 8); the all-null day is skipped, the missing day is no zero.
    assert by[("avg_daily", None)] == (None, 14.0)


def test_busiest_hours_per_system_and_profiles(spark):
    d = dt.date(2011, 5, 1)
    rows = [("a", d, 0, 5, h, h % 2, h * 10) for h in range(24)] + [("b", d, 0, 5, 3, 1, 1)]
    top = rentals.busiest_hours(_hours(spark, rows), k=5, by=["system"]).collect()
    assert [(r.system, r["rank"], r.hr) for r in top if r.system == "a"] == [
        ("a", 1, 23), ("a", 2, 22), ("a", 3, 21), ("a", 4, 20), ("a", 5, 19)]
    assert [(r.system, r["rank"], r.hr) for r in top if r.system == "b"] == [("b", 1, 3)]
    prof = rentals.hourly_profile(_hours(spark, rows)).collect()
    assert len(prof) == 24
    assert [(r.rows, r.avg_hourly) for r in prof if r.hr == 3] == [(2, 15.5)]


def test_daily_totals_and_monthly_means(spark):
    d = dt.date(2012, 2, 1)
    rows = [("a", d, 1, 2, 0, 1, 5), ("a", d, 1, 2, 1, 1, None), ("a", d, 1, 2, 1, 1, None),
            ("a", dt.date(2012, 2, 2), 1, 2, 0, 1, None), ("a", dt.date(2012, 2, 3), 1, 2, 0, 1, 7)]
    totals = {(r.dteday.day): (r.hours, r.total) for r in rentals.daily_totals(_hours(spark, rows)).collect()}
    assert totals == {1: (3, 5), 2: (1, None), 3: (1, 7)}
    month = rentals.daily_means_by_month(_hours(spark, rows)).collect()
    assert [(r.system, r.year, r.mnth, r.days, r.avg_daily) for r in month] == [("a", 2012, 2, 2, 6.0)]


def test_single_answer_operators(spark):
    from pyspark.sql import functions as F
    d = dt.date(2012, 1, 5)
    rows = [("s", d, 1, 1, 0, 1, 3), ("s", d, 1, 1, 1, 1, None), ("s", dt.date(2012, 2, 1), 1, 2, 0, 1, 9)]
    df = _hours(spark, rows)
    assert rentals.row_count(df).first().row_count == 3
    assert rentals.hourly_mean(df).first().avg_hourly == 6.0
    jan = (F.col("yr") == 1) & (F.col("mnth") == 1)
    assert rentals.daily_mean(df, where=jan).first().avg_daily == 3.0
    assert rentals.daily_mean(df, where=F.col("mnth") == 7).first().avg_daily is None
