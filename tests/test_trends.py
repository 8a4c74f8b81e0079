"""Julian days, slopes, decade differences and the climate reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.calendar import decade, julian_day
from strata.operators import trends


def _readings(spark, rows):
    return spark.createDataFrame(rows, "station string, name string, date date, tavg double")


def test_julian_day_and_decade(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(1910, 1, 1),),
                                (dt.date(1919, 12, 31),), (dt.date(1920, 1, 1),)], "d date")
    got = df.select(julian_day("d").alias("j"), decade("d").alias("dec")).collect()
    assert [(r.j, r.dec) for r in got] == [(2451545, 2000), (2418673, 1910), (2422324, 1910),
                                           (2422325, 1920)]


def test_slope_of_exact_line_and_single_date(spark):
    base = dt.date(2000, 1, 1)
    rows = [("A", "a", base + dt.timedelta(days=i), 50.0 + 0.5 * i) for i in range(10)]
    rows += [("B", "b", base, 40.0), ("B", "b", base, 42.0)]
    rows += [("C", "c", base, None), ("C", "c", base + dt.timedelta(days=3), 1.0)]
    got = {r.station: (r.n_obs, r.beta) for r in trends.trend_slopes(_readings(spark, rows)).collect()}
    assert set(got) == {"A"}
    assert got["A"][0] == 10 and got["A"][1] == pytest.approx(0.5, rel=1e-12)


def test_decade_boundaries_and_celsius(spark):
    rows = [("S", "s", dt.date(1919, 12, 31), 50.0), ("S", "s", dt.date(1920, 1, 1), 99.0),
            ("S", "s", dt.date(2010, 1, 1), 59.0), ("S", "s", dt.date(2019, 12, 31), 59.0),
            ("T", "t", dt.date(1915, 6, 1), 50.0)]
    got = trends.decade_differences(_readings(spark, rows)).collect()
    assert [(r.station, r.early_mean, r.late_mean) for r in got] == [("S", 50.0, 59.0)]
    assert got[0].diff == pytest.approx(5.0)


def test_reports_with_nothing_to_report(spark):
    rows = [("T", "t", dt.date(1915, 6, 1), 50.0)]
    rep = trends.climate_decade_report(_readings(spark, rows)).collect()
    sections = {r.section: r.value for r in rep}
    assert set(sections) == {"positive_fraction", "min", "q1", "median", "q3", "max"}
    assert all(v is None for v in sections.values())


def test_slope_report_sections(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/station_readings.parquet")
    rep = trends.climate_slope_report(readings).collect()
    slopes = sorted(r.beta for r in trends.trend_slopes(readings).collect())
    top = sorted((r for r in rep if r.section == "top_slope"), key=lambda r: r["rank"])
    assert [r.value for r in top] == sorted(slopes, reverse=True)[:5]
    q = {r.section: r.value for r in rep if r["rank"] is None}
    assert q["min"] == slopes[0] and q["max"] == slopes[-1]
    n = len(slopes)
    pos = 0.5 * (n - 1)
    lo = int(pos)
    expected_median = slopes[lo] + (pos - lo) * (slopes[min(lo + 1, n - 1)] - slopes[lo])
    assert q["median"] == pytest.approx(expected_median, rel=1e-12)
    assert q["positive_fraction"] == pytest.approx(sum(s > 0 for s in slopes) / n)


def test_station_decade_means_counts_repeats(spark):
    rows = [("S", "s", dt.date(1955, 1, 1), 10.0)] * 2 + [("S", "s", dt.date(1961, 1, 1), None)]
    got = trends.station_decade_means(_readings(spark, rows)).collect()
    assert [(r.decade, r.n_obs, r.mean_tavg) for r in got] == [(1950, 2, 10.0)]
    assert trends.julian_days(_readings(spark, rows)).where(F.col("tavg").isNull()).count() == 1


def test_named_summaries(spark):
    slopes = spark.createDataFrame([("a", 0.5), ("b", -1.0), ("c", 0.5), ("d", 2.0)],
                                   "station string, beta double")
    assert [(r["rank"], r.station) for r in trends.top_slopes(slopes, k=3).collect()] == [
        (1, "d"), (2, "a"), (3, "c")]
    assert trends.positive_slope_fraction(slopes).first().fraction == 0.75
    summary = {r.section: r.value for r in trends.slope_summary(slopes).collect()}
    assert summary == {"min": -1.0, "q1": 0.125, "median": 0.5, "q3": 0.875, "max": 2.0}
    diffs = slopes.withColumnRenamed("beta", "diff")
    assert trends.top_differences(diffs, k=1).first().station == "d"
    assert trends.positive_difference_fraction(diffs).first().fraction == 0.75
    assert {r.section: r.value for r in trends.difference_summary(diffs).collect()} == summary


@pytest.mark.parametrize("size", [0, 1, 2001, 400_000])
def test_exact_quantiles_at_any_size(spark, size):
    import numpy as np

    from strata.operators.common import five_number_summary
    draw = "CASE WHEN id % 97 = 0 THEN 0.5 WHEN id % 89 = 0 THEN NULL ELSE hash(id) / 1e9 END AS v"
    df = spark.range(0, size, 1, 12).selectExpr(draw)
    got = {r.section: r.value for r in five_number_summary(df, "v").collect()}
    values = df.toPandas()["v"].tolist()
    if not size:
        assert got == dict.fromkeys(["min", "q1", "median", "q3", "max"])
        return
    values = [None if v != v else v for v in values]
    clean = np.array([v for v in values if v is not None])
    expected = dict(zip(["min", "q1", "median", "q3", "max"],
                        np.quantile(clean, [0, 0.25, 0.5, 0.75, 1.0], method="linear")))
    assert got == pytest.approx(expected, rel=1e-12)
