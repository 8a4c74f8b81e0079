"""Per-station temperature trends over daily readings.

Input: ``(station, name, date, <value>)`` rows. An observation is a row with
a non-null value; repeated rows count each time; rows group by station code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import decade, julian_day
from strata.operators.common import five_number_summary, positive_fraction, top_k
from strata.session import materialize


def with_julian_day(df: DataFrame, date: str = "date", out: str = "jdn") -> DataFrame:
    """Add the Julian day number of ``date``."""
    return df.withColumn(out, julian_day(date))


def julian_days(readings: DataFrame, value: str = "tavg") -> DataFrame:
    """``(station, date, <value>, jdn)`` for every reading, nulls and repeats kept."""
    return readings.select("station", "date", value, julian_day("date").alias("jdn"))


def observations(readings: DataFrame, value: str = "tavg") -> DataFrame:
    return readings.where(F.col(value).isNotNull())


def trend_slopes(readings: DataFrame, value: str = "tavg", with_name: bool = False) -> DataFrame:
    """``(station, n_obs, beta)``: least-squares slope of value on Julian day, per station.

    Stations with fewer than two distinct days have no slope (the variance of
    x is zero) and give no row. One aggregation, combined inside each task.
    """
    x = julian_day("date").cast("double")
    aggs = [F.count(F.lit(1)).alias("n_obs"), F.regr_slope(F.col(value), x).alias("beta")]
    if with_name:
        aggs.append(F.min("name").alias("name"))
    slopes = observations(readings, value).groupBy("station").agg(*aggs)
    return slopes.where(F.col("beta").isNotNull())


def _in_range(date_col, start: str, end: str):
    return (F.col(date_col) >= F.lit(start).cast("date")) & (F.col(date_col) <= F.lit(end).cast("date"))


def decade_differences(readings: DataFrame, value: str = "tavg", early: int = 1910,
                       late: int = 2010, scale: float = 5.0 / 9.0,
                       with_name: bool = False) -> DataFrame:
    """``(station, early_mean, late_mean, diff)``: late-decade minus early-decade mean, scaled.

    The default scale turns a Fahrenheit difference into Celsius (no offset).
    The date filter is pushed to the scan; stations lacking either decade
    give no row.
    """
    is_early = _in_range("date", f"{early}-01-01", f"{early + 9}-12-31")
    is_late = _in_range("date", f"{late}-01-01", f"{late + 9}-12-31")
    v = F.col(value)
    aggs = [F.avg(F.when(is_early, v)).alias("early_mean"), F.avg(F.when(is_late, v)).alias("late_mean")]
    if with_name:
        aggs.append(F.min("name").alias("name"))
    means = (observations(readings, value).where(is_early | is_late)
             .groupBy("station").agg(*aggs)
             .where(F.col("early_mean").isNotNull() & F.col("late_mean").isNotNull()))
    return means.withColumn("diff", (F.col("late_mean") - F.col("early_mean")) * F.lit(scale))


def station_decade_means(readings: DataFrame, value: str = "tavg") -> DataFrame:
    """``(station, decade, n_obs, mean_tavg)`` for every station and decade with observations."""
    return (observations(readings, value)
            .groupBy("station", decade("date").alias("decade"))
            .agg(F.count(F.lit(1)).alias("n_obs"), F.avg(value).alias("mean_tavg")))


def top_slopes(slopes: DataFrame, k: int = 5) -> DataFrame:
    """``(rank, station, beta)``: the k largest slopes, ties to the smaller station code."""
    return top_k(slopes, [F.col("beta").desc(), F.col("station").asc()], k).select(
        F.col("rank").cast("int"), "station", "beta")


def positive_slope_fraction(slopes: DataFrame) -> DataFrame:
    """``(fraction)``: the share of slopes above zero."""
    return slopes.agg(positive_fraction("beta").alias("fraction"))


def slope_summary(slopes: DataFrame) -> DataFrame:
    """``(section, value)``: exact min, q1, median, q3 and max of the slopes."""
    return five_number_summary(slopes, "beta")


def top_differences(diffs: DataFrame, k: int = 5) -> DataFrame:
    """``(rank, station, diff)``: the k largest decade differences, ties to the smaller station code."""
    return top_k(diffs, [F.col("diff").desc(), F.col("station").asc()], k).select(
        F.col("rank").cast("int"), "station", "diff")


def positive_difference_fraction(diffs: DataFrame) -> DataFrame:
    """``(fraction)``: the share of decade differences above zero."""
    return diffs.agg(positive_fraction("diff").alias("fraction"))


def difference_summary(diffs: DataFrame) -> DataFrame:
    """``(section, value)``: exact min, q1, median, q3 and max of the differences."""
    return five_number_summary(diffs, "diff")


def _report(per_station: DataFrame, value: str, top_section: str, k: int) -> DataFrame:
    top = top_k(per_station, [F.col(value).desc(), F.col("station").asc()], k).select(
        F.lit(top_section).alias("section"), F.col("rank").cast("int"), "station", "name",
        F.col(value).alias("value"))
    frac = per_station.agg(positive_fraction(value).alias("value")).select(
        F.lit("positive_fraction").alias("section"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("station"), F.lit(None).cast("string").alias("name"), "value")
    five = five_number_summary(per_station, value).select(
        "section", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("station"),
        F.lit(None).cast("string").alias("name"), "value")
    return top.unionByName(frac).unionByName(five)


def climate_slope_report(readings: DataFrame, value: str = "tavg", k: int = 5) -> DataFrame:
    """Rows ``(section, rank, station, name, value)``: top k slopes, share positive, five numbers.

    The per-station slopes (one row per station) are checkpointed once and
    the three sections are read from them.
    """
    slopes = materialize(trend_slopes(readings, value, with_name=True))
    return _report(slopes, "beta", "top_slope", k)


def climate_decade_report(readings: DataFrame, value: str = "tavg", k: int = 5) -> DataFrame:
    """Rows ``(section, rank, station, name, value)`` for the 1910s-to-2010s differences."""
    diffs = materialize(decade_differences(readings, value, with_name=True))
    return _report(diffs, "diff", "top_difference", k)


def yearly_anomalies(readings: DataFrame, value: str = "tavg", first: int = 1961, last: int = 1990,
                     scale: float = 5.0 / 9.0) -> DataFrame:
    """``(year, stations, anomaly)``: how far each year lay from the stations' own normals.

    A station's normal for a calendar month is its mean from ``first`` to ``last``; months without one
    count nowhere. Every station weighs the same in a year. All steps after the first work on one row
    per station and month.
    """
    months = (observations(readings, value)
              .groupBy("station", F.year("date").alias("year"), F.month("date").alias("month"))
              .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n")))
    normal_years = F.col("year").between(first, last)
    over = Window.partitionBy("station", "month")
    normal = (F.sum(F.when(normal_years, F.col("total"))).over(over)
              / F.sum(F.when(normal_years, F.col("n"))).over(over))
    stations = (months.withColumn("normal", normal).where(F.col("normal").isNotNull())
                .groupBy("station", "year")
                .agg((F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n")).alias("departure")))
    return stations.groupBy("year").agg(F.count(F.lit(1)).alias("stations"),
                                        (F.avg("departure") * F.lit(scale)).alias("anomaly"))


def decade_records(readings: DataFrame) -> DataFrame:
    """``(decade, heat_records, cold_records)``: how often a calendar day was hotter or colder than ever before.

    A reading is held against all earlier years of the same station and calendar day; the first value sets
    no record. Repeated rows count once. Decades whose readings set no record have zeros.
    """
    days = readings.select("station", F.date_format("date", "MMdd").alias("day"), F.year("date").alias("year"),
                           decade("date").alias("decade"), "tmax", "tmin")
    by_year = Window.partitionBy("station", "day").orderBy("year")
    earlier = by_year.rangeBetween(Window.unboundedPreceding, -1)
    again = F.coalesce(F.lag("year").over(by_year) == F.col("year"), F.lit(False))
    marked = days.select("decade", (~again & (F.col("tmax") > F.max("tmax").over(earlier))).alias("heat"),
                         (~again & (F.col("tmin") < F.min("tmin").over(earlier))).alias("cold"))
    return marked.groupBy("decade").agg(F.count_if("heat").alias("heat_records"), F.count_if("cold").alias("cold_records"))
