"""Hourly rental statistics over a table of hourly counts per system.

Input columns (the hourly rentals schema below): one row per system and
hour, with the rider count ``cnt`` possibly null. Repeated rows count each
time; means skip null counts; a day whose counts are all null has no total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.common import ranked
from strata.session import materialize

RENTAL_SCHEMA = T.StructType([
    T.StructField("rec_id", T.LongType()), T.StructField("system", T.StringType()),
    T.StructField("dteday", T.DateType()), T.StructField("season", T.IntegerType()),
    T.StructField("yr", T.IntegerType()), T.StructField("mnth", T.IntegerType()),
    T.StructField("hr", T.IntegerType()), T.StructField("holiday", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()), T.StructField("workingday", T.IntegerType()),
    T.StructField("weathersit", T.IntegerType()), T.StructField("temp", T.DoubleType()),
    T.StructField("atemp", T.DoubleType()), T.StructField("hum", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()), T.StructField("casual", T.LongType()),
    T.StructField("registered", T.LongType()), T.StructField("cnt", T.LongType()),
])


def _mean(total, n):
    return F.when(n > 0, total.cast("double") / n)


def hour_partials(df: DataFrame, keys: list[str], value: str = "cnt") -> DataFrame:
    """Per key group: ``rows`` (all records), ``total`` and ``n`` (sum and count of non-null values).

    Sums and counts are exact and additive, so coarser statistics can be
    derived from them after one shuffle on a small key set.
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                 F.sum(v).alias("total"), F.count(v).alias("n"))


def row_count(df: DataFrame) -> DataFrame:
    """``(row_count)``: every record, null counts and repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def hourly_mean(df: DataFrame, value: str = "cnt") -> DataFrame:
    """``(avg_hourly)``: the mean of the non-null hourly counts."""
    return df.agg(F.avg(value).alias("avg_hourly"))


def daily_mean(df: DataFrame, day: str = "dteday", value: str = "cnt",
               where: Column | None = None) -> DataFrame:
    """``(avg_daily)``: per-day sums of non-null counts (rows matching ``where``), averaged over the days present.

    A day whose counts are all null has no sum and is skipped; a missing day
    is not a zero.
    """
    rows = df.where(where) if where is not None else df
    days = rows.groupBy(day).agg(F.sum(value).alias("total")).where(F.col("total").isNotNull())
    return days.agg(F.avg(F.col("total").cast("double")).alias("avg_daily"))


def busiest_hours(df: DataFrame, k: int = 5, by: list[str] | None = None,
                  hour: str = "hr", value: str = "cnt") -> DataFrame:
    """The k hours of day with the highest mean count per group of ``by``.

    Ties go to the earlier hour; an hour whose counts are all null has a null
    mean and ranks last. Columns: ``by..., rank, hr, avg_hourly``.
    """
    by = list(by or [])
    p = hour_partials(df, by + [hour], value)
    means = p.select(*by, F.col(hour).alias("hr"), _mean(F.col("total"), F.col("n")).alias("avg_hourly"))
    out = ranked(means, by, [F.col("avg_hourly").desc_nulls_last(), F.col("hr").asc()], k)
    return out.select(*by, F.col("rank").cast("int"), "hr", "avg_hourly")


def daily_totals(df: DataFrame, by: list[str] | None = None, day: str = "dteday",
                 value: str = "cnt") -> DataFrame:
    """Per group and day: ``hours`` (records) and ``total`` (sum of non-null counts, null if none)."""
    by = list(by if by is not None else ["system"])
    v = F.col(value)
    return df.groupBy(*by, day).agg(F.count(F.lit(1)).alias("hours"), F.sum(v).alias("total"))


def daily_means_by_month(df: DataFrame, day: str = "dteday", value: str = "cnt") -> DataFrame:
    """Per system, year (2011 + yr) and month: days with a total, and the mean daily total."""
    totals = (df.groupBy("system", "yr", "mnth", day)
              .agg(F.sum(value).alias("total"))
              .where(F.col("total").isNotNull()))
    return (totals.groupBy("system", (F.col("yr") + 2011).cast("int").alias("year"), "mnth")
            .agg(F.count(F.lit(1)).alias("days"), F.avg(F.col("total").cast("double")).alias("avg_daily")))


def hourly_profile(df: DataFrame, by: str = "workingday", hour: str = "hr",
                   value: str = "cnt") -> DataFrame:
    """Per value of ``by`` and hour: ``rows`` (records) and ``avg_hourly`` (mean of non-null counts)."""
    p = hour_partials(df, [by, hour], value)
    return p.select(by, hour, "rows", _mean(F.col("total"), F.col("n")).alias("avg_hourly"))


def rental_report(df: DataFrame, k: int = 5, year_code: int = 1, month: int = 1) -> DataFrame:
    """The four classic questions as rows of ``(metric, rank, hr, value)``.

    ``row_count`` counts every record; ``avg_hourly`` is the mean non-null
    count; ``busiest_hour`` rows rank the k hours with the highest mean;
    ``avg_daily`` averages, over the days present in the chosen year code and
    month, the per-day sums of non-null counts over all systems.

    All four come from one scan and one pre-aggregation by
    ``(dteday, hr, yr, mnth)``, whose size is bounded by the calendar (days x
    24 hours) however many systems and rows there are; it is checkpointed
    once and the four answers are read from it.
    """
    base = materialize(hour_partials(df, ["dteday", "hr", "yr", "mnth"]))
    overall = base.agg(F.sum("rows").cast("double").alias("row_count"),
                       _mean(F.sum("total"), F.sum("n")).alias("avg_hourly"))
    overall_rows = overall.select(F.explode(F.array(
        F.struct(F.lit("row_count").alias("metric"), F.col("row_count").alias("value")),
        F.struct(F.lit("avg_hourly").alias("metric"), F.col("avg_hourly").alias("value")))).alias("m")
    ).select(F.col("m.metric").alias("metric"), F.lit(None).cast("int").alias("rank"),
             F.lit(None).cast("int").alias("hr"), F.col("m.value").alias("value"))
    by_hour = base.groupBy("hr").agg(_mean(F.sum("total"), F.sum("n")).alias("avg_hourly"))
    busiest = ranked(by_hour, [], [F.col("avg_hourly").desc_nulls_last(), F.col("hr").asc()], k)
    busiest_rows = busiest.select(F.lit("busiest_hour").alias("metric"), F.col("rank").cast("int"),
                                  F.col("hr").cast("int"), F.col("avg_hourly").alias("value"))
    days = (base.where((F.col("yr") == year_code) & (F.col("mnth") == month))
            .groupBy("dteday").agg(F.sum("total").alias("total"))
            .where(F.col("total").isNotNull()))
    daily_rows = days.agg(F.avg(F.col("total").cast("double")).alias("value")).select(
        F.lit("avg_daily").alias("metric"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("int").alias("hr"), "value")
    return overall_rows.unionByName(busiest_rows).unionByName(daily_rows)
