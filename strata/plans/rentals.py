"""Queries over ``rental_hours``: hourly bike-share counts per system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import rentals as ops
from strata.operators.forecast import rental_forecast
from strata.sources.tables import read_table


def _hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rental_hours")


def rental_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, mean hourly count, five busiest hours, mean daily count in January 2012."""
    return ops.rental_report(_hours(spark, tables_dir))


def busiest_hours_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system, the five hours of day with the highest mean count."""
    return ops.busiest_hours(_hours(spark, tables_dir), k=5, by=["system"])


def daily_rental_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system and day: records and total count."""
    return ops.daily_totals(_hours(spark, tables_dir), by=["system"])


def daily_means_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system, year and month: days with a total and the mean daily total."""
    return ops.daily_means_by_month(_hours(spark, tables_dir))


def hourly_profile_by_daytype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per working-day flag and hour: records and mean count."""
    return ops.hourly_profile(_hours(spark, tables_dir), by="workingday").select(
        F.col("workingday").cast("int"), F.col("hr").cast("int"), "rows", "avg_hourly")


def rental_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected count of every hour after the 19th of a month, learned from the days before."""
    return rental_forecast(_hours(spark, tables_dir))


RENTAL_REPORT_SQL = """
WITH by_hour AS (SELECT hr, avg(cnt) AS a FROM rental_hours GROUP BY hr),
ranked AS (SELECT hr, a, row_number() OVER (ORDER BY a DESC NULLS LAST, hr) AS rk FROM by_hour),
days AS (SELECT dteday, sum(cnt) AS s FROM rental_hours
         WHERE yr = 1 AND mnth = 1 GROUP BY dteday HAVING count(cnt) > 0)
SELECT 'row_count' AS metric, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS INTEGER) AS hr,
       CAST(count(*) AS DOUBLE) AS value FROM rental_hours
UNION ALL SELECT 'avg_hourly', NULL, NULL, avg(cnt) FROM rental_hours
UNION ALL SELECT 'busiest_hour', CAST(rk AS INTEGER), hr, a FROM ranked WHERE rk <= 5
UNION ALL SELECT 'avg_daily', NULL, NULL, avg(s) FROM days
"""

BUSIEST_HOURS_BY_SYSTEM_SQL = """
WITH m AS (SELECT system, hr, avg(cnt) AS avg_hourly FROM rental_hours GROUP BY system, hr),
r AS (SELECT *, row_number() OVER (PARTITION BY system ORDER BY avg_hourly DESC NULLS LAST, hr) AS rk
      FROM m)
SELECT system, CAST(rk AS INTEGER) AS rank, hr, avg_hourly FROM r WHERE rk <= 5
"""

DAILY_RENTAL_TOTALS_SQL = """
SELECT system, dteday, count(*) AS hours, CAST(sum(cnt) AS BIGINT) AS total
FROM rental_hours GROUP BY system, dteday
"""

DAILY_MEANS_BY_MONTH_SQL = """
WITH d AS (SELECT system, yr, mnth, dteday, sum(cnt) AS total FROM rental_hours
           GROUP BY system, yr, mnth, dteday HAVING count(cnt) > 0)
SELECT system, CAST(2011 + yr AS INTEGER) AS year, mnth, count(*) AS days, avg(total) AS avg_daily
FROM d GROUP BY system, yr, mnth
"""

HOURLY_PROFILE_BY_DAYTYPE_SQL = """
SELECT workingday, hr, count(*) AS rows, avg(cnt) AS avg_hourly
FROM rental_hours GROUP BY workingday, hr
"""

LOADED_RENTALS_SQL = "SELECT * FROM rental_hours"
