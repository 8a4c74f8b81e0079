"""Queries over ``station_readings``: daily temperatures per station, in degrees Fahrenheit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import trends as ops
from strata.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_readings")


def julian_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its Julian day number."""
    return ops.julian_days(_readings(spark, tables_dir))


def trend_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of mean temperature per day, per station."""
    return ops.trend_slopes(_readings(spark, tables_dir)).select("station", "n_obs", "beta")


def decade_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rise from the 1910s to the 2010s mean, in Celsius, per station."""
    return ops.decade_differences(_readings(spark, tables_dir)).select(
        "station", "early_mean", "late_mean", "diff")


def station_decade_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and observation count per station and decade."""
    return ops.station_decade_means(_readings(spark, tables_dir))


def climate_slope_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five steepest slopes, share of positive slopes and their five-number summary."""
    return ops.climate_slope_report(_readings(spark, tables_dir))


def climate_decade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five largest decade rises, share of rises and their five-number summary."""
    return ops.climate_decade_report(_readings(spark, tables_dir))


def climate_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's mean departure from the stations' own 1961-1990 monthly normals, in Celsius."""
    return ops.yearly_anomalies(_readings(spark, tables_dir))


def climate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many heat and cold records for the calendar day the stations set in each decade."""
    return ops.decade_records(_readings(spark, tables_dir))


_JDN = "CAST(date_diff('day', DATE '1970-01-01', date) + 2440588 AS INTEGER)"

JULIAN_DAYS_SQL = f"SELECT station, date, tavg, {_JDN} AS jdn FROM station_readings"

_SLOPES_SQL = f"""
slopes AS (
  SELECT station, min(name) AS name, count(*) AS n_obs, regr_slope(tavg, {_JDN}) AS beta
  FROM station_readings WHERE tavg IS NOT NULL GROUP BY station
  HAVING count(DISTINCT date) >= 2
)"""

TREND_SLOPES_SQL = f"WITH {_SLOPES_SQL} SELECT station, n_obs, beta FROM slopes"

_DIFFS_SQL = """
diffs AS (
  SELECT station,
         min(name) FILTER (WHERE date BETWEEN DATE '1910-01-01' AND DATE '1919-12-31'
                              OR date BETWEEN DATE '2010-01-01' AND DATE '2019-12-31') AS name,
         avg(tavg) FILTER (WHERE date BETWEEN DATE '1910-01-01' AND DATE '1919-12-31') AS early_mean,
         avg(tavg) FILTER (WHERE date BETWEEN DATE '2010-01-01' AND DATE '2019-12-31') AS late_mean
  FROM station_readings WHERE tavg IS NOT NULL GROUP BY station
),
both_decades AS (
  SELECT station, name, early_mean, late_mean, (late_mean - early_mean) * 5.0 / 9.0 AS diff
  FROM diffs WHERE early_mean IS NOT NULL AND late_mean IS NOT NULL
)"""

DECADE_DIFFERENCES_SQL = f"""WITH {_DIFFS_SQL}
SELECT station, early_mean, late_mean, diff FROM both_decades"""

STATION_DECADE_MEANS_SQL = """
SELECT station, CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade, count(*) AS n_obs,
       avg(tavg) AS mean_tavg
FROM station_readings WHERE tavg IS NOT NULL GROUP BY 1, 2
"""


def _report_sql(source: str, value: str, top_section: str) -> str:
    return f"""
top AS (SELECT '{top_section}' AS section,
               CAST(row_number() OVER (ORDER BY {value} DESC, station) AS INTEGER) AS rank,
               station, name, {value} AS value
        FROM {source} ORDER BY {value} DESC, station LIMIT 5),
q AS (SELECT quantile_cont({value}, [0, 0.25, 0.5, 0.75, 1]) AS qs,
             avg(CASE WHEN {value} > 0 THEN 1.0 ELSE 0.0 END) AS frac FROM {source})
SELECT * FROM top
UNION ALL SELECT 'positive_fraction', NULL, NULL, NULL, frac FROM q
UNION ALL SELECT 'min', NULL, NULL, NULL, qs[1] FROM q
UNION ALL SELECT 'q1', NULL, NULL, NULL, qs[2] FROM q
UNION ALL SELECT 'median', NULL, NULL, NULL, qs[3] FROM q
UNION ALL SELECT 'q3', NULL, NULL, NULL, qs[4] FROM q
UNION ALL SELECT 'max', NULL, NULL, NULL, qs[5] FROM q"""


CLIMATE_SLOPE_REPORT_SQL = f"WITH {_SLOPES_SQL}, {_report_sql('slopes', 'beta', 'top_slope')}"

CLIMATE_DECADE_REPORT_SQL = (
    f"WITH {_DIFFS_SQL}, {_report_sql('both_decades', 'diff', 'top_difference')}")

CLIMATE_ANOMALY_REPORT_SQL = """
WITH obs AS (SELECT station, year(date) AS year, month(date) AS month, tavg
             FROM station_readings WHERE tavg IS NOT NULL),
normals AS (SELECT station, month, avg(tavg) AS normal FROM obs
            WHERE year BETWEEN 1961 AND 1990 GROUP BY station, month),
stations AS (SELECT station, year, avg((tavg - normal) * 5.0 / 9.0) AS departure
             FROM obs JOIN normals USING (station, month) GROUP BY station, year)
SELECT CAST(year AS INTEGER) AS year, count(*) AS stations, avg(departure) AS anomaly
FROM stations GROUP BY year
"""

CLIMATE_RECORD_REPORT_SQL = """
WITH days AS (SELECT DISTINCT station, date, tmax, tmin FROM station_readings),
held AS (
  SELECT CAST(year(a.date) // 10 * 10 AS INTEGER) AS decade,
         a.tmax > (SELECT max(b.tmax) FROM days b WHERE b.station = a.station AND b.date < a.date
                   AND month(b.date) = month(a.date) AND day(b.date) = day(a.date)) AS heat,
         a.tmin < (SELECT min(b.tmin) FROM days b WHERE b.station = a.station AND b.date < a.date
                   AND month(b.date) = month(a.date) AND day(b.date) = day(a.date)) AS cold
  FROM days a)
SELECT decade, count(*) FILTER (WHERE heat) AS heat_records, count(*) FILTER (WHERE cold) AS cold_records
FROM held GROUP BY decade
"""
