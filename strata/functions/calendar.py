"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Julian day number of 1970-01-01, the origin of Spark's day count.
UNIX_EPOCH_JDN = 2440588


def julian_day(date_col: Column | str) -> Column:
    """Julian day number of a date (proleptic Gregorian; 2000-01-01 is 2451545).

    A pure built-in expression: days since the Unix epoch plus the epoch's
    Julian day number, so it stays inside generated code.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.unix_date(d.cast("date")) + F.lit(UNIX_EPOCH_JDN)).cast("int")


def decade(date_col: Column | str) -> Column:
    """Year rounded down to a multiple of ten."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.floor(F.year(d) / 10) * 10).cast("int")
