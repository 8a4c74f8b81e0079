"""Hourly rental demand as a product of factors, learned from past hours.

Demand is a mean times one factor for each of several things: the system, the hour of a working or free
day, the month, the weather and so on. Each factor is fitted to what the ones before it leave over, from
coarse to fine, so an hour that a fine factor has never seen still gets the coarse ones. Every fit is one
aggregation, and the factor tables stay small: they grow with systems and months, not with hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

FACTORS = (("system",), ("hr", "workingday"), ("system", "hr", "workingday"), ("system", "yr", "mnth"),
           ("weathersit",), ("warmth",))
FITTED_UNTIL_DAY = 19


def with_warmth(hours: DataFrame) -> DataFrame:
    """Add ``warmth``: the temperature in ten steps."""
    return hours.withColumn("warmth", F.round(F.col("temp") * 10).cast("int"))


def expected_demand(hours: DataFrame, mean: float, factors: Sequence[DataFrame]) -> DataFrame:
    """``hours`` with the demand ``expected`` from the factors; an unknown factor changes nothing."""
    out = hours.withColumn("expected", F.lit(mean))
    for factor in factors:
        keys = [c for c in factor.columns if c != "factor"]
        out = (out.join(factor, keys, "left")
               .withColumn("expected", F.col("expected") * F.coalesce("factor", F.lit(1.0))).drop("factor"))
    return out


def demand_factors(hours: DataFrame, factors: Sequence[Sequence[str]] = FACTORS,
                   prior: float = 5.0) -> tuple[float, list[DataFrame]]:
    """The mean ``cnt`` of ``hours`` and one table ``(keys..., factor)`` per entry of ``factors``.

    ``prior`` riders are added on both sides of each ratio, so groups with few riders stay close to 1.
    """
    known = hours.where(F.col("cnt").isNotNull())
    mean = known.agg(F.avg("cnt")).first()[0] or 0.0
    fitted: list[DataFrame] = []
    for keys in factors:
        ratio = (F.sum("cnt") + prior) / (F.sum("expected") + prior)
        fitted.append(materialize(expected_demand(known, mean, fitted).groupBy(*keys).agg(ratio.alias("factor"))))
    return mean, fitted


def rental_forecast(hours: DataFrame, last_known_day: int = FITTED_UNTIL_DAY) -> DataFrame:
    """``(rec_id, predicted)`` for the hours after ``last_known_day`` of each month, learned from the others.

    Only the calendar, the system and the weather of the hours to predict are read, never their riders.
    Repeated rows count once. Without a known hour every prediction is 0.
    """
    late = F.dayofmonth("dteday") > last_known_day
    inputs = ["rec_id", *{key for keys in FACTORS for key in keys if key != "warmth"}, "temp"]
    learned = with_warmth(hours.where(~late).select(*inputs, "cnt").dropDuplicates(["rec_id"]))
    asked = with_warmth(hours.where(late).select(*inputs).dropDuplicates(["rec_id"]))
    return expected_demand(asked, *demand_factors(learned)).select("rec_id", F.col("expected").alias("predicted"))
