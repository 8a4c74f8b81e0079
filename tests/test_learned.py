"""Fitted models: the demand forecast and the groups of word vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.vectors import normalize
from strata.operators.clusters import direction_clusters
from strata.operators.forecast import rental_forecast
from strata.operators.search import valid_vectors


def test_forecast_beats_the_plain_average(spark, sf001):
    hours = spark.read.parquet(f"{sf001}/rental_hours.parquet")
    rows = hours.toPandas().drop_duplicates("rec_id")
    rows["day"] = [d.day for d in rows.dteday]
    known, asked = rows[(rows.day <= 19) & rows.cnt.notna()], rows[rows.day > 19]
    got = rental_forecast(hours).toPandas()
    assert sorted(got.rec_id) == sorted(asked.rec_id)
    assert np.isfinite(got.predicted).all() and (got.predicted >= 0).all()
    keys = ["system", "hr", "workingday"]
    plain = known.groupby(keys).cnt.mean().rename("plain").reset_index()
    both = asked[asked.cnt.notna()].merge(plain, on=keys, how="left").merge(got, on="rec_id")
    plain_error = (both.plain.fillna(known.cnt.mean()) - both.cnt).abs().mean()
    assert (both.predicted - both.cnt).abs().mean() < 0.6 * plain_error


def test_riders_of_hours_to_predict_do_not_matter(spark, sf001):
    hours = spark.read.parquet(f"{sf001}/rental_hours.parquet")
    late = F.dayofmonth("dteday") > 19
    changed = hours.withColumns({c: F.when(late, F.lit(7_000_000)).otherwise(F.col(c)) for c in ("cnt", "casual", "registered")})
    first, second = ({r.rec_id: r.predicted for r in rental_forecast(h).collect()} for h in (hours, changed))
    assert second == pytest.approx(first)


def test_forecast_without_known_hours(spark, sf001):
    late = spark.read.parquet(f"{sf001}/rental_hours.parquet").where(F.dayofmonth("dteday") > 19)
    assert {r.predicted for r in rental_forecast(late).collect()} == {0.0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_words_lie_nearest_to_their_own_cluster(spark, data_root, scale):
    vectors = spark.read.parquet(f"{data_root}/{scale}/word_vectors.parquet")
    found = direction_clusters(vectors).toPandas()
    units = valid_vectors(vectors).select("vec_id", normalize("vector").alias("unit")).toPandas().merge(found, on="vec_id")
    assert len(units) == len(found) and set(found.cluster) == set(range(20))
    rows = np.stack(units.unit)
    centres = np.stack([rows[units.cluster == c].mean(axis=0) for c in range(20)])
    away = np.linalg.norm(rows[:, None] - centres, axis=2)
    own = away[np.arange(len(rows)), units.cluster]
    assert np.allclose(own, units.distance)
    assert (away.min(axis=1) < own - 1e-9).mean() <= 0.01


def test_few_directions_are_clusters_of_their_own(spark):
    rows = [(1, "a", [1.0, 0.0]), (2, "b", [3.0, 0.0]), (3, "c", [0.0, 0.0]), (4, "d", [0.0, 2.0]), (5, "e", [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, word string, vector array<float>")
    got = {r.vec_id: (r.cluster, r.distance) for r in direction_clusters(vectors, dim=2).collect()}
    assert got.keys() == {1, 2, 3, 4}
    assert got[1] == got[2] and len({cluster for cluster, _ in got.values()}) == 3
    assert {distance for _, distance in got.values()} == {0.0}
    assert direction_clusters(vectors.limit(0), dim=2).collect() == []
