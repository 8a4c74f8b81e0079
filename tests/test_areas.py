"""Places within reach and towns, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from strata.operators.areas import density_cells, places_within, sites, towns
from strata.operators.components import components

SCHEMA = "place_id long, easting double, northing double"


def _places(spark):
    """A dense town, a scattered country, coincident places, repeated rows, and places at exact distances."""
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(50_000, 900, (400, 2)), rng.integers(0, 100_000, (300, 2)),
                             np.full((40, 2), 51_000), [[5_000, 0], [3_000, 4_000], [5_001, 0], [-1_000, 0], [0, 0]]]).round()
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(points)]
    return rows, spark.createDataFrame([*rows, *rows[:50], (9_001, None, 3.0), (9_002, 1.0, None)], SCHEMA)


@pytest.mark.parametrize("most", [3, 256])
def test_reach_equals_all_pairs(spark, most):
    rows, places = _places(spark)
    rng = np.random.default_rng(4)
    asked = [(0.0, 0.0), (-40_000.0, 7.5), *[tuple(p) for p in rng.normal(50_000, 4_000, (60, 2)).round(1).tolist()]]
    queries = spark.createDataFrame([(i, *p) for i, p in enumerate(asked)], "query_id long, easting double, northing double")
    got = {r.query_id: r.places for r in places_within(queries, places, 5_000.0, most).collect()}
    at = np.array([r[1:] for r in rows])
    want = {i: int((np.round(np.hypot(*(at - p).T), 3) <= 5_000).sum()) for i, p in enumerate(asked)}
    assert got == want
    assert want[0] == 4 + int((np.round(np.hypot(*at[400:700].T), 3) <= 5_000).sum())


def test_no_cell_holds_more_sites_than_asked(spark):
    _, places = _places(spark)
    levels = density_cells(sites(places), 2_500.0, most=10)
    sizes = [r[0] for _, filed in levels for r in filed.groupBy("x", "y").count().select("count").collect()]
    assert len(levels) > 3 and max(sizes) <= 10
    assert sum(sizes) == sites(places).count()


def test_towns_equal_chains_over_all_pairs(spark):
    rows, places = _places(spark)
    at, ids = np.array([r[1:] for r in rows]), np.array([r[0] for r in rows])
    want, left = {}, set(range(len(rows)))
    while left:
        town, reached = set(), [left.pop()]
        while reached:
            i = reached.pop()
            town.add(i)
            near = {int(j) for j in np.flatnonzero(np.round(np.hypot(*(at - at[i]).T), 3) <= 1_000)} & left
            left -= near
            reached += near
        want |= {int(ids[i]): (int(ids[list(town)].min()), len(town)) for i in town}
    assert {r.place_id: (r.town, r.places) for r in towns(places).collect()} == want


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1_000, 1_000 + i) for i in range(300)]
    links = spark.createDataFrame([*chain, *star, (5_000, 5_000), *chain[:9]], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, **{1_000 + i: 1_000 for i in range(300)}, 5_000: 5_000}
    assert components(links.limit(0)).collect() == []
