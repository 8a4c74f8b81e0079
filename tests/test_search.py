"""Exact nearest-neighbour search, vector checks and lookups."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from strata.operators import search


def _brute(queries, data, k, metric, exclude=None):
    out = {}
    for qi, qv in queries:
        scored = []
        for di, dv in data:
            if exclude and exclude.get(qi) == di:
                continue
            if metric == "cosine":
                na, nb = math.sqrt(sum(x * x for x in qv)), math.sqrt(sum(x * x for x in dv))
                s = 0.0 if na == 0 or nb == 0 else sum(a * b for a, b in zip(qv, dv)) / (na * nb)
                scored.append((-s, di, s))
            else:
                s = math.sqrt(sum((a - b) ** 2 for a, b in zip(qv, dv)))
                scored.append((s, di, s))
        scored.sort()
        out[qi] = [(di, s) for _, di, s in scored[:k]]
    return out


def _frames(spark, seed=3, n=300, m=25, dim=6):
    rng = np.random.default_rng(seed)
    data = [(i, [float(x) for x in rng.integers(-3, 4, size=dim)]) for i in range(n)]
    data[5] = (5, [0.0] * dim)
    data[7] = (7, list(data[8][1]))          # duplicate vector: a tie
    queries = [(1000 + i, [float(x) for x in rng.integers(-3, 4, size=dim)]) for i in range(m)]
    queries.append((2000, list(data[8][1])))
    ddf = spark.createDataFrame(data, "id long, vector array<double>")
    qdf = spark.createDataFrame(queries, "query_id long, vector array<double>")
    return data, queries, ddf, qdf


def _vectors(spark):
    rows = [(1, "a", [1.0, 0.0, 0.0]), (2, "b", [0.0, 2.0, 0.0]), (3, "a", [0.0, 0.0, 3.0]),
            (4, "nan", [float("nan"), 1.0, 1.0]), (5, "short", [1.0, 1.0]),
            (6, "zero", [0.0, 0.0, 0.0]), (7, '"', [1.0, 1.0, 0.0])]
    return spark.createDataFrame(rows, "vec_id long, word string, vector array<float>")


def test_invalid_vectors_and_lookup(spark):
    v = _vectors(spark)
    bad = sorted((r.vec_id, r.dim, r.reason) for r in search.invalid_vectors(v, dim=3).collect())
    assert bad == [(4, 3, "not_finite"), (5, 2, "dimension")]
    qw = spark.createDataFrame([(10, "a"), (11, "zz"), (12, "a "), (13, "nan"), (14, "a")],
                               "query_id long, word string")
    got = {r.query_id: r.vec_id for r in search.lookup_vectors(qw, v).collect()}
    assert got == {10: 3, 13: 4, 14: 3}
    unknown = sorted(r.query_id for r in search.unknown_query_words(qw, v, dim=3).collect())
    assert unknown == [11, 12, 13]


def test_normalize_keeps_zero_and_nan(spark):
    got = {r.vec_id: r.vector for r in search.normalize_vectors(_vectors(spark)).collect()}
    assert got[2] == [0.0, 1.0, 0.0] and got[6] == [0.0, 0.0, 0.0]
    assert all(math.isnan(x) for x in got[4])
    assert math.sqrt(sum(x * x for x in got[7])) == pytest.approx(1.0)


def test_word_neighbor_report_leaves_out_own_line(spark):
    v = _vectors(spark)
    qw = spark.createDataFrame([(10, "a"), (11, "a")], "query_id long, word string")
    got = search.word_neighbor_report(qw, v, k=3, dim=3).collect()
    for q in (10, 11):
        rows = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r.vec_id for r in rows] == [1, 2, 6]
        assert rows[0].similarity == 0.0


def test_places_nearest_and_label_check(spark):
    places = spark.createDataFrame(
        [(1, "Oak ", 0.0, 0.0, "pub"), (1, "Oak ", 0.0, 0.0, "pub"), (2, "Oak", 3.0, 4.0, "pub"),
         (3, "Elm", 3.0, 4.0, "bar"), (4, "Ash", None, 1.0, "bar"), (5, "Oak ", 100.0, 0.0, "pub")],
        "place_id long, name string, easting double, northing double, kind string")
    pts = spark.createDataFrame([(9, 1.0, 1.0), (8, 3.0, 4.0)], "query_id long, easting double, northing double")
    got = {r.query_id: (r.place_id, r.name, r.distance)
           for r in search.nearest_place_report(pts, places).collect()}
    assert got == {9: (1, "Oak ", math.sqrt(2.0)), 8: (2, "Oak", 0.0)}
    checked = {r.place_id: (r.nearest_id, r.is_error) for r in search.verify_place_labels(places).collect()}
    assert checked == {1: (2, True), 2: (3, True), 3: (2, True), 5: (2, True)}
    assert search.error_count(search.verify_place_labels(places)).first().errors == 4


@pytest.mark.parametrize("k", [1, 3])
def test_grid_search_matches_brute_force(spark, k):
    from strata.operators.spatial import nearest_points
    rng = np.random.default_rng(11)
    # Clustered points with repeated coordinates, plus a few isolated ones.
    centres = rng.integers(0, 100000, size=(6, 2))
    pts = [(i, [float(x) for x in centres[i % 6] + rng.integers(-300, 300, size=2)]) for i in range(1500)]
    pts += [(5000 + i, [float(rng.integers(0, 10 ** 6)), float(rng.integers(0, 10 ** 6))]) for i in range(5)]
    pts.append((9000, list(pts[3][1])))
    queries = [(100000 + i, [float(x) for x in rng.integers(0, 100000, size=2)], None) for i in range(60)]
    queries += [(200000 + i, pts[i][1], pts[i][0]) for i in range(0, 1500, 50)]
    pdf = spark.createDataFrame(pts, "id long, vector array<double>")
    qdf = spark.createDataFrame(queries, "query_id long, vector array<double>, own long")
    got = nearest_points(qdf, pdf, k=k, exclude_id="own", per_cell=8, block_rows=64,
                         brute_force_pairs=0).collect()
    expected = _brute([(q, v) for q, v, _ in queries], pts, k, "euclidean",
                      exclude={q: o for q, _, o in queries if o is not None})
    by_query = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.id, r.score))
    assert set(by_query) == set(expected)
    for q, rows in expected.items():
        assert [d for d, _ in by_query[q]] == [d for d, _ in rows]
        assert [s for _, s in by_query[q]] == pytest.approx([s for _, s in rows], rel=1e-12)


def test_grid_search_scores_each_query_in_one_cell(spark, monkeypatch):
    """Repeated queries, copies of a point and a crowded cell, with each query sent to one cell only."""
    from strata.operators import spatial
    rng = np.random.default_rng(5)
    pts = [(i, [float(x) for x in rng.integers(0, 40, size=2)]) for i in range(900)] + [(2000, [900.0, 900.0]), (2001, [900.0, 900.0])]
    pdf = spark.createDataFrame(pts, "id long, vector array<double>")
    qdf = spark.createDataFrame([(i, v, i) for i, v in pts] + [(0, pts[0][1], 0)], "query_id long, vector array<double>, own long")
    sent, blocks = {}, spatial._blocks

    def counted(df, cells, id_col, *rest):
        sent[id_col] = df.count()
        return blocks(df, cells, id_col, *rest)

    monkeypatch.setattr(spatial, "_blocks", counted)
    got = spatial.nearest_points(qdf, pdf, exclude_id="own", block_rows=64, brute_force_pairs=0).collect()
    want = _brute(pts, pts, 1, "euclidean", exclude={i: i for i, _ in pts})
    assert sorted((r.query_id, r.id, r.score) for r in got) == sorted((q, *rows[0]) for q, rows in want.items())
    assert sent["qid"] == len(pts) + 1


def test_verify_neighbors_counts_missing_and_wrong_labels(spark):
    found = spark.createDataFrame([(1, "Oak"), (2, "Elm"), (3, None)], "query_id long, label string")
    expected = spark.createDataFrame([(1, "Oak"), (2, "Ash"), (4, "Yew")], "query_id long, label string")
    got = {r.query_id: r.is_error for r in search.verify_neighbors(found, expected).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True}
    assert search.error_count(search.verify_neighbors(found, expected)).first().errors == 3


def test_positional_skip_matches_own_line_rule_without_copies(spark, sf001):
    qw = spark.read.parquet(f"{sf001}/query_words.parquet")
    vec = spark.read.parquet(f"{sf001}/word_vectors.parquet")
    by_id = search.word_neighbor_report(qw, vec).collect()
    by_pos = search.word_neighbor_report(qw, vec, skip=1).collect()
    # Where the own line is the unique best match, dropping rank 1 equals leaving it out.
    assert (sorted((r.query_id, r["rank"], r.vec_id) for r in by_pos)
            == sorted((r.query_id, r["rank"], r.vec_id) for r in by_id))


def test_positional_skip_differs_when_a_copy_ties(spark):
    rows = [(1, "copy", [1.0, 0.0, 0.0]), (2, "q", [1.0, 0.0, 0.0]), (3, "near", [1.0, 0.1, 0.0])]
    v = spark.createDataFrame(rows, "vec_id long, word string, vector array<float>")
    qw = spark.createDataFrame([(9, "q")], "query_id long, word string")
    by_id = [r.vec_id for r in search.word_neighbor_report(qw, v, k=2, dim=3).orderBy("rank").collect()]
    by_pos = [r.vec_id for r in search.word_neighbor_report(qw, v, k=2, dim=3, skip=1).orderBy("rank").collect()]
    assert by_id == [1, 3]
    assert by_pos == [2, 3]
