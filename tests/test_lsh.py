"""Random-hyperplane hashing: signatures, index, candidates and ranking."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.operators import lsh


def _data(spark, n=400, dim=8, seed=5):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in rng.normal(size=dim)]) for i in range(n)]
    rows[0] = (0, [0.0] * dim)
    return rows, spark.createDataFrame(rows, "vec_id long, vector array<double>")


def test_draws_are_reproducible_and_signatures_match_numpy(spark):
    a = lsh.HyperplaneIndex(dim=8, n_planes=16, bits=4, tables=5, seed=11)
    b = lsh.HyperplaneIndex(dim=8, n_planes=16, bits=4, tables=5, seed=11)
    assert np.array_equal(a.planes, b.planes) and np.array_equal(a.positions, b.positions)
    assert a.positions.shape == (5, 4) and a.positions.max() < 16
    rows, df = _data(spark)
    got = {r.vec_id: r.signature for r in lsh.hyperplane_signatures(df, a).collect()}
    mat = np.array([v for _, v in rows])
    expected = (mat @ a.planes.T > 0).astype(int)
    assert all(got[i] == list(expected[i]) for i in range(len(rows)))
    assert got[0] == [0] * 16


def test_index_keys_pack_sampled_bits(spark):
    rows, df = _data(spark, n=50)
    index = lsh.HyperplaneIndex(dim=8, n_planes=12, bits=5, tables=3, seed=4)
    table = {(r.vec_id, r.table_id): r.bucket for r in lsh.lsh_index(df, index).collect()}
    for vec_id, vector in rows:
        sides = [1 if sum(a * b for a, b in zip(vector, plane)) > 0 else 0 for plane in index.planes]
        for t in range(3):
            key = sum(sides[int(p)] << b for b, p in enumerate(index.positions[t]))
            assert table[(vec_id, t)] == key


def test_one_pass_and_joined_probes_agree(spark):
    rows, df = _data(spark, n=300)
    index = lsh.HyperplaneIndex(dim=8, n_planes=16, bits=3, tables=4, seed=9)
    queries = spark.createDataFrame([(1, rows[3][1], 3), (2, rows[0][1], 0), (3, rows[50][1], None)],
                                    "query_id long, vector array<double>, own long")
    streamed = lsh.lsh_neighbors_streamed(queries, df, index, k=None, exclude_id="own").collect()
    old = lsh.BROADCAST_QUERY_ROWS
    lsh.BROADCAST_QUERY_ROWS = 0
    try:
        joined = lsh.lsh_neighbors(queries, df, None, index, k=None, exclude_id="own").collect()
    finally:
        lsh.BROADCAST_QUERY_ROWS = old
    assert (sorted((r.query_id, r["rank"], r.vec_id) for r in streamed)
            == sorted((r.query_id, r["rank"], r.vec_id) for r in joined))
    sims = {(r.query_id, r.vec_id): r.similarity for r in joined}
    assert all(abs(sims[(r.query_id, r.vec_id)] - r.similarity) < 1e-12 for r in streamed)


def test_query_without_candidates_has_no_rows(spark):
    # Every data vector points one way and the query the opposite way, so the
    # query's side of every plane differs from theirs and no bucket is shared.
    rows = [(i, [1.0 + i * 1e-3, 1.0 - i * 1e-3, 0.5]) for i in range(20)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    index = lsh.HyperplaneIndex(dim=3, n_planes=8, bits=4, tables=3, seed=5)
    queries = spark.createDataFrame([(1, [-1.0, -1.0, -0.5])], "query_id long, vector array<double>")
    assert lsh.lsh_neighbors_streamed(queries, df, index, k=3).count() == 0
    assert lsh.lsh_candidates(queries, lsh.lsh_index(df, index), index).count() == 0


def test_probes_cross_the_nearest_planes():
    index = lsh.HyperplaneIndex(dim=6, n_planes=12, bits=5, tables=3, seed=4, probes=9)
    vector = np.random.default_rng(1).normal(size=(1, 6))
    own, found = index.bucket_keys(vector)[0], index.probe_keys(vector)[0]
    for t, positions in enumerate(index.positions):
        distance = np.abs(vector[0] @ index.planes[positions].T) ** 2
        cost = {own[t] ^ flips: sum(distance[b] for b in range(5) if flips >> b & 1)
                for flips in range(32) if bin(flips).count("1") <= 3}
        assert found[t][0] == own[t]
        assert np.allclose([cost[key] for key in found[t]], sorted(cost.values())[:9])


def test_probing_agrees_in_both_searches(spark):
    rows, df = _data(spark, n=300)
    index = lsh.HyperplaneIndex(dim=8, n_planes=32, bits=8, tables=3, seed=9, probes=12)
    queries = spark.createDataFrame([(1, rows[3][1]), (2, rows[0][1]), (3, rows[50][1])], "query_id long, vector array<double>")
    keys, asked = index.bucket_keys(np.array([v for _, v in rows])), index.probe_keys(np.array([rows[i][1] for i in (3, 0, 50)]))
    plain = {(q + 1, i) for q in range(3) for i in range(300) if any(keys[i, t] in asked[q, t] for t in range(3))}
    joined = lsh.lsh_candidates(queries, lsh.lsh_index(df, index), index).collect()
    streamed = lsh.lsh_neighbors_streamed(queries, df, index, k=None).collect()
    assert {(r.query_id, r.vec_id) for r in joined} == {(r.query_id, r.vec_id) for r in streamed} == plain


def test_few_vectors_are_candidates_and_recall_is_high(spark, data_root):
    from strata.plans import lsh as plans
    from strata.sources.tables import read_table
    tables = f"{data_root}/sf0.1"
    recall = plans.lsh_recall(spark, tables).agg({"exact": "sum", "found": "sum"}).first()
    assert recall["sum(found)"] >= 0.9 * recall["sum(exact)"]
    pairs = read_table(spark, tables, "word_vectors").count() * plans.lsh_candidates(spark, tables).select("query_id").distinct().count()
    assert plans.lsh_candidates(spark, tables).count() < 0.07 * pairs


def test_thousands_of_queries_in_one_pass_keep_their_nearest(spark):
    _, df = _data(spark, n=2000)
    index = lsh.HyperplaneIndex(dim=8, n_planes=32, bits=8, tables=2, seed=9)
    queries = df.union(df.where("vec_id < 500")).select((F.monotonically_increasing_id()).alias("query_id"), "vector", F.col("vec_id").alias("own"))
    order = ["query_id", "rank"]
    every = lsh.lsh_neighbors_streamed(queries, df, index, k=None, exclude_id="own")
    assert queries.count() == 2500
    nearest = lsh.lsh_neighbors_streamed(queries, df, index, k=2, exclude_id="own")
    assert nearest.orderBy(order).collect() == every.where("rank <= 2").orderBy(order).collect()
