"""Vector codes against distances from every part to every entry."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.vector_codes import coded_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, parts string"


def _plain(vectors, parts, size, rounds):
    held = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64).reshape(len(vectors), parts, -1)
    books = held[:size].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = np.square(held.transpose(1, 0, 2)[:, :, None] - books[:, None]).sum(axis=3)
        codes = away.argmin(axis=2)
        for part in range(parts if turn < rounds else 0):
            for entry in range(books.shape[1]):
                own = held[codes[part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    return codes.T.tolist(), away.min(axis=2).sum(axis=0).tolist(), books


@pytest.mark.parametrize("n_pivots", [1, 5])
def test_codes_equal_all_distances(spark, n_pivots):
    rng = np.random.default_rng(2)
    vectors = [*(rng.normal(0, 1, (12, 8))[rng.integers(0, 12, 300)] + rng.normal(0, 0.05, (300, 8))).round(2).tolist(), [0.5] * 8, [0.5] * 8]
    bad = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [1e9] * 8]
    rows = [(i, v, None if i % 3 else i % 2, "x") for i, v in enumerate(vectors)] + [(-1 - i, v, 1, "x") for i, v in enumerate(bad)]
    coded, books = coded_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, n_entries=20, rounds=3, n_pivots=n_pivots)
    got = sorted(coded.collect())
    codes, errors, want = _plain(vectors, 2, 20, 3)
    assert [r.vec_id for r in got] == list(range(len(vectors)))
    assert [r.codes for r in got] == codes and [r.error for r in got] == errors
    assert (books == want).all()


def test_few_or_no_rows(spark):
    rows = spark.createDataFrame([(5, [0.1, 0.2], 1, "x"), (6, [0.3, 0.2], 1, "x"), (5, [0.1, 0.2], 1, "x")], SCHEMA)
    coded, books = coded_vectors(rows, parts=2)
    assert books.shape == (2, 3, 1) and {r.error for r in coded.collect()} == {0}
    coded, books = coded_vectors(rows.limit(0), parts=2)
    assert coded.collect() == [] and books.size == 0
