"""The weighted draw against a plain sort of all scores."""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from strata.llm.resampling import Features, drawn, noise, resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text, longest, size):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))
    return words, [crc32(" ".join(words[i:i + n]).encode()) % size for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_sort(spark, longest):
    features = Features(longest, 97)
    texts = [None, "", "ÄÖ ä-ö", *[" ".join(f"W{i * j % 23}" for j in range(i % 40)) for i in range(300)], "long " * 50_000]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    target = ["w1 w2 w3 w4", None, "W7 w7"]
    got = resampled(spark.createDataFrame(rows, "doc_id long, text string, score string"),
                    spark.createDataFrame([(t,) for t in target], "text string"), percent=25, least_words=5, features=features).collect()
    seen = [_buckets(text, longest, 97) for text in texts]
    s, t = Counter(b for _, bs in seen for b in bs), Counter(b for text in target for b in _buckets(text, longest, 97)[1])
    sizes = s.total() + 97, t.total() + 97
    weights = [sum(math.floor(1000 * math.log((t[b] + 1) * sizes[0] / ((s[b] + 1) * sizes[1]))) for b in bs) for _, bs in seen]
    scores = [w + noise(2024, i) for i, w in enumerate(weights)]
    long_enough = [i for i, (words, _) in enumerate(seen) if len(words) >= 5]
    ranks = {i: r for r, i in enumerate(sorted(long_enough, key=lambda i: (-scores[i], i))[:len(long_enough) // 4], 1)}
    assert sorted(tuple(r) for r in got) == [(i, len(bs), weights[i], scores[i], ranks.get(i)) for i, (_, bs) in enumerate(seen)]


def test_ties_are_settled_by_the_next_column(spark):
    rows = [(value % 3, tie % 4, row) for row, (value, tie) in enumerate((i * 7 % 5, i * 3 % 11) for i in range(200))]
    table = spark.createDataFrame(rows, "a long, b long, row long")
    for n in (0, 1, 17, 100, 199, 200):
        assert sorted(r.row for r in table.where(drawn(table, n, ("a", "b", "row"))).collect()) == sorted(r[2] for r in sorted(rows)[:n])


def test_repeated_rows_nulls_and_empty_tables(spark):
    twice = spark.createDataFrame([(1, "same words here")] * 10 + [(None, "no id at all")], "doc_id long, text string")
    got = resampled(twice, twice.limit(0), percent=50, least_words=3)
    assert sorted(r["rank"] for r in got.where(F.col("rank").isNotNull()).collect()) == [1, 2, 3, 4, 5]
    assert got.count() == 11
    assert resampled(twice.limit(0), twice).collect() == []
