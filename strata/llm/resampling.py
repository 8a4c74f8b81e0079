"""Importance resampling: draw documents that look like a target collection.

A document's weight is the log ratio of how likely its word runs are in the target and in the corpus, both
counted in hashed buckets. Noise on top of the weights turns "the highest scores" into a weighted draw. The
cutoff is found by counting scores above ever closer thresholds, so the scores are never sorted as a whole;
only the rows drawn are put in order.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import written_once

BUCKETS = 10_000
THRESHOLDS = 15
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed to ``buckets``; words are letters, digits and anything beyond ASCII."""

    longest: int = 1
    buckets: int = BUCKETS

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words and the bucket of every feature, repeats included."""
        words = (text or "").encode("utf-8").translate(WORD_BYTES).split()
        runs = list(words)
        for size in range(2, self.longest + 1):
            runs += [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
        return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % self.buckets


def bucket_counts(docs: DataFrame, features: Features) -> np.ndarray:
    """How many features of ``docs(text)`` fall in each bucket; each task hands over one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features.of(text.as_py())[1], minlength=features.buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    counts = np.zeros(features.buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a weight: 1000 times the log ratio of its smoothed shares, rounded down."""
    s_all, t_all, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """A draw from the Gumbel distribution, times 1000 and rounded down, that depends on ``seed`` and ``doc_id`` alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, features: Features, seed: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` for every row of ``docs(doc_id, text)``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n_words, buckets = features.of(text.as_py())
                weight = int(gains[buckets].sum())
                rows.append((doc_id, n_words, len(buckets), weight, weight + noise(seed, doc_id)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def value_at(rows: DataFrame, value: str, place: int) -> tuple[int, int]:
    """The ``place``-th smallest ``value`` of ``rows``, from 1, and how many values are smaller.

    Each job counts the values up to several thresholds at once and leaves a small part of the range.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    below = 0
    while low < high:
        cuts = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(F.col(value) <= F.lit(cut)) for cut in cuts]).first()
        for cut, count in zip(cuts, counts):
            if count >= place:
                high = cut
                break
            low, below = cut + 1, count
    return low, below


def drawn(rows: DataFrame, n: int, order: tuple[str, ...]) -> Column:
    """A condition that holds for the first ``n`` of ``rows``, ordered by the whole numbers ``order``.

    Rows that tie with the last one are told apart by the next column of ``order``. Its last column has to
    differ in every row.
    """
    if n <= 0:
        return F.lit(False)
    inside, tied = F.lit(False), F.lit(True)
    for value in order:
        cut, below = value_at(rows.where(tied), value, n)
        inside, tied = inside | (tied & (F.col(value) < F.lit(cut))), tied & (F.col(value) == F.lit(cut))
        n -= below
    return inside | tied


def ranked_rows(rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``rank`` from 1 in this order: dealt out by ranges, so each task only adds what lies before it."""
    place = F.monotonically_increasing_id()
    placed = written_once(rows.orderBy(*order).withColumn("place", place))
    part = F.shiftright("place", 33)
    before, starts = 0, {}
    for row in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        starts[row.part], before = before, before + row.n
    if not starts:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    firsts = placed.sparkSession.createDataFrame(list(starts.items()), "part long, first long")
    return (placed.withColumn("part", part).join(F.broadcast(firsts), "part")
            .withColumn("rank", F.col("first") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("part", "first", "place"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
              features: Features = Features()) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs(doc_id, text)``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn, rounded down;
    their ``rank`` counts from 1 at the highest score. Ties go to the smaller ``doc_id``, nulls last. The
    others have no rank. Null and empty texts have no features and weight 0. Repeated rows count and are
    drawn like any other. ``target(text)`` is the collection to resemble; without any text in it, rare
    buckets weigh more.
    """
    gains = bucket_gains(bucket_counts(docs, features), bucket_counts(target, features))
    last_id = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    rows = written_once(scored(docs, gains, features, seed).withColumns(
        {"row": F.monotonically_increasing_id(), "rising": -F.col("score"), "id_order": last_id}))
    long_enough = F.col("n_words") >= least_words
    order = ("rising", "id_order", "row")
    taken = long_enough & drawn(rows.where(long_enough), percent * rows.where(long_enough).count() // 100, order)
    rest = rows.where(~taken).withColumn("rank", F.lit(None).cast("long"))
    return ranked_rows(rows.where(taken), order).unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
