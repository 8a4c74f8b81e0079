"""Repeated passages of words: compare the windows around winnowed anchors by hash, join equal ones to maximal repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from strata.llm.anchors import Regions, distinct_texts, mixed, repeated_windows, run_hashes, shared_regions, spans_of

WINDOW_WORDS = 35
SEED_WORDS = 8
REMEMBERED_WORDS = 300_000

SPANS = "spans array<struct<start:long,length:long>>"


class WordHashes(dict):
    """The 64-bit hash of each word, remembered for words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


HASHES = WordHashes()


def word_units(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8").split()
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def repeated_passages(texts: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``(key, spans)``: the maximal repeats, in words, of each of the distinct ``texts``.

    Regions around a shared anchor meet in one task, where the windows that they cover are compared by
    128 bits of hash. Windows around a very common anchor are spread over the tasks by that hash. A window repeats when its words start anywhere else, in the same text or another.
    """
    def windows(units: np.ndarray, found: Regions) -> list[bytes]:
        if not len(found.start):
            return []
        both = np.stack([run_hashes(units, window), run_hashes(mixed(units, units), window)], axis=1)
        return [both[s:s + n].tobytes() for s, n in zip(found.start, found.count)]

    def compare(held: pa.Table) -> pa.RecordBatch:
        count = held.column("count").to_numpy()
        hashes = np.frombuffer(b"".join(held.column("payload").to_pylist()), np.uint64).reshape(-1, 2)
        order = np.lexsort((hashes[:, 1], hashes[:, 0]))
        same = (hashes[order[1:]] == hashes[order[:-1]]).all(axis=1)
        repeats = np.zeros(len(hashes), bool)
        repeats[order] = np.r_[False, same] | np.r_[same, False]
        row = np.repeat(np.arange(len(count)), count)
        start = np.arange(len(hashes)) - np.repeat(np.cumsum(count) - count, count) + held.column("start").to_numpy()[row]
        row, start = row[repeats], start[repeats]
        new = np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)] if len(row) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        return pa.RecordBatch.from_pydict({
            **{c: held.column(c).combine_chunks().take(pa.array(row[first])) for c in ("a", "b")}, "start": start[first],
            "count": np.diff(np.r_[first, len(row)])})

    return repeated_windows(shared_regions(texts, word_units, window, seed, windows), compare, firsts=True)


def without_repeated_passages(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(key, n_words, kept, spans)`` for each of the distinct ``texts``.

    All occurrences of a passage of ``window`` words or more that stands anywhere else go, the first one too.
    ``kept`` joins the words that are left with single spaces; ``spans`` are the removed stretches in words.
    Exact copies repeat each other, so a copied text keeps nothing if it is long enough. Null and empty
    texts have no words; an empty table gives no rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copies, windows in zip(*(batch.column(c).to_pylist() for c in ("text", "copies", "windows"))):
                words = (text or "").encode("utf-8").split()
                runs = [np.arange(w["start"], w["start"] + w["count"]) for w in windows or []]
                starts = np.concatenate(runs) if runs else np.zeros(0, np.int64)
                if copies > 1:
                    starts = np.arange(max(0, len(words) - window + 1))
                begins, ends = spans_of(starts, window)
                kept = [w for a, b in zip(np.r_[0, ends], np.r_[begins, len(words)]) for w in words[int(a):int(b)]]
                spans = [{"start": a, "length": b - a} for a, b in zip(begins.tolist(), ends.tolist())]
                rows.append((len(words), b" ".join(kept).decode(), spans))
            span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            kinds = (pa.int64(), pa.string(), pa.list_(span))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))],
                ["key", "n_words", "kept", "spans"])

    found = texts.join(repeated_passages(texts, window), "key", "left")
    return found.mapInArrow(cut, f"key struct<a:long NOT NULL,b:long NOT NULL>, n_words long, kept string, {SPANS}")
