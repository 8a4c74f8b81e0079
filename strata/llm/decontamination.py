"""Benchmark decontamination: find verbatim benchmark passages with suffix arrays of the training text.

Each batch of documents is one shard. Only words that occur in the benchmark can be part of
a match, so a shard's suffix array holds the places where enough of them follow each other.
Every window of the benchmark is found there by binary search. Windows that follow each other both in
the text and in one item are one longer match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import unused_name

WINDOW_WORDS = 10
BLOCK_BYTES = 16_000_000

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

MATCH_SCHEMA = ("struct<n_words:long,n_hit:long,items:array<string>,"
                "spans:array<struct<start:long,length:long>>,longest:struct<start:long,length:long>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(WORD_BYTES).split()


class PassageIndex:
    """The windows of a block of benchmark items, as number sequences over the block's words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            if words := tuple(words_of(text)):
                texts.setdefault(words, set()).add(item)
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for words in texts for w in words}))}
        found: dict[tuple[int, ...], set[int]] = {}
        stands: dict[tuple[int, ...], list[int]] = {}
        begin = 0
        self.names = [sorted(names) for names in texts.values()]
        for which, words in enumerate(texts):
            numbers = [self.number[w] for w in words]
            size = min(window, len(numbers))
            for at in range(len(numbers) - size + 1):
                found.setdefault(tuple(numbers[at:at + size]), set()).add(which)
                stands.setdefault(tuple(numbers[at:at + size]), []).append(begin + at)
            begin += len(numbers) + 1  # windows of different items never follow each other
        self.sizes = np.array([len(w) for w in found], np.int64)
        self.owners = [sorted(which) for which in found.values()]
        self.stands = np.array([at for places in stands.values() for at in places], np.int64)
        self.stands_from = np.cumsum([0] + [len(places) for places in stands.values()])
        self.window, self.shortest = window, int(self.sizes.min(initial=window))
        low = np.zeros((len(found), window), ">u4")
        high = np.full((len(found), window), 0xFFFFFFFF, ">u4")
        for row, numbers in enumerate(found):
            low[row, :len(numbers)] = high[row, :len(numbers)] = numbers
        self.low, self.high = self._keys(low), self._keys(high)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of numbers as byte strings that sort alike."""
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()

    def _match_starts(self, places: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Where the longest match with one item starts that ends with each found window; ``places`` ascend."""
        starts = places.copy()
        held = begun = places[:0]
        for i, (place, w) in enumerate(zip(places.tolist(), windows.tolist())):
            now = self.stands[self.stands_from[w]:self.stands_from[w + 1]]
            start = np.full(len(now), place)
            if i and places[i - 1] == place - 1:
                at = np.minimum(np.searchsorted(held, now - 1), len(held) - 1)
                start = np.where(held[at] == now - 1, begun[at], place)
            starts[i] = start.min()
            held, begun = now, start
        return starts

    def search(self, texts: pa.Array, before: pa.Array) -> list[tuple]:
        """For each text: its words, the words inside matches, the items matched, the matched stretches
        and the longest match with one item.

        ``before`` holds what other blocks found in the same texts; it is included.
        """
        number = self.number.get
        numbered = [[number(w, 0) for w in words_of(text.as_py())] for text in texts]
        lengths = np.array([len(n) for n in numbered], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1  # a zero stands between documents
        total = int(lengths.sum() + len(lengths))
        ids = np.zeros(total + self.window, np.uint32)
        for start, n in zip(starts, numbered):
            ids[start:start + len(n)] = n
        gaps = np.flatnonzero(ids == 0)
        run = gaps[np.searchsorted(gaps, np.arange(total))] - np.arange(total)
        places = np.flatnonzero(run >= self.shortest)
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(ids, self.window)[places].astype(">u4"))
        order = np.argsort(suffixes, kind="stable")
        places, suffixes = places[order], suffixes[order]
        first = np.searchsorted(suffixes, self.low, "left")
        last = np.searchsorted(suffixes, self.high, "right")

        edge = np.zeros(total + self.window + 1, np.int64)
        items: list[set[int]] = [set() for _ in numbered]
        hits = np.flatnonzero(last > first)
        found = np.concatenate([places[:0], *(places[first[w]:last[w]] for w in hits)])
        which = np.repeat(hits, (last - first)[hits])
        order = np.lexsort((found, self.sizes[which] == self.window))
        found, which = found[order], which[order]
        short = int((self.sizes[which] < self.window).sum())
        match = np.r_[found[:short], self._match_starts(found[short:], which[short:])]
        longest: list[tuple[int, int] | None] = [None] * len(numbered)
        for doc, start, size in zip((np.searchsorted(starts, match, "right") - 1).tolist(), match.tolist(), (found + self.sizes[which] - match).tolist()):
            longest[doc] = min(longest[doc] or (0, 0), (-size, int(start - starts[doc])))
        for w in hits:
            at = places[first[w]:last[w]]
            np.add.at(edge, at, 1)
            np.add.at(edge, at + self.sizes[w], -1)
            for doc in np.unique(np.searchsorted(starts, at, "right") - 1):
                items[doc].update(self.owners[w])
        names = [{name for which in found for name in self.names[which]} for found in items]
        for doc, earlier in enumerate(before.to_pylist()):
            if earlier:
                names[doc].update(earlier["items"])
                if earlier["longest"]:
                    longest[doc] = min(longest[doc] or (0, 0), (-earlier["longest"]["length"], earlier["longest"]["start"]))
                for span in earlier["spans"]:
                    edge[starts[doc] + span["start"]] += 1
                    edge[starts[doc] + span["start"] + span["length"]] -= 1
        hit = np.concatenate([[0], np.cumsum(edge[:total]) > 0, [0]]).astype(np.int8)
        turns = np.diff(hit)
        begins, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        owner = np.searchsorted(starts, begins, "right") - 1
        spans: list[list] = [[] for _ in numbered]
        for doc, begin, end in zip(owner, begins, ends):
            spans[doc].append({"start": int(begin - starts[doc]), "length": int(end - begin)})
        return [(int(n), sum(s["length"] for s in spans[i]),
                 sorted(names[i]), spans[i], longest[i] and {"start": longest[i][1], "length": -longest[i][0]})
                for i, n in enumerate(lengths)]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark ``(item_id, text)`` in blocks of about ``BLOCK_BYTES``, fetched one at a time."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = int(size // BLOCK_BYTES) + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for number in range(count):
        yield [tuple(row) for row in items.where(block == number).collect()]


def searcher(index: PassageIndex):
    """A column function that searches texts for the passages of one block."""
    @F.arrow_udf(MATCH_SCHEMA)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = index.search(texts, before)
        stretch = pa.struct([("start", pa.int64()), ("length", pa.int64())])
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(stretch), stretch)
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "items", "spans", "longest"])

    return search


def matches(docs: DataFrame, benchmark: DataFrame, column: str, text: str = "text",
            window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``column``: what each text shares with the benchmark.

    A window is ``window`` consecutive words of an item; a shorter item is one window. The struct
    holds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (ids of the
    items with an occurring window, sorted as strings), ``spans`` (maximal matched stretches
    in words, of any items) and ``longest`` (the first of the longest matches with a single item; null if none). Null or empty texts have no words and match nothing, nor do items without words;
    repeated items count once. Rows stay where they are: nothing is shuffled. A benchmark too large
    for one block is searched block by block, each adding to the result.
    """
    found = docs.withColumn(column, F.lit(None).cast(MATCH_SCHEMA))
    for items in benchmark_blocks(benchmark):
        found = found.withColumn(column, searcher(PassageIndex(items, window))(F.col(text), F.col(column)))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark window; all columns stay as they are."""
    found = unused_name(docs, "benchmark_match")
    return matches(docs, benchmark, found, text).where(F.col(found)["n_hit"] == 0).drop(found)
