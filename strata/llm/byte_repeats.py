"""Repeated byte strings: only the first occurrence in the corpus stays.

Winnowed anchors name the regions of text that may repeat. Regions with the same anchor meet in one task,
which sorts them in shards and merges the shards' Burrows-Wheeler transforms to find the repeated intervals.
Windows around very common anchors are spread over the tasks by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.anchors import Regions, repeated_windows, shared_regions, spans_of
from strata.llm.frames import text_key
from strata.llm.transforms import MOST_SHARDS, merged_intervals, sorted_shard

LENGTH = 100
SEED_BYTES = 16
SHARD_BYTES = 50_000
MERGED_BYTES = 1_000_000


def byte_units(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8).astype(np.uint64)


def later_windows(strings: list[bytes], length: int) -> np.ndarray:
    """Windows of distinct ``strings`` that also start earlier, as string * 2**32 + offset, sorted.

    Strings are given in order; of equal windows in one string the first counts as earlier.
    """
    starts = np.cumsum([0] + [len(s) + 1 for s in strings])
    size = max(SHARD_BYTES, starts[-1] // MOST_SHARDS + 1)
    cuts = np.unique(np.r_[np.searchsorted(starts, np.arange(0, starts[-1], size)), len(strings)])
    shards = [sorted_shard(strings[a:b], int(starts[a])) for a, b in zip(cuts[:-1], cuts[1:])]
    place, interval = merged_intervals(shards, length)
    shared = np.r_[False, interval[1:] == interval[:-1]]
    shared[:-1] |= shared[1:]
    place, interval = place[shared], interval[shared]
    string = np.searchsorted(starts, place, "right") - 1
    offset = place - starts[string]
    whole = offset + length < starts[string + 1] - starts[string]
    string, offset, interval = string[whole], offset[whole], interval[whole]
    order = np.lexsort((offset, string, interval))
    string, offset, interval = string[order], offset[order], interval[order]
    later = np.r_[False, interval[1:] == interval[:-1]] if len(interval) else whole[:0]
    return np.sort((string[later].astype(np.int64) << 32) + offset[later])


def repeated_bytes(texts: DataFrame, length: int = LENGTH, seed: int = SEED_BYTES) -> DataFrame:
    """``(key, windows)``: for each of the distinct ``texts``, runs of windows that also start earlier.

    Texts are ordered by their smallest ``doc_id`` (nulls last), then by key. Equal regions are compared once:
    all but the first repeat it. Anchors are merged in parts that stay small in memory, as very common ones are
    not merged. Where an anchor stands in one place of one kind of region, nothing is left to sort.
    """
    def region_bytes(units: np.ndarray, found: Regions) -> list[bytes]:
        data = units.astype(np.uint8)
        return [data[s:s + n + length - 1].tobytes() for s, n in zip(found.start, found.count)]

    def compare(regions: pa.Table) -> pa.RecordBatch:
        held = regions.combine_chunks().sort_by([(c, "ascending") for c in ("none", "doc_id", "a", "b", "start")])
        payload, start, count = held.column("payload").to_pylist(), held.column("start").to_numpy(), held.column("count").to_numpy()
        anchor, several = held.column("anchor").to_pylist(), held.column("several").to_pylist()
        kinds: dict[bytes, int] = {}
        kind_count: dict[int, int] = {}
        firsts = []
        for row, (region, seed_hash) in enumerate(zip(payload, anchor)):
            if kinds.setdefault(region, row) == row:
                firsts.append(row)
                kind_count[seed_hash] = kind_count.get(seed_hash, 0) + 1
        first = np.zeros(len(payload), bool)
        first[firsts] = True
        runs = [np.stack([np.flatnonzero(~first), start[~first], count[~first]])]
        asked = np.array([row for row in firsts if kind_count[anchor[row]] > 1 or several[row]], np.int64)
        parts_needed = sum(len(payload[row]) for row in asked) // MERGED_BYTES + 1
        part = held.column("anchor").to_numpy()[asked] % parts_needed
        for number in range(parts_needed if len(asked) else 0):
            rows = asked[part == number]
            found = later_windows([payload[row] for row in rows], length) if len(rows) else rows
            new = np.flatnonzero(np.r_[True, found[1:] != found[:-1] + 1]) if len(found) else found
            row = rows[found[new] >> 32]
            runs.append(np.stack([row, start[row] + (found[new] & 0xFFFFFFFF), np.diff(np.r_[new, len(found)])]))
        row, begin, size = np.concatenate(runs, axis=1)
        return pa.RecordBatch.from_pydict({"a": held.column("a").combine_chunks().take(pa.array(row)),
                                           "b": held.column("b").combine_chunks().take(pa.array(row)), "start": begin, "count": size})

    return repeated_windows(shared_regions(texts, byte_units, length, seed, region_bytes), compare, firsts=False)


def without_repeated_bytes(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(key, first, n_bytes, kept, spans)`` for the first copy of each of the distinct ``texts``.

    ``kept`` holds the bytes that no earlier occurrence covers; ``spans`` are the maximal removed stretches in
    bytes. Null and empty texts have no bytes; an empty table gives no rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, windows in zip(batch.column("text").to_pylist(), batch.column("windows").to_pylist()):
                data = (text or "").encode("utf-8")
                runs = [np.arange(w["start"], w["start"] + w["count"]) for w in windows or []]
                begins, ends = spans_of(np.concatenate(runs) if runs else np.zeros(0, np.int64), length)
                kept = b"".join(data[int(a):int(b)] for a, b in zip(np.r_[0, ends], np.r_[begins, len(data)]))
                rows.append((len(data), kept, [{"start": a, "length": b - a} for a, b in zip(begins.tolist(), ends.tolist())]))
            span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            kinds = (pa.int64(), pa.binary(), pa.list_(span))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("first"), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))],
                ["key", "first", "n_bytes", "kept", "spans"])

    found = texts.join(repeated_bytes(texts, length), "key", "left")
    return found.mapInArrow(cut, "key struct<a:long NOT NULL,b:long NOT NULL>, first struct<none:boolean,doc_id:long>, n_bytes long, "
                                 "kept binary, spans array<struct<start:long,length:long>>")


def for_each_copy(docs: DataFrame, results: DataFrame, whole: dict[str, Column], text: str = "text", length: int = LENGTH) -> DataFrame:
    """Results of distinct texts for every row of ``docs``; a later copy takes the values in ``whole`` instead.

    Later copies have a greater ``doc_id`` than the first. Texts shorter than ``length`` never repeat, and rows
    with the same id and text are all first.
    """
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")
    joined = docs.select("doc_id", text_key(text).alias("key"), place.alias("place")).join(results, "key")
    later = (F.col("place") > F.col("first")) & (F.col("n_bytes") >= length)
    return joined.select("doc_id", "n_bytes", *[F.when(later, value).otherwise(F.col(c)).alias(c) for c, value in whole.items()])
