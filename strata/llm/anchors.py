"""Winnowed anchors: find the stretches of text that may repeat elsewhere.

Of all short runs inside a window, the one with the smallest hash is the window's anchor. Equal windows
have equal anchors, wherever they stand, so a window can only repeat where its anchor does. Neighbouring
windows mostly share an anchor, so there are far fewer anchors than windows. An anchor that stands in very
many places, as in a line that a whole site repeats, says little: its windows are told apart by hashes of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import text_key

UNITS_AT_ONCE = 1_000_000
MOST_REGIONS = 10_000
REGIONS_AT_ONCE = 50_000
MIXERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two, in this order."""
    x = (a * MIXERS[0] + b) * MIXERS[1]
    return x ^ (x >> np.uint64(29))


def run_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` units, made of ever longer runs."""
    length = 1
    while 2 * length <= size:
        units, length = mixed(units[:-length], units[length:]), 2 * length
    return units if length == size else mixed(units[:length - size], units[size - length:])


def smallest_in_span(hashes: np.ndarray, span: int) -> np.ndarray:
    """Where the first smallest hash lies in each run of ``span`` hashes; only their upper 32 bits count."""
    low = np.uint64(32)
    best, length = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * length <= span:
        best, length = np.minimum(best[:-length], best[length:]), 2 * length
    best = best if length == span else np.minimum(best[:length - span], best[span - length:])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


@dataclass
class Regions:
    """Stretches of neighbouring windows with equal anchors: text, first window, number of windows and anchor.

    ``several`` tells whether the anchor stands in more than one place, as in a text that repeats one word.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    several: np.ndarray

    def where(self, mask: np.ndarray) -> Regions:
        return Regions(*[values[mask] for values in vars(self).values()])


def single_windows(units: np.ndarray, found: Regions, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window of the regions: its region, its start and 128 bits of hash, in two columns."""
    size = found.count + window - 1
    region = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(region)) - np.repeat(np.cumsum(size) - size, size)
    covered = units[found.start[region] + offset]
    whole = np.flatnonzero(offset < found.count[region])
    hashes = [run_hashes(u, window)[whole] if len(whole) else u for u in (covered, mixed(covered, covered))]
    return region[whole], (found.start[region] + offset)[whole], np.stack(hashes, axis=1).astype(np.int64)


def anchored_regions(units: np.ndarray, lengths: np.ndarray, window: int, gram: int) -> Regions:
    """The regions of several texts whose units follow each other; starts count from the first text."""
    if len(units) < window:
        return Regions(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64), np.zeros(0, bool))
    grams = run_hashes(units, gram)
    place = smallest_in_span(grams, window - gram + 1)
    text = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.flatnonzero(text[:len(place)] == text[window - 1:])
    text, place = text[starts], place[starts]
    if not len(starts):
        return anchored_regions(units[:0], lengths, window, gram)
    anchor = grams[place]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[new[1:], len(starts)] - 1
    return Regions(text[new], starts[new], last - new + 1, anchor[new], place[new] != place[last])


def grouped(texts: pa.Array, units_of: Callable[[str | None], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Units of consecutive texts, up to about a million at once: first text, all units, their lengths."""
    held: list[np.ndarray] = []
    first = total = 0
    for i, text in enumerate(texts):
        held.append(units_of(text.as_py()))
        total += len(held[-1])
        if total >= UNITS_AT_ONCE or i == len(texts) - 1:
            yield first, np.concatenate(held), np.array([len(u) for u in held])
            held, first, total = [], i + 1, 0


def distinct_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(key, text, copies, first)``: every text once; ``first`` is the smallest ``doc_id``, nulls last.

    Several steps read these rows. All take every column, so that Spark shuffles the texts only once.
    """
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")
    return (docs.select(text_key(text).alias("key"), F.col(text).alias("text"), order.alias("place"))
            .groupBy("key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"), F.min("place").alias("first")))


def for_each_document(docs: DataFrame, results: DataFrame, text: str = "text") -> DataFrame:
    """Results of distinct texts (by ``key``) for every row of ``docs``, repeated rows included."""
    return docs.select("doc_id", text_key(text).alias("key")).join(results, "key").drop("key")


def shared_regions(texts: DataFrame, units_of: Callable[[str | None], np.ndarray], window: int, gram: int,
                   payload: Callable[[np.ndarray, Regions], list[bytes]]) -> DataFrame:
    """``(anchor, other, key, first, start, count, several, payload)``: the regions whose anchor occurs twice or more.

    ``units_of`` cuts a text into hashed units. ``payload`` gives what is needed to compare regions. Where an
    anchor has more than ``MOST_REGIONS`` regions, each of their windows is a row of its own, without payload:
    ``anchor`` and ``other`` are then the window's hash. ``other`` is null for regions.
    """
    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, units, lengths in grouped(batch.column("text"), units_of):
                found = anchored_regions(units, lengths, window, gram)
                twice = found.where(found.several)
                text, anchor = np.r_[found.text, twice.text], np.r_[found.anchor, twice.anchor]
                order = np.lexsort((anchor, text))
                text, anchor = text[order], anchor[order]
                new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])][:len(text)])
                yield pa.RecordBatch.from_pydict({"key": batch.column("key").take(pa.array(text[new] + first)),
                                                  "anchor": anchor[new].astype(np.int64), "times": np.diff(np.r_[new, len(text)])})

    def cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("anchors")
            for first, units, lengths in grouped(batch.column("text"), units_of):
                found = anchored_regions(units, lengths, window, gram)
                asked = wanted.slice(first, len(lengths))
                owner = np.repeat(np.arange(len(lengths)), asked.value_lengths().to_numpy(zero_copy_only=False))
                here = np.isin(mixed(found.anchor, found.text.astype(np.uint64)),
                               mixed(asked.flatten().to_numpy().astype(np.uint64), owner.astype(np.uint64)))
                found = found.where(here)
                common = np.isin(found.anchor.astype(np.int64), batch.column("common").slice(first, len(lengths)).flatten().to_numpy())
                begins = np.cumsum(lengths) - lengths
                if common.any():
                    spread = found.where(common)
                    region, start, hashes = single_windows(units, spread, window)
                    at = pa.array(spread.text[region] + first)
                    yield pa.RecordBatch.from_pydict({
                        "anchor": hashes[:, 0], "other": hashes[:, 1], "key": batch.column("key").take(at),
                        "first": batch.column("first").take(at), "start": start - begins[spread.text[region]],
                        "count": np.ones(len(at), np.int64), "several": np.zeros(len(at), bool), "payload": pa.nulls(len(at), pa.binary())})
                    found = found.where(~common)
                at = pa.array(found.text + first)
                yield pa.RecordBatch.from_pydict({
                    "anchor": found.anchor.astype(np.int64), "other": pa.nulls(len(at), pa.int64()), "key": batch.column("key").take(at),
                    "first": batch.column("first").take(at), "start": found.start - begins[found.text],
                    "count": found.count, "several": found.several, "payload": pa.array(payload(units, found), pa.binary())})

    key, place = "key struct<a:long NOT NULL,b:long NOT NULL>", "first struct<none:boolean,doc_id:long>"
    placed = texts.mapInArrow(count_anchors, f"{key}, anchor long, times long")
    shared = placed.groupBy("anchor").agg(F.sum("times").alias("n")).where(F.col("n") > 1)
    common = F.when(F.col("n") > MOST_REGIONS, F.col("anchor"))
    wanted = placed.join(shared, "anchor").groupBy("key").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list(common).alias("common"))
    return texts.join(wanted, "key").mapInArrow(
        cut_regions, f"anchor long, other long, {key}, {place}, start long, count long, several boolean, payload binary")


def repeated_windows(regions: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], firsts: bool) -> DataFrame:
    """``(key, windows)``: the runs of windows that ``compare`` finds in regions with equal anchors, by text.

    ``compare`` gets all regions of some anchors at a time and gives ``(a, b, start, count)``. Single windows
    follow each other in order of their hashes and places; all that repeat count, or all but the first if not
    ``firsts``. So a task never holds more than a few groups, however often an anchor or a window occurs.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last, counted = None, False
        for batch in batches:
            single = batch.column("other").is_valid()
            windows = batch.filter(single).select(["anchor", "other", "a", "b", "start", "count"])
            if windows.num_rows:
                rows = pa.Table.from_batches([windows] if last is None else [last, windows])
                hashes = np.stack([rows.column("anchor").to_numpy(), rows.column("other").to_numpy()])
                same = (hashes[:, 1:] == hashes[:, :-1]).all(axis=0)
                repeats = np.r_[False, same] | (np.r_[same, False] & firsts)
                known = bool(repeats[-1])
                repeats[0] &= not counted
                last, counted = windows.slice(windows.num_rows - 1), known
                yield from rows.select(["a", "b", "start", "count"]).filter(pa.array(repeats)).to_batches()
            held.append(batch.filter(pc.invert(single)))
            if sum(part.num_rows for part in held) >= REGIONS_AT_ONCE:
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield compare(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if sum(part.num_rows for part in held):
            yield compare(pa.Table.from_batches(held))

    flat = regions.select("anchor", "other", "key.*", "first.*", "start", "count", "several", "payload")
    order = ["anchor", "other"] if firsts else ["anchor", "other", "none", "doc_id", "a", "b", "start"]
    found = flat.repartition("anchor").sortWithinPartitions(*order).mapInArrow(
        compared, "a long NOT NULL, b long NOT NULL, start long, count long")
    return found.groupBy(F.struct("a", "b").alias("key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "count"))).alias("windows"))


def spans_of(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows at sorted ``starts`` as the maximal stretches that they cover: begins and ends."""
    new = np.flatnonzero(np.r_[True, starts[1:] > starts[:-1] + window]) if len(starts) else starts
    return starts[new], starts[np.r_[new[1:], len(starts)].astype(np.int64) - 1] + window if len(starts) else starts
