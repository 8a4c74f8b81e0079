"""SimHash near-duplicates: fingerprints that differ in at most three bits belong together.

A fingerprint is cut into two halves. Of three differing bits at most one lies in one of the
halves, so two such fingerprints agree on that half once the right bit is left out. Each
fingerprint is filed under its 64 halves with one bit left out, and only those that meet
under a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import components
from strata.llm.frames import text_key, unused_name, written_once

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
COMPARE_DIRECTLY = 64


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is set when more than half of the text's shingle hashes have it; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[size - 1:])], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprints of a text column as 64-bit integers (the top bit is the sign)."""
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of_texts(F.col(text))


def linked_in_group(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Enough close pairs of a group to connect all that its close pairs connect."""
    links, left = [], prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = np.bitwise_count(left ^ node) <= distance
            if near.any():
                links += [(node, other) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def close_pairs(group: np.ndarray, prints: np.ndarray, distance: int,
                other_half: np.ndarray | None = None) -> list[np.ndarray]:
    """Links between fingerprints of the same group.

    Small groups are compared pair by pair. Large ones are first filed anew under the quarters of
    the half that is still open (``other_half`` gives its lowest bit), again with one bit left out.
    """
    order = np.argsort(group, kind="stable")
    group, prints = group[order], prints[order]
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    sizes = np.diff(edges)
    member_of = np.repeat(sizes, sizes)
    found = []
    small = member_of <= COMPARE_DIRECTLY
    g, p = group[small], prints[small]
    for shift in range(1, int(sizes[sizes <= COMPARE_DIRECTLY].max(initial=1))):
        near = (g[shift:] == g[:-shift]) & (np.bitwise_count(p[shift:] ^ p[:-shift]) <= distance)
        found.append(np.stack([p[:-shift][near], p[shift:][near]]))
    g, p = group[~small], prints[~small]
    if len(g) and other_half is not None:
        lowest = other_half[order][~small].astype(np.uint64)
        for quarter in (0, 16):
            for bit in range(quarter, quarter + 16):
                kept = np.uint64((0xFFFF << quarter) & ~(1 << bit)) << lowest
                keys = np.stack([g.astype(np.uint64), p & kept])
                found += close_pairs(np.unique(keys, axis=1, return_inverse=True)[1].ravel(), p, distance)
    elif len(g):
        for first in np.flatnonzero(np.r_[True, g[1:] != g[:-1]]):
            links = linked_in_group(p[first:first + np.searchsorted(g[first:], g[first], "right")], distance)
            if links:
                found.append(np.array(links, np.uint64).T)
    return found


def half_without(bit: int) -> int:
    """A mask of the half that holds ``bit``, without that bit, as a signed 64-bit integer."""
    mask = (0xFFFFFFFF << (bit & 32)) & ~(1 << bit)
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)``: links between the distinct fingerprints of ``prints(fingerprint)``.

    Every pair within ``distance`` (three at most) is linked directly or over others.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError("two halves only serve distances up to three")
    without = F.element_at(F.array(*[F.lit(half_without(bit)) for bit in range(64)]), F.col("bit") + 1)
    filed = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
             .select(F.col("bit").cast("byte").alias("bit"), F.col("fingerprint").bitwiseAND(without).alias("part"),
                     "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        bit, part, prints = (table.column(c).to_numpy() for c in ("bit", "part", "fingerprint"))
        order = np.lexsort((part, bit))
        bit, part, prints = bit[order], part[order], prints[order].astype(np.uint64)
        group = np.cumsum(np.r_[False, (bit[1:] != bit[:-1]) | (part[1:] != part[:-1])])
        pairs = close_pairs(group, prints, distance, np.where(bit < 32, 32, 0))
        if pairs and (found := np.concatenate(pairs, axis=1)).size:
            a, b = np.unique(found, axis=1).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return filed.repartition("bit", "part").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(fingerprint, component_id)`` for all fingerprints of ``prints(doc_id, fingerprint)``.

    ``component_id`` is the smallest ``doc_id`` that links reach; null ids only count when there
    is no other.
    """
    first = written_once(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(fingerprint_links(first, distance)).withColumnRenamed("node", "fingerprint")
    placed = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return written_once(placed.join(smallest, "component").select("fingerprint", "component_id", "component"))


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Null, empty and blank texts share fingerprint 0 and are linked like any other; repeated rows
    stay repeated. An empty table gives no rows.
    """
    prints = written_once(docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint")))
    groups = near_duplicate_groups(prints, distance)
    return prints.join(groups.drop("component"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only one row of each near-duplicate group: the one with the smallest ``doc_id``.

    A null id loses to any other; equal ids are decided by a hash of the text, and of fully
    equal rows one stays. All columns are kept.
    """
    key = unused_name(docs, "row_key")
    prints = written_once(docs.select("doc_id", text_key("text", "doc_id").alias("key"),
                                      fingerprint("text", shingle).alias("fingerprint")))
    groups = near_duplicate_groups(prints, distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    chosen = (prints.join(groups.select("fingerprint", "component"), "fingerprint")
              .groupBy("component").agg(F.min_by("key", order).alias(key)).select(key))
    kept = docs.withColumn(key, text_key("text", "doc_id")).join(written_once(chosen), key, "left_semi")
    return kept.dropDuplicates([key]).select(*docs.columns)
