"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The distances from every part to a few fixed pivots are measured once. In each round they bound the distance
to an entry from below, as a part and an entry that lie differently far from a pivot cannot be close. Entries
are tried in the order of that bound, and exact distances are only computed until no other entry can be nearer.
All values are whole numbers, so results do not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.vectors import all_finite
from strata.llm.frames import written_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
PIVOTS = 8
LARGEST = 100_000.0
ROWS_AT_ONCE = 2_000


def distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances of whole-number vectors, all to all."""
    return np.sqrt(np.square(rows[:, None].astype(float) - others[None]).sum(axis=2))


def nearest_entries(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row and its squared distance; ties go to the smaller number."""
    from_pivots = distances(entries, pivots)
    bound = np.zeros((len(rows), len(entries)))
    for pivot in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - from_pivots[None, :, pivot]), out=bound)
    # Room for the rounding of square roots: an entry this close is still measured exactly.
    bound = np.square(np.maximum(bound - 1e-6 * (1 + bound), 0))
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(rows), np.iinfo(np.int64).max)
    chosen = np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))
    for turn in range(len(entries)):
        entry = order[active, turn]
        possible = bound[active, entry] <= best[active]
        active, entry = active[possible], entry[possible]
        if not len(active):
            break
        error = np.square(rows[active] - entries[entry]).sum(axis=1)
        better = (error < best[active]) | ((error == best[active]) & (entry < chosen[active]))
        best[active[better]], chosen[active[better]] = error[better], entry[better]
    return chosen, best


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Codebooks:
    """The entries of each part position, and the pivots that stay the same in all rounds."""

    def __init__(self, entries: np.ndarray, n_pivots: int):
        self.entries = entries
        self.pivots = entries[:, np.unique(np.linspace(0, entries.shape[1] - 1, n_pivots).astype(int))].copy()

    def measured(self, parts: np.ndarray) -> np.ndarray:
        """Distances from ``parts[row, position]`` to the pivots of their position."""
        return np.stack([distances(parts[:, i], pivots) for i, pivots in enumerate(self.pivots)], axis=1)

    def assigned(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances for ``parts[row, position]``."""
        found = [nearest_entries(parts[:, i], to_pivots[:, i], entries, pivots)
                 for i, (entries, pivots) in enumerate(zip(self.entries, self.pivots))]
        return tuple(np.stack(values, axis=1) for values in zip(*found))

    def moved(self, rows: DataFrame) -> None:
        """Move every entry to the mean of its parts, rounded down; entries without parts stay."""
        positions, size, width = self.entries.shape

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros((positions * size, width), np.int64), np.zeros(positions * size, np.int64)
            for batch in batches:
                parts = matrix(batch.column("parts"), positions * width).reshape(-1, positions, width)
                to_pivots = matrix(batch.column("to_pivots"), self.pivots.shape[0] * self.pivots.shape[1])
                entry = self.assigned(parts, to_pivots.reshape(len(parts), positions, -1))[0] + np.arange(positions) * size
                np.add.at(sums, entry.ravel(), parts.reshape(-1, width))
                counts += np.bincount(entry.ravel(), minlength=positions * size)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"entry": np.repeat(used, width), "at": np.tile(np.arange(width), len(used)),
                                              "total": sums[used].ravel(), "n": np.repeat(counts[used], width)})

        sums = rows.select("parts", "to_pivots").mapInArrow(total, "entry long, at long, total long, n long").groupBy("entry", "at").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n"))
        flat = self.entries.reshape(-1, width)
        for row in sums.collect():
            flat[row.entry, row.at] = row.total // row.n


def coded_vectors(vectors: DataFrame, parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS,
                  n_pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, codes array<int>, error)`` for the usable rows of ``vectors(vec_id, embedding, label)``, and the codebooks.

    Components become ``floor(1024 * x)``; a vector is cut into ``parts`` equal parts. Codebooks start from
    the rows with the ``n_entries`` smallest ids (fewer if there are fewer rows) and move to the mean of
    their parts in each of ``rounds``. ``error`` is the squared distance between a vector and its entries.
    Rows whose vector is null, or holds a null, a non-finite value or one beyond 100,000, are left out; so are
    vectors of another length than the first. Only codebooks, which have a fixed size, pass through the
    driver. Without usable rows there are no codes and the codebooks are empty. Repeated rows count each time.
    """
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & all_finite("embedding")
                           & (F.array_max("embedding") <= LARGEST) & (F.array_min("embedding") >= -LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    label = f"label {vectors.schema['label'].dataType.simpleString()}"
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(whole.alias("parts")).limit(n_entries).collect()
    if not first:
        nothing = usable.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return nothing, np.zeros((parts, 0, 0), np.int64)
    dim = len(first[0].parts)
    if dim % parts:
        raise ValueError(f"vectors of {dim} values have no {parts} equal parts")
    width = dim // parts
    start = np.array([row.parts for row in first if len(row.parts) == dim], np.int64).reshape(-1, parts, width)
    books = Codebooks(start.transpose(1, 0, 2).copy(), n_pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                away = books.measured(matrix(rows.column("parts"), dim).reshape(-1, parts, width)).reshape(rows.num_rows, -1)
                lists = pa.ListArray.from_arrays(np.arange(0, away.size + 1, away.shape[1], dtype=np.int32), away.ravel())
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], ["vec_id", "label", "parts", "to_pivots"])

    rows = written_table(usable.where(F.size("embedding") == dim).select("vec_id", "label", whole.alias("parts")).mapInArrow(
        measure, f"vec_id long, {label}, parts array<long>, to_pivots array<double>"))
    for _ in range(rounds):
        books.moved(rows)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = matrix(batch.column("parts"), dim).reshape(-1, parts, width)
            to_pivots = matrix(batch.column("to_pivots"), books.pivots.shape[0] * books.pivots.shape[1]).reshape(len(held), parts, -1)
            codes, errors = books.assigned(held, to_pivots)
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel().astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), lists, pa.array(errors.sum(axis=1))],
                                             ["vec_id", "label", "codes", "error"])

    return rows.mapInArrow(code, f"vec_id long, {label}, codes array<int>, error long"), books.entries
