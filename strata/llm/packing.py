"""Packing without padding: documents are split into power-of-two pieces, grouped by length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm.encoding import encoder

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long, batch_id long")
ROWS_AT_ONCE = 2_000
TASK_IDS = 1 << 33


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full pieces of ``longest`` tokens, then the binary digits of the rest, largest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048,
                   batch_tokens: int = 65_536) -> DataFrame:
    """Cut the encoded texts of ``docs(doc_id, text)`` into sequences whose lengths are powers of two.

    Every piece is a sequence of its own, so none crosses documents and none is padded.
    ``longest`` must be a power of two. ``ids`` are little-endian unsigned 32-bit integers;
    ``end_id`` closes each document, so a null or empty text is one piece of one token.
    ``batch_id`` groups sequences of equal length, ``batch_tokens`` tokens to a batch; the last
    batch of a length in each task may be smaller. Repeated rows are packed once each and null
    ids are kept. Sequence and batch ids are unique, not gapless.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        task_base = TaskContext.get().partitionId() * TASK_IDS
        sequence, batches_opened = task_base, task_base
        open_batches: dict[int, list[int]] = {}  # length -> [batch id, sequences that still fit]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, rows = batch.slice(at, ROWS_AT_ONCE), []
                for key, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = encode(text.as_py()) + end
                    start, total = 0, len(ids) // 4
                    for length in piece_lengths(total, longest):
                        room = open_batches.get(length)
                        if not room or not room[1]:
                            room = open_batches[length] = [batches_opened, max(1, batch_tokens // length)]
                            batches_opened += 1
                        room[1] -= 1
                        rows.append((key, start, length, ids[4 * start:4 * (start + length)], total,
                                     sequence, 0, room[0]))
                        start += length
                        sequence += 1
                kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
                names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
