"""Token files: flat unsigned ids with 64-bit document offsets, written in document order.

Each task writes one shard: ``<shard>.ids`` (the ids of its documents, one after the
other), ``<shard>.offsets`` (where each document starts in that shard, and its end) and
``<shard>.keys`` (the document ids). The table ``shards`` names them and gives the
number of ids before each, so a document's place in the corpus is its shard's base
plus its offset. Readers map the files into memory and touch only what they need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.encoding import encoder
from strata.llm.frames import written_once
from strata.llm.storage import open_folder

NO_KEY = np.iinfo("<i8").min
READ_IDS = 4_000_000


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      dtype: str = "<u2") -> DataFrame:
    """Encode every text of ``docs(doc_id, text)`` and write the ids in ascending ``doc_id`` order.

    ``end_id`` follows each document. ``dtype`` is the unsigned type of the ids. A null
    text counts as empty; null ids come first and read back as null; rows with equal ids
    are ordered by a hash of their text. An empty table writes no shard. A task that runs
    twice replaces its own files. Returns the table of shards.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, attempt = f"{task.partitionId():06d}", f"{task.taskAttemptId()}.part"
        encode, end = encoder(tokenizer, dtype).encode, np.array([end_id], dtype).tobytes()
        files, root = open_folder(folder)
        width, keys, offsets, ids = np.dtype(dtype).itemsize, [], [0], None
        for batch in batches:
            ids = ids or files.open_output_stream(f"{root}/{name}.ids.{attempt}")
            for text in batch.column("text"):
                encoded = encode(text.as_py())
                ids.write(encoded)
                ids.write(end)
                offsets.append(offsets[-1] + len(encoded) // width + 1)
            keys.append(batch.column("doc_id").cast(pa.int64()).fill_null(NO_KEY).to_numpy())
        if ids is None:
            return
        ids.close()
        for kind, values in (("offsets", np.array(offsets, "<u8")), ("keys", np.concatenate(keys))):
            with files.open_output_stream(f"{root}/{name}.{kind}.{attempt}") as out:
                out.write(values.astype(values.dtype.newbyteorder("<")).tobytes())
        for kind in ("ids", "offsets", "keys"):
            files.move(f"{root}/{name}.{kind}.{attempt}", f"{root}/{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"shard": [name], "documents": [len(offsets) - 1],
                                          "tokens": [offsets[-1]]})

    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    shards = written_once(ordered.mapInArrow(write, "shard string, documents long, tokens long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("tokens").over(before), F.lit(0))
    shards.select("*", base.alias("base"), F.lit(dtype).alias("dtype")).write.parquet(f"{folder}/shards")
    return shards.sparkSession.read.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document; ``start`` counts all ids before it.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            def mapped(kind: str, dtype: str) -> np.ndarray:
                with files.open_input_file(f"{root}/{shard['shard']}.{kind}") as file:
                    return np.frombuffer(file.read_buffer(), dtype)

            ids, keys = mapped("ids", shard["dtype"]), mapped("keys", "<i8")
            offsets = mapped("offsets", "<u8").astype(np.int64)
            first = 0
            while first < len(keys):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS, "right")) - 1)
                last = min(last, len(keys))
                part = offsets[first:last + 1]
                data = pa.py_buffer(ids[part[0]:part[-1]].astype("<u4").tobytes())
                places = pa.py_buffer((4 * (part - part[0])).tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(keys[first:last], mask=keys[first:last] == NO_KEY),
                    "start": part[:-1] + shard["base"], "n_tokens": np.diff(part),
                    "ids": pa.Array.from_buffers(pa.large_binary(), len(part) - 1, [None, places, data])
                    .cast(pa.binary())})
                first = last

    shards = spark.read.parquet(f"{folder}/shards")
    return shards.repartition(max(1, shards.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
