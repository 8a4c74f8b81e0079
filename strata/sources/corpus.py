"""A tree of text files as a table of ``(path, text)``."""

from __future__ import annotations

import posixpath

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import ship_to_executors

_TREE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("text", T.StringType(), False),
])


def _filesystem(root: str):
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    local = pafs.LocalFileSystem()
    return local, posixpath.abspath(root)


def list_files(root: str, suffix: str = ".txt") -> list[tuple[str, str, int]]:
    """Every file below ``root``, at any depth, whose name ends in ``suffix``.

    Returns ``(relative path, full path, size)``, listed in this process.
    Names starting with ``_`` or ``.`` are included (Spark's own file listing
    would hide them).
    """
    fs, base = _filesystem(root)
    return _walk(fs, base, base, suffix, recursive=True)[0]


def _walk(fs, base: str, folder: str, suffix: str, recursive: bool):
    infos = fs.get_file_info(pafs.FileSelector(folder, recursive=recursive))
    files, folders = [], []
    for info in infos:
        if info.type == pafs.FileType.File and info.base_name.endswith(suffix):
            files.append((posixpath.relpath(info.path, base), info.path, info.size or 0))
        elif info.type == pafs.FileType.Directory:
            folders.append(info.path)
    return sorted(files), sorted(folders)


_LISTING_SCHEMA = T.StructType([
    T.StructField("rel", T.StringType(), False),
    T.StructField("full", T.StringType(), False),
    T.StructField("size", T.LongType(), False),
])


def list_files_distributed(spark: SparkSession, root: str, suffix: str = ".txt") -> DataFrame:
    """The same listing as ``list_files``, as a DataFrame built by the executors.

    Only the root's own entries are listed here; each top-level folder is
    then walked recursively inside a task, so a tree of millions of files
    never passes through one process.
    """
    ship_to_executors(spark)
    fs, base = _filesystem(root)
    top_files, top_folders = _walk(fs, base, base, suffix, recursive=False)
    here = spark.createDataFrame(top_files, _LISTING_SCHEMA)
    if not top_folders:
        return here
    folders = spark.createDataFrame([(f,) for f in top_folders], "folder string")
    folders = folders.repartition(min(len(top_folders), spark.sparkContext.defaultParallelism * 4))

    def walk_folders(batches):
        task_fs, task_base = _filesystem(root)
        for b in batches:
            rows = []
            for folder in b.column("folder").to_pylist():
                rows.extend(_walk(task_fs, task_base, folder, suffix, recursive=True)[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.int64())],
                schema=pa.schema([("rel", pa.string(), False), ("full", pa.string(), False),
                                  ("size", pa.int64(), False)]))

    return here.unionByName(folders.mapInArrow(walk_folders, _LISTING_SCHEMA))


def read_text_tree(spark: SparkSession, root: str, suffix: str = ".txt",
                   target_bytes: int = 64 << 20) -> DataFrame:
    """Read each ``suffix`` file below ``root`` whole: one row of ``(path, text)``.

    ``path`` is relative to the root with ``/`` separators; ``text`` is the
    file's UTF-8 content decoded exactly (byte-order mark and carriage returns
    kept); an empty file gives an empty text. The tree is listed by the
    executors (``list_files_distributed``); the files are then spread over
    about one task per ``target_bytes`` of content and read in the executors.
    """
    ship_to_executors(spark)
    listing = list_files_distributed(spark, root, suffix)
    totals = listing.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).first()
    n_files, total = totals["n"], totals["bytes"] or 0
    if n_files == 0:
        return spark.createDataFrame([], _TREE_SCHEMA)
    slices = max(1, min(n_files, max(spark.sparkContext.defaultParallelism,
                                     total // max(1, target_bytes) + 1)))
    listing = listing.repartition(slices)

    def read_files(batches):
        fs, _ = _filesystem(root)
        for b in batches:
            rels = b.column("rel").to_pylist()
            fulls = b.column("full").to_pylist()
            texts = []
            for full in fulls:
                with fs.open_input_stream(full) as f:
                    texts.append(f.read().decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rels, pa.string()), pa.array(texts, pa.large_string())],
                schema=pa.schema([("path", pa.string(), False), ("text", pa.large_string(), False)]))

    return listing.select("rel", "full").mapInArrow(read_files, _TREE_SCHEMA)
