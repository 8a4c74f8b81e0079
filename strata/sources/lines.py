"""Plain text lines with their line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines of text files as ``(line_no, value)``, numbered from 0 in file order.

    A DataFrame has no row order, and a global row_number window would run in
    one task. Instead each input split is numbered on its own: rows of one
    split are read in order inside one task, so ``monotonically_increasing_id``
    minus the split's smallest id is the offset within the split. A small
    table of per-split counts (one row per split) gives each split
    its starting line by a running sum in (file, offset) order; adaptive
    execution broadcasts that table when its measured size allows. Several files
    are numbered one after another in path order. By default a line ends at
    ``\n``, ``\r\n`` or ``\r``; ``line_sep`` picks one separator.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    raw = (reader.text(path)
           .select("value", F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"))
           .withColumn("_mono", F.monotonically_increasing_id()))
    splits = raw.groupBy("_file", "_block").agg(F.min("_mono").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (raw.join(starts.select("_file", "_block", "_first", "_start"), ["_file", "_block"])
            .select((F.col("_start") + F.col("_mono") - F.col("_first")).alias("line_no"),
                    "value"))


def read_key_lines(spark: SparkSession, path: str, first_pos: int = 0,
                   strip: bool = False) -> DataFrame:
    """One key per line as ``(pos, key)``, ``pos`` counting lines from ``first_pos``.

    Lines end only at ``\n``, so a carriage return or tab stays part of its
    key. With ``strip`` the key loses whitespace at both ends, and a blank
    line is the empty key.
    """
    from strata.functions.text import strip_whitespace

    lines = read_numbered_lines(spark, path, line_sep="\n")
    key = strip_whitespace(F.col("value")) if strip else F.col("value")
    return lines.select((F.col("line_no") + F.lit(first_pos)).alias("pos"), key.alias("key"))


def read_histogram_lines(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Read ``bucket frequency`` text lines into ``(bucket, frequency)`` longs.

    Blank lines are skipped; a line that is not two integers fails the read
    (ANSI casts), so a damaged histogram is not silently summarised.
    """
    fields = F.split(F.trim(F.col("value")), sep)
    return (spark.read.text(path).where(F.trim(F.col("value")) != "")
            .select(fields.getItem(0).cast("long").alias("bucket"),
                    fields.getItem(1).cast("long").alias("frequency")))
