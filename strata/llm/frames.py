"""Small DataFrame helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root, scratch_dir


def unused_name(df: DataFrame, base: str) -> str:
    """A column name close to ``base`` that ``df`` does not have yet (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"
EARLY_FILTERS = {f"{BLOOM_FILTER}.enabled": "true", f"{BLOOM_FILTER}.applicationSideScanSizeThreshold": "0",
                 f"{BLOOM_FILTER}.creationSideThreshold": "1t", f"{BLOOM_FILTER}.expectedNumItems": "4000000",
                 f"{BLOOM_FILTER}.numBits": str(1 << 25)}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """These settings hold in the block, the earlier ones after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def rows_filtered_before_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Large joins in this block first drop rows without a partner, by a Bloom filter, and shuffle only the rest."""
    return settings(spark, EARLY_FILTERS)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Shuffle files of the jobs in this block go as soon as a job has ended.

    What such a job has written is all that later steps read, so its shuffles would only fill the disks.
    """
    return settings(spark, {CLEAN_UP: "true"})


def written_once(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later steps read the files instead of repeating the work, and survive the
    loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def written_table(df: DataFrame) -> DataFrame:
    """As ``written_once``, but as compressed Parquet: for tables that grow with the corpus."""
    folder = scratch_dir(df.sparkSession, "table")
    with shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_key(text: str, *more: str) -> Column:
    """A 128-bit key of a text (and further columns) as a struct of two longs; nulls count as values."""
    cols = [F.col(c) for c in (text, *more)]
    blank = [c.isNull() for c in cols]
    return F.struct(F.xxhash64(*cols, *blank).alias("a"),
                    F.xxhash64(F.lit(17), *blank, *cols).alias("b"))
