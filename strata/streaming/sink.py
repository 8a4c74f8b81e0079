"""An idempotent log of per-batch updates, and readers that fold it into totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


class BatchLog:
    """Writes each micro-batch's rows to ``<path>/batch_id=<n>`` (overwrite).

    A micro-batch that is replayed after a failure rewrites exactly its own
    folder, so the log holds every batch once.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All logged rows with their ``batch_id`` (empty when nothing was logged)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For update-mode logs: each key's values from the last batch that changed it."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file available now, in one or more micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
