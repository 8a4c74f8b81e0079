"""Session helpers: a local session for development and shared scratch folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "strata") -> SparkSession:
    """Build (or return) a local session configured the way the jobs expect.

    Adaptive execution re-plans shuffles at run time (partition coalescing and
    skew-join splitting), timestamps are read in UTC, the web UI is off, and
    streaming state lives in RocksDB (off-heap, so large running totals such
    as a whole vocabulary do not pressure the JVM heap).
    On a cluster, create the session with the cluster's own settings instead.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Jobs
    that must cut lineage or keep side outputs write below it, so the data
    survives the loss of any executor. A local session without one gets a
    fresh temporary folder; on a cluster a machine-local folder would not be
    shared, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder shared by the cluster")
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """A function that writes a DataFrame to the shared folder and returns its rows, until the block ends.

    For jobs that work in rounds. The rows are Parquet files, so Spark knows their size; a checkpoint would
    carry on the estimates of all earlier rounds, which multiply with every join. With ``keys``, the rows
    lie in buckets by these columns: a join on them shuffles only the other side. What the block returns has
    to be computed before it ends, as the files are removed then.
    """
    folder, names = scratch_dir(spark, "tables"), []

    def write(df: DataFrame, *keys: str) -> DataFrame:
        names.append(f"t{uuid.uuid4().hex}")
        path = f"{folder}/{names[-1]}"
        if not keys:
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(names[-1])
        return spark.table(names[-1])

    try:
        yield write
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        _remove(spark, folder)


_SHIPPED: set[str] = set()


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    Jobs with Arrow UDFs run code from this package inside Python workers. If
    the package is installed on every executor this is harmless; otherwise a
    zip of it is added to the context's Python files, which Spark copies to
    each executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="strata-pyfiles-")
    archive = os.path.join(out_dir, "strata.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Compute a DataFrame once for several consumers.

    With a checkpoint folder configured this is a reliable checkpoint: the
    rows are written below the shared folder and the lineage is cut, so the
    loss of an executor does not recompute them. Without one, the rows are
    persisted in memory and on local disk and recomputed if lost.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
