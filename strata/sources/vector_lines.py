"""Word-vector and query-vector text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.lines import read_numbered_lines


def _values(fields):
    """Fields to doubles equal to the float32 values they were written from."""
    return F.transform(fields, lambda x: x.try_cast("float").cast("double"))


def _all_numbers(fields):
    return F.forall(_values(fields), lambda x: x.isNotNull())


def parse_vector_lines(spark: SparkSession, path: str, first_id: int = 0,
                       dim: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Read ``word v1 v2 ...`` lines into ``(id, label, vector array<double>)``.

    Fields are separated by single spaces with no quoting, so the label is the
    first field verbatim (``nan``, ``null``, ``NA`` and ``"`` stay words).
    ``id`` is ``first_id`` plus the 0-based line number. The expected number of
    values is ``dim``, or that of the first line when ``dim`` is None. Returns
    ``(vectors, rejected)``; ``rejected`` lists ``(id, label, n_values)`` of lines
    with another count or a field that is no number, for reporting. Lines end at ``\n`` only.
    """
    lines = read_numbered_lines(spark, path, line_sep="\n")
    fields = F.split(F.col("value"), " ")
    parsed = lines.select((F.col("line_no") + F.lit(first_id)).alias("id"),
                          fields.getItem(0).alias("label"),
                          F.slice(fields, 2, F.size(fields)).alias("_raw"))
    if dim is None:
        first = parsed.where(F.col("id") == first_id).select(F.size("_raw")).first()
        dim = first[0] if first else 0
    ok = (F.size("_raw") == F.lit(dim)) & _all_numbers(F.col("_raw"))
    vectors = parsed.where(ok).select("id", "label", _values(F.col("_raw")).alias("vector"))
    rejected = parsed.where(~ok).select("id", "label", F.size("_raw").alias("n_values"))
    return vectors, rejected


def parse_query_vector_lines(spark: SparkSession, path: str, dim: int,
                             first_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Read lines of space-separated numbers into ``(query_id, vector array<double>)``.

    Every line must hold ``dim`` numbers: the others are returned separately
    as ``(query_id, n_values)`` so the caller can report or fail on them.
    """
    lines = read_numbered_lines(spark, path, line_sep="\n")
    fields = F.split(F.col("value"), " ")
    parsed = lines.select((F.col("line_no") + F.lit(first_id)).alias("query_id"),
                          fields.alias("_raw"))
    ok = (F.size("_raw") == F.lit(dim)) & _all_numbers(F.col("_raw"))
    vectors = parsed.where(ok).select("query_id", _values(F.col("_raw")).alias("vector"))
    rejected = parsed.where(~ok).select("query_id", F.size("_raw").alias("n_values"))
    return vectors, rejected
