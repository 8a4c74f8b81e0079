"""Headed comma-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_headed_csv(spark: SparkSession, path: str, view: str | None = None,
                    infer_schema: bool = True, sampling_ratio: float = 1.0,
                    conform_to: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files with column types inferred from the data.

    Types are inferred in one extra pass over the files (``sampling_ratio``
    below 1 samples that pass, which matters for very large inputs). Fields
    are split RFC 4180 style (double quotes, doubled to escape), an empty
    field is null, and values are not trimmed. ``conform_to`` then casts the
    inferred columns to a known schema by name, so a column whose values
    happen to fit an int still comes out as the declared long. ``view``
    registers the result for SQL.
    """
    df = (spark.read.option("header", True)
          .option("inferSchema", infer_schema)
          .option("samplingRatio", sampling_ratio)
          .option("quote", '"').option("escape", '"')
          .option("mode", "FAILFAST")
          .csv(path))
    if conform_to is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in conform_to.fields])
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_named_points(spark: SparkSession, path: str, id_col: str = "place_id",
                      name_col: str = "name", x_col: str = "easting",
                      y_col: str = "northing") -> DataFrame:
    """Read a headed CSV of named points, keeping ``(id, name, easting, northing)``.

    Columns are picked by header name and all other columns are ignored; the
    name is kept exactly as stored, spaces included, and an empty coordinate
    is null. No type inference pass is needed: the kept columns are cast.
    """
    df = (spark.read.option("header", True)
          .option("quote", '"').option("escape", '"')
          .option("mode", "FAILFAST")
          .csv(path))
    return df.select(F.col(id_col).cast("long").alias("id"),
                     F.col(name_col).alias("name"),
                     F.col(x_col).cast("double").alias("easting"),
                     F.col(y_col).cast("double").alias("northing"))
