"""Text sinks: delimited lines and ``name: value`` reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, columns: list[str], sep: str = " ",
                    order_by: list[str] | None = None, single_file: bool = False) -> None:
    """Write rows as text lines of ``columns`` joined by ``sep``.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give sorted lines. ``single_file`` writes one
    part file, for small outputs such as a 128-bucket histogram.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("value")
    out = out.select(line)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as ``name: value`` lines, one per column, in column order."""
    cols = df.columns
    stacked = df.select(F.posexplode(F.array(*[
        F.concat(F.lit(f"{c}: "), F.coalesce(F.col(c).cast("string"), F.lit("null")))
        for c in cols])).alias("_pos", "value"))
    stacked.orderBy("_pos").select("value").coalesce(1).write.mode("errorifexists").text(path)
