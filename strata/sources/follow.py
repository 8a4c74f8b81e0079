"""Follow-graph adjacency lines: ``ID: ID ID ...``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import strip_whitespace, token_array


def parse_follow_lines(lines: DataFrame, line: str = "line",
                       line_id: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """Split raw follow lines into parsed rows and malformed rows.

    A line is well formed when it holds a colon. The user id is the text
    before the first colon, stripped of whitespace; the targets are the
    whitespace-separated tokens after it, in order, with repeats and
    self-follows kept (a later colon stays inside a token). Returns
    ``(parsed, malformed)``: ``parsed`` has ``(line_id, user_id, follows)``,
    ``malformed`` has ``(line_id, line)`` exactly as stored, for quarantine.
    Both are lazy filters of one scan, with no shuffle.
    """
    text = F.col(line)
    well_formed = F.coalesce(F.instr(text, ":") > 0, F.lit(False))
    head_tail = F.split(text, ":", 2)
    parsed = (lines.where(well_formed)
              .select(F.col(line_id).alias("line_id"),
                      strip_whitespace(head_tail.getItem(0)).alias("user_id"),
                      token_array(head_tail.getItem(1)).alias("follows")))
    malformed = lines.where(~well_formed).select(F.col(line_id).alias("line_id"),
                                                 F.col(line).alias("line"))
    return parsed, malformed


def read_adjacency(spark, path: str, first_line_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Read adjacency text files and parse them: ``(parsed, malformed)``.

    ``line_id`` is ``first_line_id`` plus the line's number in file order;
    lines end at ``\n`` only, so a stray carriage return stays in its line
    (and is whitespace to the parser).
    """
    from strata.sources.lines import read_numbered_lines

    lines = read_numbered_lines(spark, path, line_sep="\n").select(
        (F.col("line_no") + F.lit(first_line_id)).alias("line_id"), F.col("value").alias("line"))
    return parse_follow_lines(lines)


def write_quarantine(malformed: DataFrame, path: str) -> None:
    """Write malformed lines with their line ids as Parquet for inspection."""
    malformed.write.mode("errorifexists").parquet(path)
