"""Queries over ``follow_lines``: raw adjacency lines ``ID: ID ID ...`` of a follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.text import WHITESPACE_RUN
from strata.operators import graph as ops
from strata.operators.influence import audience_sizes, influence_scores
from strata.operators.suggestions import follow_suggestions as suggested_follows
from strata.session import scratch_dir
from strata.sources.follow import parse_follow_lines as parse_lines
from strata.sources.follow import write_quarantine
from strata.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, _ = parse_lines(read_table(spark, tables_dir, "follow_lines"))
    return parsed


def parse_follow_lines(spark: SparkSession, tables_dir: str,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Parsed lines ``(line_id, user_id, follows)``; malformed lines go to a quarantine folder.

    The quarantine is written (Parquet, with line ids) to ``quarantine_dir``
    or, by default, a fresh folder under the session's checkpoint root. The
    three degree reports do the same.
    """
    parsed, malformed = parse_lines(read_table(spark, tables_dir, "follow_lines"))
    write_quarantine(malformed, quarantine_dir or scratch_dir(spark, "follow-quarantine"))
    return parsed


def malformed_follow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines without a colon, exactly as stored, with their line ids."""
    _, malformed = parse_lines(read_table(spark, tables_dir, "follow_lines"))
    return malformed


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well-formed line: its user id and number of accounts followed."""
    return ops.out_degrees(_parsed(spark, tables_dir))


def follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One directed edge (line id, position, source, target) per listed target."""
    return ops.follow_edges(_parsed(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower count of every id seen as a user or a target, zero included."""
    return ops.in_degrees(_parsed(spark, tables_dir))


def top_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-followed accounts, ties to the smaller id."""
    return ops.top_followed(_parsed(spark, tables_dir), k=10)


def in_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts have each follower count, zero included."""
    return ops.in_degree_distribution(_parsed(spark, tables_dir))


def out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many well-formed lines list each number of targets."""
    return ops.out_degree_distribution(_parsed(spark, tables_dir))


def out_degree_report(spark: SparkSession, tables_dir: str,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Who follows the most accounts, how many, the mean out-degree and how many follow nobody."""
    return ops.out_degree_report(parse_follow_lines(spark, tables_dir, quarantine_dir))


def in_degree_report(spark: SparkSession, tables_dir: str,
                     quarantine_dir: str | None = None) -> DataFrame:
    """The most-followed account, its followers, the mean and the number without followers, over every id seen."""
    return ops.in_degree_report(parse_follow_lines(spark, tables_dir, quarantine_dir))


def in_degree_report_listed(spark: SparkSession, tables_dir: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Follower statistics with the input lines as the population."""
    return ops.in_degree_report_listed(parse_follow_lines(spark, tables_dir, quarantine_dir))


def follow_influence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's influence: followers count for more the more influential they are."""
    return influence_scores(_parsed(spark, tables_dir))


def follow_reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts see an account's posts when followers pass them on twice, estimated."""
    return audience_sizes(_parsed(spark, tables_dir), hops=3)


def follow_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three accounts per account that most of those it follows do follow."""
    return suggested_follows(_parsed(spark, tables_dir), k=3)


_PARSED_SQL = f"""
parsed AS (
  SELECT line_id,
         regexp_replace(split_part(line, ':', 1), '^{WHITESPACE_RUN}|{WHITESPACE_RUN}$', '', 'g')
           AS user_id,
         list_filter(regexp_split_to_array(substr(line, instr(line, ':') + 1), '{WHITESPACE_RUN}'),
                     lambda t: t <> '') AS follows
  FROM follow_lines WHERE instr(line, ':') > 0
),
edges AS (
  SELECT line_id, user_id AS src, follows[i] AS dst, CAST(i - 1 AS INTEGER) AS pos
  FROM parsed, range(1, len(follows) + 1) AS r(i)
),
ids AS (SELECT user_id AS id FROM parsed UNION SELECT dst FROM edges),
indeg AS (SELECT ids.id AS user_id, count(edges.dst) AS degree
          FROM ids LEFT JOIN edges ON edges.dst = ids.id GROUP BY ids.id)"""


PARSE_FOLLOW_LINES_SQL = f"WITH {_PARSED_SQL} SELECT line_id, user_id, follows FROM parsed"

MALFORMED_FOLLOW_LINES_SQL = "SELECT line_id, line FROM follow_lines WHERE instr(line, ':') = 0"

OUT_DEGREES_SQL = f"""WITH {_PARSED_SQL}
SELECT line_id, user_id, CAST(len(follows) AS BIGINT) AS degree FROM parsed"""

FOLLOW_EDGES_SQL = f"WITH {_PARSED_SQL} SELECT line_id, pos, src, dst FROM edges"

IN_DEGREES_SQL = f"WITH {_PARSED_SQL} SELECT user_id, degree FROM indeg"

TOP_FOLLOWED_SQL = f"""WITH {_PARSED_SQL}
SELECT CAST(row_number() OVER (ORDER BY degree DESC, user_id) AS INTEGER) AS rank, user_id, degree
FROM indeg WHERE degree > 0 ORDER BY degree DESC, user_id LIMIT 10"""

IN_DEGREE_DISTRIBUTION_SQL = f"""WITH {_PARSED_SQL}
SELECT degree, count(*) AS accounts FROM indeg GROUP BY degree"""

OUT_DEGREE_DISTRIBUTION_SQL = f"""WITH {_PARSED_SQL}
SELECT CAST(len(follows) AS BIGINT) AS degree, count(*) AS lines FROM parsed GROUP BY 1"""

OUT_DEGREE_REPORT_SQL = f"""WITH {_PARSED_SQL},
d AS (SELECT user_id, CAST(len(follows) AS BIGINT) AS degree FROM parsed)
SELECT (SELECT user_id FROM d ORDER BY degree DESC, user_id LIMIT 1) AS max_id,
       max(degree) AS max_degree, avg(degree) AS avg_degree,
       CAST(count(*) FILTER (WHERE degree = 0) AS BIGINT) AS zero_count
FROM d"""

IN_DEGREE_REPORT_SQL = f"""WITH {_PARSED_SQL}
SELECT (SELECT user_id FROM indeg ORDER BY degree DESC, user_id LIMIT 1) AS max_id,
       max(degree) AS max_degree, sum(degree) / count(*) AS avg_degree,
       CAST(count(*) FILTER (WHERE degree = 0) AS BIGINT) AS zero_count
FROM indeg"""

IN_DEGREE_REPORT_LISTED_SQL = f"""WITH {_PARSED_SQL},
lines AS (SELECT count(*) AS n FROM parsed),
listed AS (SELECT DISTINCT user_id FROM parsed)
SELECT (SELECT user_id FROM indeg WHERE degree > 0 ORDER BY degree DESC, user_id LIMIT 1) AS max_id,
       (SELECT max(degree) FROM indeg WHERE degree > 0) AS max_degree,
       (SELECT sum(degree) FROM indeg) / nullif((SELECT n FROM lines), 0) AS avg_degree,
       CAST((SELECT n FROM lines) - (SELECT count(*) FROM indeg WHERE degree > 0) AS BIGINT)
         AS zero_count,
       CAST((SELECT count(*) FROM listed JOIN indeg USING (user_id) WHERE degree = 0) AS BIGINT)
         AS listed_zero_count"""

FOLLOW_SUGGESTIONS_SQL = f"""WITH {_PARSED_SQL},
pairs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
shared AS (SELECT a.src, b.dst, count(*) AS shared FROM pairs a JOIN pairs b ON a.dst = b.src
           WHERE a.src <> b.dst GROUP BY a.src, b.dst),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY shared DESC, dst) AS rk
           FROM shared ANTI JOIN pairs USING (src, dst))
SELECT src AS user_id, CAST(rk AS INTEGER) AS rank, dst AS suggestion, shared FROM ranked WHERE rk <= 3"""
