"""Parsing follow lines and the degree statistics."""

from __future__ import annotations

from strata.operators import graph
from strata.sources.follow import parse_follow_lines

# Hand-made adjacency lines, with the awkward cases the parser must handle.
LINES = [
    (1, "7: 3 9 12"),
    (2, "  8 :"),
    (3, "9:\t3  3\r"),
    (4, "no colon here"),
    (5, ""),
    (6, "10: a:b 10"),
    (7, "7: 3"),
    (8, "7: 3 9 12"),
]


def _parsed(spark, rows=LINES):
    df = spark.createDataFrame(rows, "line_id long, line string")
    return parse_follow_lines(df)


def test_parse_and_quarantine(spark):
    parsed, malformed = _parsed(spark)
    got = {r.line_id: (r.user_id, r.follows) for r in parsed.collect()}
    assert got == {1: ("7", ["3", "9", "12"]), 2: ("8", []), 3: ("9", ["3", "3"]),
                   6: ("10", ["a:b", "10"]), 7: ("7", ["3"]), 8: ("7", ["3", "9", "12"])}
    assert sorted((r.line_id, r.line) for r in malformed.collect()) == [(4, "no colon here"), (5, "")]


def test_out_degrees_and_edges(spark):
    parsed, _ = _parsed(spark)
    deg = {r.line_id: r.degree for r in graph.out_degrees(parsed).collect()}
    edges = graph.follow_edges(parsed).collect()
    assert sum(deg.values()) == len(edges) == 11
    assert sorted((e.line_id, e.pos, e.dst) for e in edges if e.line_id == 3) == [(3, 0, "3"), (3, 1, "3")]


def test_in_degrees_include_unfollowed_and_count_repeats(spark):
    parsed, _ = _parsed(spark)
    got = {r.user_id: r.degree for r in graph.in_degrees(parsed).collect()}
    assert got == {"7": 0, "8": 0, "9": 2, "10": 1, "3": 5, "12": 2, "a:b": 1}


def test_reports(spark):
    parsed, _ = _parsed(spark)
    out = graph.out_degree_report(parsed).first()
    assert (out.max_id, out.max_degree, out.zero_count) == ("7", 3, 1)
    assert out.avg_degree == 11 / 6
    inn = graph.in_degree_report(parsed).first()
    assert (inn.max_id, inn.max_degree, inn.zero_count) == ("3", 5, 2)
    assert inn.avg_degree == 11 / 7
    listed = graph.in_degree_report_listed(parsed).first()
    assert (listed.max_id, listed.max_degree) == ("3", 5)
    assert listed.avg_degree == 11 / 6
    assert listed.zero_count == 6 - 5
    assert listed.listed_zero_count == 2


def test_tie_goes_to_smallest_id_as_string(spark):
    parsed, _ = _parsed(spark, [(1, "b: x y"), (2, "a: x y"), (3, "10: q"), (4, "9: q")])
    assert graph.out_degree_report(parsed).first().max_id == "a"
    top = graph.top_followed(parsed).collect()
    assert [(r["rank"], r.user_id, r.degree) for r in top] == [(1, "q", 2), (2, "x", 2), (3, "y", 2)]


def test_empty_input(spark):
    parsed, _ = _parsed(spark, [(1, "nothing")])
    for report in (graph.out_degree_report, graph.in_degree_report):
        r = report(parsed).first()
        assert (r.max_id, r.max_degree, r.avg_degree, r.zero_count) == (None, None, None, 0)
    r = graph.in_degree_report_listed(parsed).first()
    assert (r.max_id, r.max_degree, r.avg_degree, r.zero_count, r.listed_zero_count) == (
        None, None, None, 0, 0)


def test_distributions_sum_to_populations(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/follow_lines.parquet")
    parsed, _ = parse_follow_lines(lines)
    ids = graph.in_degrees(parsed).count()
    assert sum(r.accounts for r in graph.in_degree_distribution(parsed).collect()) == ids
    assert sum(r.lines for r in graph.out_degree_distribution(parsed).collect()) == parsed.count()


def test_in_degrees_without_zeros(spark):
    parsed, _ = _parsed(spark)
    got = {r.user_id: r.degree for r in graph.in_degrees(parsed, include_zero=False).collect()}
    assert got == {"9": 2, "10": 1, "3": 5, "12": 2, "a:b": 1}


def test_read_adjacency_from_text(spark, tmp_folder):
    import os

    from strata.sources.follow import read_adjacency
    with open(os.path.join(tmp_folder, "graph.txt"), "wb") as f:
        f.write(b"7: 3 9\r\n8:\nbroken line\n 9 : 7\t7")
    parsed, malformed = read_adjacency(spark, tmp_folder, first_line_id=1)
    assert sorted((r.line_id, r.user_id, r.follows) for r in parsed.collect()) == [
        (1, "7", ["3", "9"]), (2, "8", []), (4, "9", ["7", "7"])]
    assert [(r.line_id, r.line) for r in malformed.collect()] == [(3, "broken line")]
