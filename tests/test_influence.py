"""What travels along a follow graph: scores, audiences and suggestions against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.operators.influence import audience_sizes, influence_scores, linked_accounts
from strata.operators.suggestions import follow_suggestions, shared_follows
from strata.sources.follow import parse_follow_lines


def _parsed(spark, lines):
    return parse_follow_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))[0]


def _star_lines():
    """Everybody follows "hub"; the hub follows many; some accounts only exist as targets."""
    rng = np.random.default_rng(5)
    lines = [f"a{i}: hub " + " ".join(f"a{j}" for j in rng.integers(0, 150, rng.integers(0, 6))) for i in range(120)]
    return lines + ["hub: " + " ".join(f"a{i}" for i in range(0, 150, 2)), "loop: loop loop", "quiet:", "no colon", "a1: a1 a2 a2"]


def _edges(lines):
    parts = [line.split(":", 1) for line in lines if ":" in line]
    return [(a.strip(), b) for a, rest in parts for b in rest.split()], {a.strip() for a, _ in parts}


def _solved(lines, damping=0.85):
    """The scores from the linear equations, solved directly."""
    edges, listed = _edges(lines)
    names = sorted({name for edge in edges for name in edge} | listed)
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    out = Counter(a for a, _ in edges)
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[at[b], at[a]] += 1 / out[a]
    moves[:, [at[name] for name in names if not out[name]]] = 1 / n
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def test_influence_solves_the_equations(spark):
    lines = _star_lines()
    got = {r.user_id: r.score for r in influence_scores(_parsed(spark, lines), links_per_part=7).collect()}
    want = _solved(lines)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1)
    assert max(abs(got[name] / want[name] - 1) for name in want) < 1e-3


def test_writing_every_line_twice_changes_no_score(spark):
    lines = ["a: b c", "b: c", "d:", "e: a a b"]
    once, twice = ({r.user_id: r.score for r in influence_scores(_parsed(spark, text), tolerance=0.1).collect()}
                   for text in (lines, lines * 2))
    assert twice == pytest.approx(once)


def test_no_lines_give_no_rows(spark):
    empty = _parsed(spark, ["nothing here"])
    assert influence_scores(empty).collect() == []
    assert audience_sizes(empty).collect() == []
    assert follow_suggestions(empty).collect() == []


def test_audiences_are_close_to_exact(spark, sf001):
    lines = [r.line for r in spark.read.parquet(f"{sf001}/follow_lines.parquet").collect()]
    edges, listed = _edges(lines)
    followers = defaultdict(set)
    for a, b in edges:
        followers[b].add(a)
    exact = {}
    for name in {name for edge in edges for name in edge} | listed:
        audience = edge_of = {name}
        for _ in range(3):
            edge_of = set().union(*[followers[f] for f in edge_of]) - audience
            audience = audience | edge_of
        exact[name] = len(audience)
    got = {r.user_id: r.reach for r in audience_sizes(_parsed(spark, lines)).collect()}
    assert got.keys() == exact.keys()
    assert np.mean([abs(got[name] / exact[name] - 1) <= 0.1 for name in exact]) >= 0.95


@pytest.mark.parametrize("paths_per_part", [10, 1_000_000])
def test_suggestions_equal_brute_force_with_a_hub(spark, paths_per_part):
    lines = _star_lines()
    follows = defaultdict(set)
    for a, b in _edges(lines)[0]:
        if a != b:
            follows[a].add(b)
    want = set()
    for a in list(follows):
        shared = Counter(c for b in follows[a] for c in follows.get(b, ()) if c != a and c not in follows[a])
        for rank, (c, n) in enumerate(sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:3], 1):
            want.add((a, rank, c, n))
    got = follow_suggestions(_parsed(spark, lines), paths_per_part=paths_per_part).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_tasks_grow_with_the_paths_also_for_one_account(spark):
    """Account 0 follows 1 to 40, and each of these follows 30 of the accounts from 100 on: 1200 paths from one account."""
    links = [(0, a) for a in range(1, 41)] + [(a, 100 + (a * 7 + i) % 90) for a in range(1, 41) for i in range(30)] + [(0, 100)]
    numbered = spark.createDataFrame(links, "follower long, followed long")
    shared = shared_follows(numbered, lambda df, *keys: df.localCheckpoint(), paths_per_part=100)
    want = Counter(b for a, b in links if 0 < a and b != 100)
    per_task = [{(r.follower, r.followed): r.shared for r in rows} for rows in shared.rdd.glom().collect()]
    assert len(per_task) >= 12 and max(map(len, per_task)) <= len(want) / 2
    assert {pair: n for rows in per_task for pair, n in rows.items()} == {(0, b): n for b, n in want.items()}


def test_repeated_lines_and_targets_change_no_suggestion(spark):
    lines = ["a: b c c", "b: d e", "c: d", "d:", "e: e a"]
    once, twice = (sorted(map(tuple, follow_suggestions(_parsed(spark, text)).collect())) for text in (lines, lines * 2))
    assert once == twice == [("a", 1, "d", 2), ("a", 2, "e", 1), ("b", 1, "a", 1), ("e", 1, "b", 1), ("e", 2, "c", 1)]


def test_scores_travel_under_numbers(spark):
    parsed = _parsed(spark, ["a long account name: b c", "b: c", "c: b b"])
    links, accounts = linked_accounts(parsed, lambda df, *keys: df.localCheckpoint(), 7, "id")
    names = {r.id: r.user_id for r in accounts.collect()}
    assert len(names) == 3 and dict(links.dtypes)["receiver"] == "bigint"
    assert {(names[r.sender], names[r.receiver], r.share) for r in links.collect()} == {
        ("a long account name", "b", 0.5), ("a long account name", "c", 0.5), ("b", "c", 1.0), ("c", "b", 1.0)}
