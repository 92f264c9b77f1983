"""Influence scores and communities against plain Python on random graphs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from linkloom.operators import influence
from linkloom.sources import storage


def random_links(seed: int, n: int = 60, links: int = 150) -> list[tuple[str, str]]:
    """Links with a hub, dead ends, a long chain, a ring of two and self-links."""
    rng = random.Random(seed)
    rows = [(f"v{rng.randrange(n)}", f"v{rng.randrange(n // 2)}") for _ in range(links)]
    rows += [(f"v{i}", "hub") for i in range(0, n, 2)] + [(f"c{i}", f"c{i + 1}") for i in range(30)]
    return [*rows, *rows[:20], ("r1", "r2"), ("r2", "r1"), ("alone", "alone")]


def dense_scores(rows):
    """The exact solution, from one dense linear system."""
    vertices = sorted({v for row in rows for v in row})
    at, n = {v: i for i, v in enumerate(vertices)}, len(vertices)
    links = {(a, b) for a, b in rows if a != b}
    out = Counter(a for a, _ in links)
    matrix = np.zeros((n, n))
    for a, b in links:
        matrix[at[b], at[a]] = 1 / out[a]
    for v in vertices:
        if not out[v]:
            matrix[:, at[v]] = 1 / n
    return dict(zip(vertices, np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("seed", [1, 2])
def test_scores_are_within_one_percent_of_the_solution(spark, seed):
    rows = random_links(seed)
    scores = {r.v: r.score for r in influence.influence_scores(spark.createDataFrame(rows, "src string, dst string")).collect()}
    want = dense_scores(rows)
    assert scores.keys() == want.keys()
    assert max(abs(scores[v] / want[v] - 1) for v in want) < 0.01
    assert sum(scores.values()) == pytest.approx(1)


def test_scores_without_links(spark):
    alone = spark.createDataFrame([("a", "a"), ("b", "b")], "src string, dst string")
    assert {tuple(r) for r in influence.influence_scores(alone).collect()} == {("a", 0.5), ("b", 0.5)}
    assert influence.influence_scores(alone.limit(0)).collect() == []


def voted(rows, rounds):
    around: dict[str, set] = {v: {v} for row in rows for v in row}
    for a, b in rows:
        around[a].add(b)
        around[b].add(a)
    names = {v: v for v in around}
    for _ in range(rounds):
        votes = {v: Counter(names[u] for u in near) for v, near in around.items()}
        names = {v: min(c, key=lambda name, c=c: (-c[name], name)) for v, c in votes.items()}
    return names


@pytest.mark.parametrize("rounds", [1, 20])
def test_communities_equal_a_plain_vote(spark, rounds):
    rows = random_links(3)
    got = influence.majority_communities(spark.createDataFrame(rows, "src string, dst string"), rounds)
    assert {r.v: r.community for r in got.collect()} == voted(rows, rounds)


def test_votes_go_on_after_a_stop_and_refuse_other_links(spark, scratch):
    rows = random_links(4)
    edges = spark.createDataFrame(rows, "src string, dst string")
    influence.majority_communities(edges, 2, scratch)
    stored = storage.list_children(spark, f"{scratch}/votes")
    got = influence.majority_communities(edges, 4, scratch)
    assert {r.v: r.community for r in got.collect()} == voted(rows, 4)
    assert stored == ["round-00000", "round-00001", "round-00002"]
    with pytest.raises(ValueError, match="another input"):
        influence.majority_communities(edges.limit(50), 4, scratch)


def test_rounds_of_scores_leave_out_dead_ends(spark, scratch):
    rows = [("a", "b"), ("b", "a"), *((f"s{i}", "a") for i in range(5)), *(("b", f"end{i}") for i in range(20))]
    scores = influence.influence_scores(spark.createDataFrame(rows, "src string, dst string"), scratch)
    assert scores.count() == 27
    assert spark.read.parquet(f"{scratch}/scores/round-00001").count() == 2


def test_only_changed_vertices_vote_again(spark):
    near = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (3, 3)], "v long, member long")
    before = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "v long, community long")
    now = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "v long, community long")
    votes = {tuple(r) for r in influence.changed_votes(near, before, now).collect()}
    assert votes == {(1, 1, 1), (1, 2, -1), (2, 1, 1), (2, 2, -1)}
