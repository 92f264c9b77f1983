"""Component algorithms against a union-find, on deep, wide and random graphs."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from linkloom.operators import graph
from linkloom.plans import components


def union_find_labels(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    return {v: min(group) for group in members.values() for v in group}


def edge_df(spark, edges, kind="string"):
    return spark.createDataFrame(edges, f"src {kind}, dst {kind}")


def labels_of(df):
    return {r.v: r.component for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, scratch, seed):
    rng = random.Random(seed)
    n = 300
    names = [f"v{rng.randrange(10**6):06d}" for _ in range(n)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(260)]
    edges += [(names[0], names[0]), (names[1], names[1])]
    got = labels_of(graph.connected_components(edge_df(spark, edges), f"{scratch}/cc"))
    assert got == union_find_labels(edges)


def test_hash_to_min_agrees_with_large_star_small_star(spark, scratch):
    rng = random.Random(11)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(180)]
    df = edge_df(spark, edges, "bigint")
    cc = labels_of(graph.connected_components(df, f"{scratch}/cc"))
    membership = labels_of(graph.cluster_membership(graph.hash_to_min_clusters(df, f"{scratch}/h2m")))
    loop_free = {v for a, b in edges if a != b for v in (a, b)}
    assert set(membership) == loop_free
    assert all(cc[v] == membership[v] for v in membership)


def test_long_chain_is_one_component(spark, scratch):
    order = list(range(256))
    random.Random(5).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(255)]
    got = labels_of(graph.connected_components(edge_df(spark, edges, "bigint"), f"{scratch}/cc"))
    assert set(got.values()) == {0} and len(got) == 256


def test_ordered_chain_hash_to_min(spark, scratch):
    edges = [(i, i + 1) for i in range(1, 64)]
    clusters = graph.hash_to_min_clusters(edge_df(spark, edges, "bigint"), f"{scratch}/h2m")
    rows = {r.v: r.members for r in clusters.collect()}
    assert rows[1] == list(range(1, 65))
    assert all(rows[v] == [1] for v in range(2, 65))


def test_five_vertex_path_converges_to_one_cluster(spark, scratch):
    edges = [(1, 2), (2, 3), (3, 4), (4, 5)]
    clusters = graph.hash_to_min_clusters(edge_df(spark, edges, "bigint"), f"{scratch}/h2m")
    roots = [r for r in clusters.collect() if r.v == min(r.members)]
    assert [(r.v, r.members) for r in roots] == [(1, [1, 2, 3, 4, 5])]


def test_big_star_is_one_component(spark, scratch):
    edges = [("hub", f"leaf{i:05d}") for i in range(10_000)]
    got = graph.connected_components(edge_df(spark, edges), f"{scratch}/cc")
    counts = got.groupBy("component").count().collect()
    assert [(r.component, r["count"]) for r in counts] == [("hub", 10_001)]


def test_loop_only_vertex_is_its_own_component(spark, scratch):
    edges = [("a", "a"), ("b", "c")]
    got = labels_of(graph.connected_components(edge_df(spark, edges), f"{scratch}/cc"))
    assert got == {"a": "a", "b": "b", "c": "b"}


def test_empty_graph(spark, scratch):
    got = graph.connected_components(edge_df(spark, []), f"{scratch}/cc")
    assert got.count() == 0


def test_stops_after_max_rounds_and_resumes(spark, scratch):
    order = list(range(200))
    random.Random(9).shuffle(order)
    edges = edge_df(spark, [(order[i], order[i + 1]) for i in range(199)], "bigint")
    state = f"{scratch}/cc"
    with pytest.raises(graph.NotConvergedError):
        graph.connected_components(edges, state, max_iter=2)
    rounds_before = sorted(p.name for p in Path(state).glob("round-*"))
    assert rounds_before[-1] == "round-00002"
    resumed = labels_of(graph.connected_components(edges, state, max_iter=100))
    assert set(resumed.values()) == {0} and len(resumed) == 200
    again = labels_of(graph.connected_components(edges, state))
    assert again == resumed


@pytest.mark.parametrize(
    ("links", "is_star"),
    [
        ([(2, 1), (3, 1), (9, 5)], True),
        ([], True),
        ([(3, 1), (3, 2)], False),
        ([(2, 1), (3, 2)], False),
    ],
    ids=["stars", "empty", "two-centres", "chain"],
)
def test_star_forest_is_the_fixed_point_test(spark, links, is_star):
    assert graph._is_star_forest(spark.createDataFrame(links, "hi bigint, lo bigint")) is is_star


def test_stops_at_the_first_star_round_with_a_repeated_count(spark, scratch):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(350)]
    state = f"{scratch}/cc"
    got = labels_of(graph.connected_components(edge_df(spark, edges, "bigint"), state))
    assert got == union_find_labels(edges)
    last = int(Path(state, "_CONVERGED").read_text())
    rounds = {r: spark.read.parquet(f"{state}/round-{r:05d}") for r in range(last + 1)}
    assert graph._is_star_forest(rounds[last])
    assert rounds[last].count() == rounds[last - 1].count()
    earlier = [
        r for r in range(1, last) if graph._is_star_forest(rounds[r]) and rounds[r].count() == rounds[r - 1].count()
    ]
    assert earlier == []


def test_independent_of_direction_and_repeats(spark, scratch):
    edges = [("x", "y"), ("y", "z"), ("q", "r")]
    flipped = [(b, a) for a, b in edges] + edges
    a = labels_of(graph.connected_components(edge_df(spark, edges), f"{scratch}/a"))
    b = labels_of(graph.connected_components(edge_df(spark, flipped).repartition(5), f"{scratch}/b"))
    assert a == b


def test_component_edges_count_true_vertices(spark, scratch):
    edges = edge_df(spark, [("a", "b"), ("b", "c"), ("c", "a")])
    labels = graph.connected_components(edges, f"{scratch}/cc")
    out = graph.component_edges(edges, labels).select("vertex_count").distinct().collect()
    assert [r.vertex_count for r in out] == [3]


def test_largest_components_ranks_by_size_then_label(spark, scratch):
    edges = edge_df(spark, [("b", "c"), ("c", "d"), ("a", "e"), ("f", "g"), ("h", "h")])
    labels = graph.connected_components(edges, f"{scratch}/cc")
    top = [(r["rank"], r.component, r.size) for r in graph.largest_components(labels, 3).collect()]
    assert top == [(1, "b", 3), (2, "a", 2), (3, "f", 2)]


def test_state_folder_answers_only_for_its_own_edges(spark, scratch):
    schema = "src_name string, dst_name string, weight bigint"
    reposts = spark.createDataFrame([("Ann", "Bo", 1), ("Cy", "Dee", 2), ("Cy", "Dee", 2)], schema)
    first = components.named_labels(reposts, "name", scratch).collect()
    assert sorted(components.named_labels(reposts, "name", scratch).collect()) == sorted(first)
    for other, key in ((reposts, "hash32"), (reposts.where("src_name = 'Ann'"), "name"), (reposts.replace("Cy", "Eve"), "name")):
        with pytest.raises(ValueError, match="another input"):
            components.named_labels(other, key, scratch)


def test_labels_are_read_from_storage_not_joined_by_component(spark, capsys):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "src string, dst string")
    sizes = graph.component_sizes(graph.connected_components(edges))
    assert {tuple(r) for r in sizes.collect()} == {("a", 3), ("x", 2)}
    sizes.explain()
    assert "Join" not in capsys.readouterr().out


def test_a_star_round_reads_a_stored_table_not_a_cached_one(spark, scratch):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)], "hi bigint, lo bigint")
    after = graph._star_round(links, f"{scratch}/within")
    assert after.inputFiles() and all(f"{scratch}/within" in f for f in after.inputFiles())
    assert "InMemoryTableScan" not in after._jdf.queryExecution().executedPlan().toString()


def test_a_small_star_step_looks_up_smallest_neighbours_once(spark, scratch):
    links = spark.createDataFrame([(3, 1), (3, 2), (5, 4)], "hi bigint, lo bigint")
    after = graph._small_star(links)
    assert sorted(map(tuple, after.collect())) == [(2, 1), (3, 1), (5, 4)]
    assert after._jdf.queryExecution().optimizedPlan().toString().count("min(lo") == 1


def test_disagreements_name_the_accounts(spark, scratch, monkeypatch):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y"), ("z", "z")], "src string, dst string")
    ids = graph.vertex_ids(edges, scratch)
    links = graph.to_ids(edges, ids)
    assert components.disagreements(links, ids, f"{scratch}/right").collect() == []
    number = {r.v: r.id for r in ids.collect()}
    wrong = spark.createDataFrame([(number["c"], number["x"]), (number["y"], number["x"])], "v bigint, component bigint")
    monkeypatch.setattr(graph, "cluster_membership", lambda clusters: wrong)
    found = components.disagreements(links, ids, f"{scratch}/wrong").collect()
    assert [tuple(r) for r in found] == [("c", "a", "x")]


def test_settled_leaves_leave_the_rounds(spark, scratch, monkeypatch):
    """A star is done at once; a long scrambled chain on it keeps only its own
    vertices in the rounds, also when the run is stopped and resumed."""
    monkeypatch.setattr(graph, "LINKS_WORTH_SPLITTING", 1000)
    star = [(0, 10_000 + i) for i in range(2000)]
    places = [1 + i * 337 % 997 for i in range(600)]
    df = edge_df(spark, star + [(10_000, places[0]), *zip(places, places[1:])], "bigint")
    expected = dict.fromkeys({v for edge in star for v in edge} | set(places), 0)

    def clusters(df, state, **limit):
        return graph.cluster_membership(graph.hash_to_min_clusters(df, state, **limit))

    for name, method in {"stars": graph.connected_components, "clusters": clusters}.items():
        state = f"{scratch}/{name}"
        with pytest.raises(graph.NotConvergedError):
            method(df, state, max_iter=4)
        assert labels_of(method(df, state)) == expected
        assert labels_of(method(df, state)) == expected
        last = graph._last_complete_round(spark, state)
        assert spark.read.parquet(graph._round_path(state, last)).count() < 700


def test_a_round_may_have_leaves_only(spark, scratch):
    """Nothing is left to do then, and every leaf keeps its root."""
    spark.createDataFrame([(5, 1), (7, 1)], "hi bigint, lo bigint").write.parquet(f"{scratch}/links")
    rest, n = graph._set_leaves_aside(spark.read.parquet(f"{scratch}/links"), "lo", "hi", scratch, 3)
    latest, n_latest = graph._write_round(graph._star_round(rest, f"{scratch}/within"), scratch, 4)
    assert n == n_latest == 0 and graph._is_star_forest(latest)
    assert {tuple(r) for r in graph._with_leaves(latest, "lo", "hi", scratch).select("hi", "lo").collect()} == {(5, 1), (7, 1)}
