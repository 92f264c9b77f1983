"""A small hand-derived graph taken through every job.

Vertex and edge lines below are made up for the test; they include a
repeated account, padding, a blank name, a loop, an unknown and a stale id,
and an endpoint missing from the account list.
"""

from __future__ import annotations

import pytest
from linkloom.operators import clean, graph, identity, reconcile, reports
from linkloom.plans.components import repost_graph
from linkloom.sources import textio

VERTEX_LINES = ["1,Ann,2", "1,Ann,3", "2, Bob Li ,4", "3,,9", "4,Cy,1", "5,Zed,7", "6,Solo,6"]
EDGE_LINES = [
    "aaaaa1,0,Ann,2,Bob Li,1",
    "aaaaa1,0,Ann,2,Bob Li,2",
    "bbbbb2,0,bobli,99,Cy,5",
    "ccccc3,7,Dee,0,Eve,1",
    "ddddd4,0,Solo,0,Solo,2",
    "eeeee5,1,Ann,0,,8",
]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


@pytest.fixture()
def raw(spark):
    vertices = textio.read_vertex_lines(lines(spark, VERTEX_LINES))
    edges = textio.read_edge_lines(lines(spark, EDGE_LINES))
    return vertices, edges


@pytest.fixture()
def merged(raw):
    vertices, edges = raw
    return clean.merge_repeated_accounts(vertices), clean.merge_repeated_reposts(edges)


@pytest.fixture()
def recovered(merged):
    accounts, edges = merged
    return identity.recover_ids(edges, accounts)


def as_lines(df, cols):
    return sorted(",".join(str(r[c]) for c in cols) for r in df.collect())


def report_lines(df):
    return [r.line for r in reports.report_line(df).orderBy("size", "component").collect()]


def test_merge_accounts(merged):
    accounts, _ = merged
    assert as_lines(accounts, ["id", "name", "posts"]) == sorted(
        ["1,Ann,5", "2,Bob Li,4", "4,Cy,1", "5,Zed,7", "6,Solo,6"]
    )


def test_merge_reposts(merged):
    _, edges = merged
    cols = ["edge_key", "src_id", "src_name", "dst_id", "dst_name", "weight"]
    assert as_lines(edges, cols) == sorted(
        ["aaaaa1,0,Ann,2,Bob Li,3", "bbbbb2,0,bobli,99,Cy,5", "ccccc3,7,Dee,0,Eve,1", "ddddd4,0,Solo,0,Solo,2"]
    )


def test_recover_ids(recovered):
    cols = ["edge_key", "src_id", "src_name", "dst_id", "dst_name", "weight"]
    assert as_lines(recovered, cols) == sorted(
        ["aaaaa1,1,Ann,2,Bob Li,3", "bbbbb2,2,Bob Li,4,Cy,5", "ccccc3,7,Dee,0,Eve,1", "ddddd4,6,Solo,6,Solo,2"]
    )


def test_unresolved(merged):
    accounts, edges = merged
    assert as_lines(identity.unresolved_vertices(edges, accounts), ["id", "name", "posts"]) == sorted(
        ["7,Dee,0", "0,Eve,0"]
    )


def test_fill_missing_ids_keeps_known_ids(merged):
    accounts, edges = merged
    cols = ["edge_key", "src_id", "src_name", "dst_id", "dst_name", "weight"]
    assert as_lines(identity.fill_missing_ids(edges, accounts), cols) == sorted(
        ["aaaaa1,1,Ann,2,Bob Li,3", "bbbbb2,0,bobli,99,Cy,5", "ccccc3,7,Dee,0,Eve,1", "ddddd4,6,Solo,6,Solo,2"]
    )


def test_labels_hash32(recovered, scratch):
    edges = repost_graph(recovered, "hash32")
    labels = graph.connected_components(edges.select("src", "dst"), f"{scratch}/cc")
    named = labels.join(reports.vertex_names(edges), "v")
    assert as_lines(named, ["name", "component"]) == sorted(
        ["Ann,3190", "Bob Li,3190", "Cy,3190", "Dee,99332", "Eve,99332", "Solo,3536095"]
    )


def test_hash_to_min_hash32(recovered, scratch):
    edges = repost_graph(recovered, "hash32").select("src", "dst")
    clusters = graph.hash_to_min_clusters(edges, f"{scratch}/h2m")
    got = sorted(",".join(str(x) for x in [r.v, *r.members]) for r in clusters.collect())
    assert got == sorted(["3190,3190,96737,93909490", "96737,3190", "93909490,3190", "99332,99332,100820", "100820,99332"])


def test_report_by_degree(recovered, scratch):
    edges = reports.report_edges(recovered)
    labels = graph.connected_components(edges.select("src", "dst"), f"{scratch}/cc")
    report = reports.component_report(labels, reports.degree_vertices(edges))
    assert report_lines(report) == ["1,4,Solo:4", "2,2,Dee:1,Eve:1", "3,16,Ann:3,Bob Li:8,Cy:5"]


def test_report_by_posts(recovered, merged, scratch):
    accounts, _ = merged
    edges = reports.report_edges(recovered)
    labels = graph.connected_components(edges.select("src", "dst"), f"{scratch}/cc")
    report = reports.component_report(labels, reports.posts_vertices(edges, accounts))
    assert report_lines(report) == ["1,6,Solo:6", "2,0,Dee:0,Eve:0", "3,10,Ann:5,Bob Li:4,Cy:1"]


def test_capped_report_keeps_exact_size_and_total(recovered, merged, scratch):
    accounts, _ = merged
    edges = reports.report_edges(recovered)
    labels = graph.connected_components(edges.select("src", "dst"), f"{scratch}/cc")
    report = reports.component_report(labels, reports.posts_vertices(edges, accounts), max_members=2)
    assert report_lines(report) == ["1,6,Solo:6", "2,0,Dee:0,Eve:0", "3,10,Ann:5,Bob Li:4"]


def test_cluster_report(recovered, merged, scratch):
    accounts, _ = merged
    edges = repost_graph(recovered).select("src", "dst")
    membership = graph.cluster_membership(graph.hash_to_min_clusters(edges, f"{scratch}/h2m"))
    vertices = reports.cluster_member_vertices(recovered, accounts)
    assert report_lines(reports.cluster_report(membership, vertices)) == ["2,Dee:0,Eve:0", "3,Ann:5,Bob Li:4,Cy:1"]


def test_cluster_report_counts_repeated_rows_and_missing_members(spark, scratch):
    # Made-up accounts: one line appears twice and so counts twice here.
    accounts = textio.read_vertex_lines(lines(spark, ["1,Ann,2", "1,Ann,2", "2,Bo,1"]))
    reposts = textio.read_edge_lines(lines(spark, ["k1,1,Ann,2,Bo,1"]))
    clusters = spark.createDataFrame([("ann", ["ann", "bo", "zz"])], "v string, members array<string>")
    membership = graph.cluster_membership(clusters)
    report = reports.cluster_report(membership, reports.cluster_member_vertices(reposts, accounts))
    assert report_lines(report) == ["3,Ann:4,Bo:1,None:0"]


def test_diff_names(raw, spark):
    vertices = textio.read_vertex_lines(lines(spark, VERTEX_LINES), "drop")
    b = spark.createDataFrame([("Ann",), ("Cy",), ("Dee",), ("Dee",)], "name string")
    out = reconcile.diff_names(vertices, b)
    assert as_lines(out, ["name", "code"]) == sorted(["Ann,2", "Bob Li,0", ",0", "Zed,0", "Solo,0", "Dee,-1"])


def test_weighted_degree_counts_loops_twice(spark):
    edges = spark.createDataFrame([("a", "a", 3), ("a", "b", 1), ("b", "c", None)], "src string, dst string, weight bigint")
    got = {r.v: r.weight for r in graph.weighted_degree(edges).collect()}
    assert got == {"a": 7, "b": 1, "c": 0}


def test_id_zero_rows_merge_into_one(spark):
    vertices = textio.read_vertex_lines(lines(spark, ["0,A,1", "0,B,2"]))
    assert as_lines(clean.merge_repeated_accounts(vertices), ["id", "name", "posts"]) == ["0,A,3"]


def test_posts_are_64_bit(spark):
    vertices = textio.read_vertex_lines(lines(spark, ["9,Big,2000000000", "9,Big,2000000000"]))
    assert clean.merge_repeated_accounts(vertices).first().posts == 4_000_000_000


def test_uncleaned_blank_names_join_components(spark, scratch):
    edges = identity.key_reposts(textio.read_edge_lines(lines(spark, ["k1,1,a,0,,1", "k2,2,b,0,,1"])))
    labels = graph.connected_components(edges.select("src", "dst"), f"{scratch}/cc")
    assert labels.select("component").distinct().count() == 1


def test_hash_keys_merge_colliding_names(spark, scratch):
    # "an" and "c0" share a 32-bit hash, so hash-keyed jobs join them.
    rows = ["k1,1,x,2,an,1", "k2,3,c0,4,y,1"]
    edges = textio.read_edge_lines(lines(spark, rows))
    by_name = graph.connected_components(repost_graph(edges).select("src", "dst"), f"{scratch}/n")
    by_hash = graph.connected_components(repost_graph(edges, "hash32").select("src", "dst"), f"{scratch}/h")
    assert by_name.select("component").distinct().count() == 2
    assert by_hash.select("component").distinct().count() == 1


def test_root_cluster_with_id_zero(spark):
    clusters = spark.createDataFrame([(0, [0, 5]), (5, [0])], "v bigint, members array<bigint>")
    got = sorted((r.v, r.component) for r in graph.cluster_membership(clusters).collect())
    assert got == [(0, 0), (5, 0)]


def test_repeated_vertex_line_counts_once_by_posts_and_twice_in_cluster_report(spark, scratch):
    accounts = textio.read_vertex_lines(lines(spark, ["1,Ann,2", "1,Ann,2", "2,Bo,1"]))
    reposts = textio.read_edge_lines(lines(spark, ["k1,1,Ann,2,Bo,1"]))
    edges = reports.report_edges(reposts)
    labels = graph.connected_components(edges.select("src", "dst"), f"{scratch}/cc")
    by_posts = reports.component_report(labels, reports.posts_vertices(edges, accounts))
    assert report_lines(by_posts) == ["2,3,Ann:2,Bo:1"]
    membership = graph.cluster_membership(graph.hash_to_min_clusters(edges.select("src", "dst"), f"{scratch}/h"))
    assert report_lines(reports.cluster_report(membership, reports.cluster_member_vertices(reposts, accounts))) == [
        "2,Ann:4,Bo:1"
    ]


def test_hot_target_account_holds_a_third_of_rows(spark, scratch):
    # A made-up graph in which one account is the target of a third of all rows.
    spokes = [f"k{i},{i},u{i:05d},0,Hub,1" for i in range(3000)]
    pairs = [f"p{i},{i},u{i:05d},0,u{i + 1:05d},2" for i in range(0, 6000, 2)]
    loners = [f"q{i},0,w{i:05d},0,z{i:05d},3" for i in range(3000)]
    edges = textio.read_edge_lines(lines(spark, spokes + pairs + loners)).repartition(8)
    accounts = textio.read_vertex_lines(lines(spark, ["9,hub,5", "1,u00001,1"]))
    merged = clean.merge_repeated_reposts(edges)
    recovered = identity.recover_ids(merged, clean.merge_repeated_accounts(accounts))
    assert recovered.count() == 9000
    assert recovered.where("dst_name = 'Hub'").select("dst_id").distinct().collect()[0][0] == "9"
    labels = graph.connected_components(repost_graph(edges).select("src", "dst"), f"{scratch}/cc")
    sizes = sorted((r["count"] for r in labels.groupBy("component").count().collect()), reverse=True)
    # The hub, its 3000 sources (paired among themselves); the 1500 pairs past
    # u02999 and the 3000 lone pairs are components of two.
    assert sizes[0] == 3001 and sizes[1:] == [2] * 4500
