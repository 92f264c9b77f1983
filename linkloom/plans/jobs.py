"""The whole jobs of the workflow, from text exports to text results.

Each job reads headerless comma-separated text files (vertex lines
``id,name,posts``, edge lines ``edge_key,src_id,src_name,dst_id,dst_name,
weight``), writes its result as comma-joined lines into part files of an
output folder that must not exist yet, and where useful also delivers the
result as one text file next to it (``<output>.csv``) or as the report file
itself. The intended order is merge accounts, merge reposts, recover ids,
then report; ``raw_to_report_job`` runs that sequence in one Spark job.

``on_error="drop"`` skips lines that do not parse instead of stopping at the
first. ``key`` says how accounts are told apart: by name key or by its 32-bit
hash.

Iterative jobs take an optional ``state_dir`` on shared storage; calling a
job again with the same ``state_dir`` resumes from its last completed round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import clean, graph, identity, reconcile, reports
from linkloom.plans.components import named_labels, repost_graph
from linkloom.plans.reports import report_labels, staged_report_edges
from linkloom.sources import storage, textio

SINGLE_FILE_SUFFIX = ".csv"
EDGE_COLUMNS = ["edge_key", "src_id", "src_name", "dst_id", "dst_name", "weight"]


def _vertices(spark: SparkSession, path: str, on_error: str) -> DataFrame:
    return textio.read_vertex_lines(textio.read_lines(spark, path), on_error)


def _edges(spark: SparkSession, path: str, on_error: str) -> DataFrame:
    return textio.read_edge_lines(textio.read_lines(spark, path), on_error)


def _check_new(spark: SparkSession, output_path: str) -> None:
    for target in (output_path, output_path + SINGLE_FILE_SUFFIX):
        if storage.exists(spark, target):
            raise FileExistsError(target)


def _join_parts(spark: SparkSession, output_path: str) -> None:
    """Deliver the written part files as one sorted file ``output_path.csv``."""
    lines = textio.read_lines(spark, output_path)
    textio.export_single_file(lines, output_path + SINGLE_FILE_SUFFIX, order_by=["line"])


def _deliver(df: DataFrame, output_path: str, columns) -> None:
    """Part files under ``output_path`` plus one file ``output_path.csv``."""
    _check_new(df.sparkSession, output_path)
    textio.write_lines(df, output_path, columns)
    _join_parts(df.sparkSession, output_path)


def merge_accounts_job(spark: SparkSession, input_path: str, output_path: str, on_error: str = "fail") -> None:
    """Merge repeated account lines into one line per id."""
    merged = clean.merge_repeated_accounts(_vertices(spark, input_path, on_error))
    _deliver(merged, output_path, ["id", "name", "posts"])


def merge_reposts_job(spark: SparkSession, input_path: str, output_path: str, on_error: str = "fail") -> None:
    """Merge repeated repost lines into one line per edge key."""
    merged = clean.merge_repeated_reposts(_edges(spark, input_path, on_error))
    _deliver(merged, output_path, EDGE_COLUMNS)


def recover_ids_job(
    spark: SparkSession, accounts_path: str, edges_path: str, output_dir: str, on_error: str = "fail"
) -> None:
    """Rewrite merged reposts with ids recovered by name key.

    Writes ``recovered`` (the edges) and ``unresolved`` (endpoint accounts
    missing from the account file, as zero-post lines) under
    ``output_dir``, each also as one file.
    """
    accounts = _vertices(spark, accounts_path, on_error)
    edges = _edges(spark, edges_path, on_error)
    recovered = identity.recover_ids(edges, accounts)
    unresolved = identity.unresolved_vertices(edges, accounts)
    _deliver(recovered, f"{output_dir}/recovered", EDGE_COLUMNS)
    _deliver(unresolved, f"{output_dir}/unresolved", ["id", "name", "posts"])


def fill_missing_ids_job(
    spark: SparkSession, accounts_path: str, edges_path: str, output_path: str, on_error: str = "fail"
) -> None:
    """Rewrite merged reposts with only unknown ids filled in, by exact name."""
    accounts = _vertices(spark, accounts_path, on_error)
    edges = _edges(spark, edges_path, on_error)
    _deliver(identity.fill_missing_ids(edges, accounts), output_path, EDGE_COLUMNS)


def _write_report(report: DataFrame, output_path: str) -> None:
    textio.check_writable(report.select(F.explode("members.name").alias("name")), ["name"])
    textio.export_single_file(reports.report_line(report), output_path, order_by=["size", "component"])


def component_report_job(
    spark: SparkSession,
    edges_path: str,
    output_path: str,
    accounts_path: str | None = None,
    state_dir: str | None = None,
    max_members: int | None = None,
    key: str = "name",
    on_error: str = "fail",
) -> None:
    """Write the component report as one file of lines
    ``size,total,name:weight,...``, smallest component first.

    Without an account file members weigh their weighted degree; with one,
    their posts.
    """
    state_dir = state_dir or storage.new_state_dir(spark, "component-report")
    edges = staged_report_edges(_edges(spark, edges_path, on_error), state_dir, key)
    if accounts_path is None:
        vertices = reports.degree_vertices(edges)
    else:
        vertices = reports.posts_vertices(edges, _vertices(spark, accounts_path, on_error), key)
    report = storage.write_once(reports.component_report(report_labels(edges, state_dir), vertices, max_members), f"{state_dir}/report")
    _write_report(report, output_path)


def diff_names_job(spark: SparkSession, a_path: str, b_path: str, output_path: str) -> None:
    """Write ``name,code`` lines reconciling two vertex files' names."""
    a = textio.read_vertex_names(textio.read_lines(spark, a_path))
    b = textio.read_vertex_names(textio.read_lines(spark, b_path))
    _deliver(reconcile.diff_names(a, b), output_path, ["name", "code"])


def component_labels_job(
    spark: SparkSession,
    edges_path: str,
    output_path: str,
    state_dir: str | None = None,
    key: str = "name",
    on_error: str = "fail",
) -> None:
    """Write one ``name,label`` line per account of the repost graph."""
    labels = named_labels(_edges(spark, edges_path, on_error), key, state_dir)
    _deliver(labels, output_path, ["name", "component"])


def clusters_job(
    spark: SparkSession,
    edges_path: str,
    output_path: str,
    key: str = "hash32",
    state_dir: str | None = None,
    on_error: str = "fail",
) -> None:
    """Compute Hash-to-Min clusters and store them as ``v,member,...`` lines."""
    _check_new(spark, output_path)
    state_dir = state_dir or storage.new_state_dir(spark, "clusters")
    edges = repost_graph(_edges(spark, edges_path, on_error), key).select("src", "dst")
    textio.write_cluster_lines(graph.hash_to_min_clusters(edges, state_dir), output_path)
    _join_parts(spark, output_path)


def cluster_report_job(
    spark: SparkSession,
    accounts_path: str,
    edges_path: str,
    clusters_path: str,
    output_path: str,
    key: str = "hash32",
    on_error: str = "fail",
) -> None:
    """Report stored clusters as one file of lines ``size,name:posts,...``,
    smallest first; a member on no edge shows as ``None:0``."""
    clusters = textio.read_cluster_lines(textio.read_lines(spark, clusters_path), key=key)
    membership = graph.cluster_membership(clusters)
    vertices = reports.cluster_member_vertices(
        _edges(spark, edges_path, on_error), _vertices(spark, accounts_path, on_error), key
    )
    _write_report(reports.cluster_report(membership, vertices), output_path)


def raw_to_report_job(
    spark: SparkSession, accounts_path: str, edges_path: str, output_dir: str, state_dir: str | None = None
) -> None:
    """Raw vertex and edge exports to the posts-weighted component report.

    Bad lines are set aside under ``output_dir/quarantine``; the rest are
    merged, ids are recovered by name, and the report is written as
    ``output_dir/report.txt``, smallest component first. The endpoints
    missing from the account file go to ``output_dir/unresolved``.
    """
    state_dir = state_dir or storage.new_state_dir(spark, "raw-to-report")
    accounts = textio.load_with_quarantine(
        textio.read_lines(spark, accounts_path), "vertex", f"{output_dir}/quarantine/accounts"
    )
    edges = textio.load_with_quarantine(textio.read_lines(spark, edges_path), "edge", f"{output_dir}/quarantine/reposts")
    merged_accounts = storage.write_once(clean.merge_repeated_accounts(accounts), f"{state_dir}/accounts")
    merged_edges = storage.write_once(clean.merge_repeated_reposts(edges), f"{state_dir}/reposts")
    recovered = storage.write_once(identity.recover_ids(merged_edges, merged_accounts), f"{state_dir}/recovered")
    textio.write_lines(identity.unresolved_vertices(merged_edges, merged_accounts), f"{output_dir}/unresolved")
    report_rows = staged_report_edges(recovered, state_dir)
    vertices = reports.posts_vertices(report_rows, merged_accounts)
    report = storage.write_once(reports.component_report(report_labels(report_rows, state_dir), vertices), f"{state_dir}/report")
    _write_report(report, f"{output_dir}/report.txt")


def fill_raw_ids(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge parsed account and repost lines and fill only unknown ids, by exact
    name: one row per edge key."""
    return identity.fill_missing_ids(clean.merge_repeated_reposts(edges), clean.merge_repeated_accounts(accounts))


def raw_to_filled_job(
    spark: SparkSession, accounts_path: str, edges_path: str, output_path: str, on_error: str = "fail"
) -> None:
    """Raw vertex and edge exports to merged reposts whose unknown ids are
    filled by exact name, as part files and as one file."""
    filled = fill_raw_ids(_vertices(spark, accounts_path, on_error), _edges(spark, edges_path, on_error))
    _deliver(filled, output_path, EDGE_COLUMNS)


GRAPH_FILES = ("labels", "clusters", "report")


def write_graph_files(edges: DataFrame, output_dir: str, key: str = "hash32", state_dir: str | None = None) -> None:
    """Deliver the graph of parsed repost lines as three single text files:
    ``labels`` (``name,component``), ``clusters`` (``v,member,...``) and ``report``
    (``size,total,name:weight,...``, smallest component first).

    The report and the labels share one run of component rounds. Fails before any
    work if a file exists, and before anything is written if a name needs quoting.
    """
    spark = edges.sparkSession
    for name in GRAPH_FILES:
        if storage.exists(spark, f"{output_dir}/{name}"):
            raise FileExistsError(f"{output_dir}/{name}")
    state_dir = state_dir or storage.new_state_dir(spark, "graph-files")
    rows = staged_report_edges(edges, state_dir, key)
    components = report_labels(rows, state_dir)
    named = components.join(reports.vertex_names(rows), "v").select("name", "component")
    textio.check_writable(named, ["name"])
    textio.export_single_file(textio.to_lines(named, ["name", "component"]), f"{output_dir}/labels", order_by=["line"])

    clusters = graph.hash_to_min_clusters(rows.select("src", "dst"), f"{state_dir}/clusters")
    members = F.array_join(F.transform("members", lambda m: m.cast("string")), ",")
    lines = clusters.select("v", F.concat_ws(",", F.col("v").cast("string"), members).alias("line"))
    textio.export_single_file(lines, f"{output_dir}/clusters", order_by=["v"])

    report = storage.write_once(reports.component_report(components, reports.degree_vertices(rows)), f"{state_dir}/report")
    _write_report(report, f"{output_dir}/report")


def graph_files_job(
    spark: SparkSession,
    edges_path: str,
    output_dir: str,
    key: str = "hash32",
    state_dir: str | None = None,
    on_error: str = "fail",
) -> None:
    """A raw edge export to component labels, clusters and component report."""
    write_graph_files(_edges(spark, edges_path, on_error), output_dir, key, state_dir)
