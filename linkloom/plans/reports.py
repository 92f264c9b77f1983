"""Report jobs over a dataset folder: weights, component stats and reports.

Graph rows of the reports are the repost records made distinct over their
six trimmed fields, keeping those with both names non-blank. The keyed graph
rows are written once under the job's state folder, because both the
component iteration and the per-vertex weights read them.

Each function takes ``(spark, root)``; the ``*_SQL`` constants restate the
results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.operators import graph, reports
from linkloom.plans.components import clusters, components_sql, hash_key
from linkloom.plans.sqlparts import ident, key, name, trim
from linkloom.sources import storage
from linkloom.sources.tables import read_table


def staged_report_edges(reposts: DataFrame, state_dir: str, key_mode: str = "name") -> DataFrame:
    """Keyed report graph rows, written under ``state_dir``."""
    return storage.write_once(reports.report_edges(reposts, key_mode), f"{state_dir}/edges")


def report_labels(edges: DataFrame, state_dir: str) -> DataFrame:
    """Component labels of staged report edges."""
    return graph.connected_components(edges.select("src", "dst"), f"{state_dir}/components")


def report_edges_sql(key_expr=key) -> str:
    rows = f"""SELECT DISTINCT {trim('edge_key')} AS edge_key, {trim('src_id')} AS src_id,
       {name('src_name')} AS src_name, {trim('dst_id')} AS dst_id, {name('dst_name')} AS dst_name, weight
FROM reposts"""
    return f"""
SELECT {key_expr('src_name')} AS src, {key_expr('dst_name')} AS dst, weight, src_name, dst_name
FROM ({rows}) WHERE src_name <> '' AND dst_name <> ''
"""


def _ends_sql(edges_sql: str) -> str:
    return f"""SELECT src AS v, src_name AS name, weight AS w FROM ({edges_sql})
UNION ALL SELECT dst, dst_name, weight FROM ({edges_sql})"""


def _post_weights_sql(key_expr=key) -> str:
    return f"""
SELECT {key_expr('name')} AS key, CAST(coalesce(sum(posts), 0) AS BIGINT) AS posts
FROM (SELECT DISTINCT {trim('id')} AS id, {name('name')} AS name, posts FROM accounts) GROUP BY 1
"""


def weighted_degree(spark: SparkSession, root: str) -> DataFrame:
    """Summed weight of the distinct graph rows touching each account key."""
    edges = reports.report_edges(read_table(spark, root, "reposts"))
    return graph.weighted_degree(edges)


WEIGHTED_DEGREE_SQL = f"""
SELECT v, CAST(coalesce(sum(w), 0) AS BIGINT) AS weight FROM ({_ends_sql(report_edges_sql())}) GROUP BY v
"""


def top_accounts_by_weighted_degree(spark: SparkSession, root: str) -> DataFrame:
    """The hundred keys with the largest weighted degree, ties by key."""
    degree = weighted_degree(spark, root)
    top = degree.orderBy(F.col("weight").desc(), F.col("v").asc()).limit(100)
    rank = F.row_number().over(Window.orderBy(F.col("weight").desc(), F.col("v").asc()))
    return top.select(rank.cast("bigint").alias("rank"), "v", "weight")


TOP_ACCOUNTS_BY_WEIGHTED_DEGREE_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY weight DESC, v) AS BIGINT) AS rank, v, weight
               FROM ({WEIGHTED_DEGREE_SQL})) WHERE rank <= 100
"""


def account_post_weights(spark: SparkSession, root: str) -> DataFrame:
    """Posts per account name key across ids and spellings, rows identical
    after trimming counted once."""
    return reports.account_post_weights(read_table(spark, root, "accounts"))


ACCOUNT_POST_WEIGHTS_SQL = _post_weights_sql()


def attach_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each graph vertex with its display name and posts weight."""
    edges = reports.report_edges(read_table(spark, root, "reposts"))
    return reports.posts_vertices(edges, read_table(spark, root, "accounts"))


def _vertex_table_sql(edges_sql: str, by_posts: bool, key_expr=key) -> str:
    if by_posts:
        return f"""
SELECT n.v, n.name, coalesce(p.posts, 0) AS weight
FROM (SELECT v, min(name) AS name FROM ({_ends_sql(edges_sql)}) GROUP BY v) n
LEFT JOIN ({_post_weights_sql(key_expr)}) p ON p.key = n.v
"""
    return f"""
SELECT v, min(name) AS name, CAST(coalesce(sum(w), 0) AS BIGINT) AS weight
FROM ({_ends_sql(edges_sql)}) GROUP BY v
"""


ATTACH_WEIGHTS_SQL = _vertex_table_sql(report_edges_sql(), by_posts=True)


def _posts_inputs(spark: SparkSession, root: str, purpose: str):
    state_dir = storage.new_state_dir(spark, purpose)
    edges = staged_report_edges(read_table(spark, root, "reposts"), state_dir)
    vertices = reports.posts_vertices(edges, read_table(spark, root, "accounts"))
    return report_labels(edges, state_dir), vertices


def component_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size and total posts weight of every component."""
    lab, vertices = _posts_inputs(spark, root, "component-stats")
    return reports.component_stats(lab, vertices)


def _report_sql(by_posts: bool, key_expr=key, columns: str = "component, size, total_weight, members") -> str:
    edges = report_edges_sql(key_expr)
    return f"""
WITH c AS ({components_sql(edges)}), t AS ({_vertex_table_sql(edges, by_posts, key_expr)})
SELECT {columns} FROM (
  SELECT c.component, count(*) AS size, CAST(coalesce(sum(t.weight), 0) AS BIGINT) AS total_weight,
         list_sort(list({{'name': t.name, 'weight': t.weight}})) AS members
  FROM c LEFT JOIN t USING (v) GROUP BY c.component)
"""


COMPONENT_STATS_SQL = _report_sql(True, columns="component, size, total_weight")


def component_members(spark: SparkSession, root: str) -> DataFrame:
    """Each component's ``(name, weight)`` members in a fixed order."""
    lab, vertices = _posts_inputs(spark, root, "component-members")
    return reports.component_members(lab, vertices)


COMPONENT_MEMBERS_SQL = _report_sql(True, columns="component, members")


def component_report_by_degree(spark: SparkSession, root: str) -> DataFrame:
    """Size, total weighted degree and members of every component, without
    an account table; smallest component first."""
    state_dir = storage.new_state_dir(spark, "report-by-degree")
    edges = staged_report_edges(read_table(spark, root, "reposts"), state_dir)
    return reports.component_report(report_labels(edges, state_dir), reports.degree_vertices(edges))


COMPONENT_REPORT_BY_DEGREE_SQL = _report_sql(False)


def component_report_by_posts(spark: SparkSession, root: str) -> DataFrame:
    """Size, total posts and members of every component, weighted by the
    account table; smallest component first."""
    lab, vertices = _posts_inputs(spark, root, "report-by-posts")
    return reports.component_report(lab, vertices)


COMPONENT_REPORT_BY_POSTS_SQL = _report_sql(True)


def component_report_capped_members(spark: SparkSession, root: str) -> DataFrame:
    """The posts-weighted report with at most 20 members listed per
    component; size and total stay exact."""
    lab, vertices = _posts_inputs(spark, root, "report-capped")
    return reports.component_report(lab, vertices, max_members=20)


COMPONENT_REPORT_CAPPED_MEMBERS_SQL = _report_sql(True, columns="component, size, total_weight, members[1:20] AS members")


def component_report_hash32(spark: SparkSession, root: str) -> DataFrame:
    """The degree-weighted report keyed by 32-bit name hashes."""
    state_dir = storage.new_state_dir(spark, "report-hash32")
    edges = staged_report_edges(read_table(spark, root, "reposts"), state_dir, "hash32")
    return reports.component_report(report_labels(edges, state_dir), reports.degree_vertices(edges))


COMPONENT_REPORT_HASH32_SQL = _report_sql(False, hash_key)


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Size and members with posts of every root cluster of the repost
    graph's converged Hash-to-Min clusters; smallest first."""
    reposts = read_table(spark, root, "reposts")
    membership = graph.cluster_membership(clusters(spark, root))
    vertices = reports.cluster_member_vertices(reposts, read_table(spark, root, "accounts"))
    return reports.cluster_report(membership, vertices)


def _cluster_report_sql() -> str:
    loop_free = f"""SELECT {key('src_name')} AS src, {key('dst_name')} AS dst FROM reposts
WHERE {name('src_name')} <> '' AND {name('dst_name')} <> '' AND {key('src_name')} <> {key('dst_name')}"""
    return f"""
WITH c AS ({components_sql(loop_free)}),
     n AS (SELECT {key('x')} AS v, min(x) AS name FROM (
             SELECT {name('src_name')} AS x FROM reposts UNION ALL SELECT {name('dst_name')} FROM reposts)
           WHERE x <> '' GROUP BY 1),
     p AS (SELECT {key('name')} AS key, CAST(coalesce(sum(posts), 0) AS BIGINT) AS posts FROM accounts GROUP BY 1),
     t AS (SELECT n.v, n.name, coalesce(p.posts, 0) AS weight FROM n LEFT JOIN p ON p.key = n.v)
SELECT c.component, count(*) AS size,
       list_sort(list({{'name': coalesce(t.name, 'None'), 'weight': CASE WHEN t.name IS NULL THEN 0 ELSE t.weight END}})) AS members
FROM c LEFT JOIN t USING (v) GROUP BY c.component
"""


CLUSTER_REPORT_SQL = _cluster_report_sql()
