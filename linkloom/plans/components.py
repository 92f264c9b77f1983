"""Component jobs over a dataset folder.

The repost graph links the name keys of the two ends of every repost row
whose trimmed names are both non-blank; direction, repeats and weights do
not matter for connectivity. Component labels are the smallest key of each
component. Iterative jobs keep their rounds under a fresh folder of the
session's checkpoint directory unless ``state_dir`` is given; passing the
same ``state_dir`` again resumes a stopped run.

The ``*_SQL`` constants restate results in DuckDB SQL; components there come
from recursive min-label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import clean_name
from linkloom.operators import clean, graph
from linkloom.operators.identity import vertex_key
from linkloom.operators.reports import vertex_names
from linkloom.plans.cleaning import MERGED_ACCOUNTS_SQL
from linkloom.plans.sqlparts import hash32, key, name
from linkloom.sources import storage
from linkloom.sources.tables import read_table


def repost_graph(reposts: DataFrame, key: str = "name") -> DataFrame:
    """Graph rows ``(src, dst, src_name, dst_name, weight)`` of every repost
    row whose trimmed names are both non-blank."""
    named = reposts.select(
        clean_name("src_name").alias("src_name"), clean_name("dst_name").alias("dst_name"), "weight"
    ).where((F.col("src_name") != "") & (F.col("dst_name") != ""))
    return named.select(
        vertex_key("src_name", key).alias("src"),
        vertex_key("dst_name", key).alias("dst"),
        "src_name",
        "dst_name",
        "weight",
    )


def labels(spark: SparkSession, root: str, key: str = "name", state_dir: str | None = None) -> DataFrame:
    """``(v, component)`` for the repost graph of a dataset folder."""
    edges = repost_graph(read_table(spark, root, "reposts"), key).select("src", "dst")
    return graph.connected_components(edges, state_dir or storage.new_state_dir(spark, "components"))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Every account key of the repost graph with its component label."""
    return labels(spark, root)


def _graph_sql(key_expr=key) -> str:
    return f"""
SELECT {key_expr('src_name')} AS src, {key_expr('dst_name')} AS dst, {name('src_name')} AS src_name,
       {name('dst_name')} AS dst_name, weight
FROM reposts WHERE {name('src_name')} <> '' AND {name('dst_name')} <> ''
"""


def components_sql(edges_sql: str) -> str:
    """Labels ``(v, component)`` of an edge query with ``src`` and ``dst``."""
    return f"""
WITH RECURSIVE g AS ({edges_sql}),
 sym AS (SELECT src AS s, dst AS t FROM g UNION SELECT dst, src FROM g),
 lab(v, l) USING KEY (v) AS (
   SELECT s, least(s, min(t)) FROM sym GROUP BY s
   UNION
   (SELECT n.v, n.l FROM (SELECT sym.s AS v, min(lab.l) AS l FROM lab JOIN sym ON sym.t = lab.v GROUP BY sym.s) n
    JOIN recurring.lab r ON r.v = n.v WHERE n.l < r.l))
SELECT v, l AS component FROM lab
"""


def hash_key(x: str) -> str:
    """Hash32 of the name key of a name expression."""
    return hash32(key(x))


CONNECTED_COMPONENTS_SQL = components_sql(_graph_sql())


def named_labels(reposts: DataFrame, key: str = "name", state_dir: str | None = None) -> DataFrame:
    """``(name, component)`` for every vertex of the graph of repost rows,
    each vertex named by its smallest trimmed spelling."""
    spark = reposts.sparkSession
    state_dir = state_dir or storage.new_state_dir(spark, "labels")
    edges = storage.write_once(repost_graph(reposts, key), f"{state_dir}/edges")
    lab = graph.connected_components(edges.select("src", "dst"), f"{state_dir}/components")
    return lab.join(vertex_names(edges), "v").select("name", "component")


def component_labels(spark: SparkSession, root: str) -> DataFrame:
    """One ``(name, component)`` per account of the repost graph, named by
    its smallest spelling."""
    return named_labels(read_table(spark, root, "reposts"))


def _named_labels_sql(key_expr) -> str:
    g = _graph_sql(key_expr)
    return f"""
WITH c AS ({components_sql(g)}),
     n AS (SELECT v, min(nm) AS name FROM (SELECT src AS v, src_name AS nm FROM ({g})
                                           UNION ALL SELECT dst, dst_name FROM ({g})) GROUP BY v)
SELECT n.name, c.component FROM c JOIN n USING (v)
"""


COMPONENT_LABELS_SQL = _named_labels_sql(key)


def component_labels_hash32(spark: SparkSession, root: str) -> DataFrame:
    """Component labels keyed by 32-bit name hashes: ``(name, component)``."""
    return named_labels(read_table(spark, root, "reposts"), key="hash32")


COMPONENT_LABELS_HASH32_SQL = _named_labels_sql(hash_key)


def neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """Each key with itself and its undirected neighbours, loops excluded."""
    return graph.neighborhoods(repost_graph(read_table(spark, root, "reposts")).select("src", "dst"))


NEIGHBORHOODS_SQL = f"""
WITH g AS (SELECT src, dst FROM ({_graph_sql()}) WHERE src <> dst)
SELECT src AS v, dst AS member FROM g UNION SELECT dst, src FROM g
UNION SELECT src, src FROM g UNION SELECT dst, dst FROM g
"""


def clusters(spark: SparkSession, root: str, key: str = "name", state_dir: str | None = None) -> DataFrame:
    """Converged Hash-to-Min clusters ``(v, members)`` of the repost graph."""
    edges = repost_graph(read_table(spark, root, "reposts"), key).select("src", "dst")
    return graph.hash_to_min_clusters(edges, state_dir or storage.new_state_dir(spark, "clusters"))


def hash_to_min_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each root lists its whole component; every other key its root."""
    return clusters(spark, root)


def clusters_sql(key_expr) -> str:
    """Converged clusters ``(v, members)`` of the loop-free repost graph."""
    loop_free = f"SELECT * FROM ({_graph_sql(key_expr)}) WHERE src <> dst"
    return f"""
WITH c AS ({components_sql(loop_free)}),
     m AS (SELECT component, list_sort(list(v)) AS members FROM c GROUP BY component)
SELECT c.v, CASE WHEN c.v = c.component THEN m.members ELSE [c.component] END AS members
FROM c JOIN m USING (component)
"""


HASH_TO_MIN_CLUSTERS_SQL = clusters_sql(key)


def numbered_graph(spark: SparkSession, root: str, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """The repost graph with ids for its keys, and the dictionary ``(v, id)``.
    Ids increase with the key, so labels and clusters are the same on either."""
    edges = repost_graph(read_table(spark, root, "reposts")).select("src", "dst")
    edges = graph.stored_links(edges, state_dir)
    ids = graph.vertex_ids(edges, state_dir)
    return graph.to_ids(edges, ids), ids


def cluster_membership(spark: SparkSession, root: str) -> DataFrame:
    """Stored clusters expanded to one label per member of a root cluster."""
    return graph.cluster_membership(clusters(spark, root))


CLUSTER_MEMBERSHIP_SQL = components_sql(f"SELECT * FROM ({_graph_sql()}) WHERE src <> dst")


def component_agreement_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys on which connected components and converged clusters disagree;
    the correct result is empty."""
    state_dir = storage.new_state_dir(spark, "agreement")
    links, ids = numbered_graph(spark, root, state_dir)
    return disagreements(storage.write_once(links, f"{state_dir}/numbered"), ids, state_dir)


def disagreements(links: DataFrame, ids: DataFrame, state_dir: str) -> DataFrame:
    """Run both component methods on a numbered graph and return the vertices
    that they label differently, as keys."""
    cc = graph.connected_components(links, f"{state_dir}/components").withColumnRenamed("component", "cc_component")
    clustered = graph.hash_to_min_clusters(links, f"{state_dir}/clusters")
    membership = graph.cluster_membership(clustered).withColumnRenamed("component", "cluster_component")
    found = cc.join(membership, "v").where(F.col("cc_component") != F.col("cluster_component"))
    columns = ["v", "cc_component", "cluster_component"]
    return graph.from_ids(storage.write_once(found, f"{state_dir}/found"), ids, columns).select(*columns)


COMPONENT_AGREEMENT_CHECK_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS v, CAST(NULL AS VARCHAR) AS cc_component, "
    "CAST(NULL AS VARCHAR) AS cluster_component WHERE false"
)


def component_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed key pairs by source component, with vertex counts."""
    edges = repost_graph(read_table(spark, root, "reposts")).select("src", "dst")
    return graph.component_edges(edges, labels(spark, root))


COMPONENT_EDGES_SQL = f"""
WITH c AS ({CONNECTED_COMPONENTS_SQL}),
     s AS (SELECT component, count(*) AS vertex_count FROM c GROUP BY 1),
     p AS (SELECT DISTINCT src, dst FROM ({_graph_sql()}))
SELECT c.component, s.vertex_count, p.src, p.dst FROM p JOIN c ON c.v = p.src JOIN s USING (component)
"""


def component_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of components of each size."""
    return graph.component_size_histogram(labels(spark, root))


COMPONENT_SIZE_HISTOGRAM_SQL = f"""
SELECT size, count(*) AS n_components
FROM (SELECT component, count(*) AS size FROM ({CONNECTED_COMPONENTS_SQL}) GROUP BY 1) GROUP BY 1
"""


def largest_components(spark: SparkSession, root: str) -> DataFrame:
    """The hundred largest components by vertex count, ties by label."""
    return graph.largest_components(labels(spark, root), 100)


LARGEST_COMPONENTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY size DESC, component) AS BIGINT) AS rank, component, size
  FROM (SELECT component, count(*) AS size FROM ({CONNECTED_COMPONENTS_SQL}) GROUP BY 1))
WHERE rank <= 100
"""


def account_components(spark: SparkSession, root: str) -> DataFrame:
    """Every merged account with the component label of its name key, or
    NULL when the key is not a vertex of the repost graph."""
    merged = clean.merge_repeated_accounts(read_table(spark, root, "accounts"))
    lab = labels(spark, root).withColumnRenamed("v", "_key")
    return merged.join(lab, vertex_key("name") == F.col("_key"), "left").select("id", "name", "posts", "component")


ACCOUNT_COMPONENTS_SQL = f"""
WITH a AS ({MERGED_ACCOUNTS_SQL}), c AS ({CONNECTED_COMPONENTS_SQL})
SELECT a.id, a.name, a.posts, c.component FROM a LEFT JOIN c ON c.v = {key('a.name')}
"""


def isolated_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merged accounts whose name key is on no repost with non-blank names."""
    merged = clean.merge_repeated_accounts(read_table(spark, root, "accounts"))
    reposts = read_table(spark, root, "reposts")
    ends = reposts.select(F.explode(F.array(clean_name("src_name"), clean_name("dst_name"))).alias("n")).where(
        F.col("n") != ""
    )
    endpoint_keys = ends.select(vertex_key("n").alias("_key")).distinct()
    return merged.join(endpoint_keys, vertex_key("name") == F.col("_key"), "left_anti")


ISOLATED_ACCOUNTS_SQL = f"""
WITH a AS ({MERGED_ACCOUNTS_SQL}),
     k AS (SELECT {key('src_name')} AS k FROM reposts WHERE {name('src_name')} <> ''
           UNION SELECT {key('dst_name')} FROM reposts WHERE {name('dst_name')} <> '')
SELECT * FROM a WHERE {key('name')} NOT IN (SELECT k FROM k)
"""
