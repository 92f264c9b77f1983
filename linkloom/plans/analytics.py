"""Relationship analytics over the repost graph.

Graph rows are the repost rows whose trimmed names are both non-blank,
keyed by name key; every row counts, repeats included.

* ``mutual_reposts``: pairs of accounts that repost each other, with the
  weight in each direction. Directed weights are aggregated per key pair
  first, then the pair table is joined with itself on the reversed pair, an
  equi-join on both keys, so no pair is ever compared with another.
* ``account_repost_degrees``: for each account, how many distinct accounts
  it reposted and was reposted by, and the weight each way. Both sides are
  keyed aggregations that combine map-side, so a hub account costs one
  partial row per task.
* ``hub_exposure``: how much of each component's repost weight goes to its
  most reposted account.
* ``account_influence`` and ``repost_communities``: see ``operators.influence``.

Each function takes ``(spark, root)``; the ``*_SQL`` constants restate the
results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import graph, influence
from linkloom.operators.reports import report_edges
from linkloom.operators.skew import lookup_side
from linkloom.plans.components import CONNECTED_COMPONENTS_SQL, repost_graph
from linkloom.plans.reports import report_edges_sql
from linkloom.plans.sqlparts import key, name
from linkloom.sources.tables import read_table


def directed_weights(edges: DataFrame) -> DataFrame:
    """Summed weight per directed key pair, self-links dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weight"))
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b, weight_ab, weight_ba)`` for key pairs linked both ways, ``a < b``."""
    pairs = directed_weights(edges)
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("weight").alias("weight_ab")
    )
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("weight").alias("weight_ba")
    )
    return forward.join(backward, ["a", "b"])


def repost_degrees(edges: DataFrame) -> DataFrame:
    """``(v, n_targets, n_sources, weight_out, weight_in)`` per key; self-links
    count in both directions."""
    pairs = edges.groupBy("src", "dst").agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("w"))
    out = pairs.groupBy(F.col("src").alias("v")).agg(
        F.count(F.lit(1)).alias("n_targets"), F.sum("w").cast("bigint").alias("weight_out")
    )
    into = pairs.groupBy(F.col("dst").alias("v")).agg(
        F.count(F.lit(1)).alias("n_sources"), F.sum("w").cast("bigint").alias("weight_in")
    )
    return out.join(into, "v", "full_outer").select(
        "v",
        F.coalesce("n_targets", F.lit(0)).cast("bigint").alias("n_targets"),
        F.coalesce("n_sources", F.lit(0)).cast("bigint").alias("n_sources"),
        F.coalesce("weight_out", F.lit(0)).cast("bigint").alias("weight_out"),
        F.coalesce("weight_in", F.lit(0)).cast("bigint").alias("weight_in"),
    )


def mutual_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts that repost each other, with the weight each way."""
    return mutual_pairs(repost_graph(read_table(spark, root, "reposts")))


_GRAPH_SQL = f"""
SELECT {key('src_name')} AS src, {key('dst_name')} AS dst, weight FROM reposts
WHERE {name('src_name')} <> '' AND {name('dst_name')} <> ''
"""

MUTUAL_REPOSTS_SQL = f"""
WITH p AS (SELECT src, dst, CAST(coalesce(sum(weight), 0) AS BIGINT) AS w FROM ({_GRAPH_SQL})
           WHERE src <> dst GROUP BY src, dst)
SELECT f.src AS a, f.dst AS b, f.w AS weight_ab, r.w AS weight_ba
FROM p f JOIN p r ON r.src = f.dst AND r.dst = f.src WHERE f.src < f.dst
"""


def account_repost_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Distinct targets and sources and the weight out and in, per account."""
    return repost_degrees(repost_graph(read_table(spark, root, "reposts")))


ACCOUNT_REPOST_DEGREES_SQL = f"""
WITH p AS (SELECT src, dst, coalesce(sum(weight), 0) AS w FROM ({_GRAPH_SQL}) GROUP BY src, dst),
     o AS (SELECT src AS v, count(*) AS n, sum(w) AS w FROM p GROUP BY src),
     i AS (SELECT dst AS v, count(*) AS n, sum(w) AS w FROM p GROUP BY dst)
SELECT coalesce(o.v, i.v) AS v, CAST(coalesce(o.n, 0) AS BIGINT) AS n_targets,
       CAST(coalesce(i.n, 0) AS BIGINT) AS n_sources, CAST(coalesce(o.w, 0) AS BIGINT) AS weight_out,
       CAST(coalesce(i.w, 0) AS BIGINT) AS weight_in
FROM o FULL OUTER JOIN i ON o.v = i.v
"""


def component_hubs(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(component, hub, hub_weight, total_weight, share)`` per component: the target key
    that receives most weight (ties to the smallest key) and its share of all weight.
    Weights are summed per target before the join, so a hub is one row there."""
    received = edges.groupBy(F.col("dst").alias("v")).agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("w"))
    best = F.min(F.struct(-F.col("w"), "v"))["v"]
    return (
        received.join(lookup_side(labels), "v")
        .groupBy("component")
        .agg(best.alias("hub"), F.max("w").alias("hub_weight"), F.sum("w").cast("bigint").alias("total_weight"))
        .withColumn("share", F.when(F.col("total_weight") != 0, F.col("hub_weight") / F.col("total_weight")))
    )


def hub_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How far each component of the repost graph depends on one account."""
    edges = report_edges(read_table(spark, root, "reposts"))
    return component_hubs(edges, graph.connected_components(edges))


HUB_EXPOSURE_SQL = f"""
WITH c AS ({CONNECTED_COMPONENTS_SQL}),
     w AS (SELECT dst AS v, coalesce(sum(weight), 0) AS w FROM ({report_edges_sql()}) GROUP BY 1),
     r AS (SELECT component, v, w, row_number() OVER (PARTITION BY component ORDER BY w DESC, v) AS p,
                  sum(w) OVER (PARTITION BY component) AS total FROM w JOIN c USING (v))
SELECT component, v AS hub, CAST(w AS BIGINT) AS hub_weight, CAST(total AS BIGINT) AS total_weight,
       w / nullif(total, 0) AS share
FROM r WHERE p = 1
"""


def account_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every account's influence: being reposted by influential accounts counts
    for more than being reposted often."""
    return influence.influence_scores(repost_graph(read_table(spark, root, "reposts")))


def repost_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities by majority vote among neighbours, since one widely reposted
    account joins most accounts into a single component."""
    return influence.majority_communities(repost_graph(read_table(spark, root, "reposts")))
