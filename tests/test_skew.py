"""A hot account's rows are split over tasks in every join that looks accounts up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkloom.operators import graph, identity

# Small tables behave like large ones: no broadcasts, many map tasks, early splits.
SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
}


@pytest.fixture()
def eager_splits(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def n_split_joins(df) -> int:
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    return plan.toString().split("== Initial Plan ==")[0].count("(skew=true)")


@pytest.fixture(scope="module")
def links(spark, tmp_path_factory):
    """Links of which half end at one vertex, in eight files."""
    path = str(tmp_path_factory.mktemp("skew") / "links")
    hot = F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 5000)
    rows = spark.range(0, 200_000, 1, 8).select((F.col("id") + 10_000).alias("hi"), hot.alias("lo"))
    rows.write.parquet(path)
    return spark.read.parquet(path)


def test_component_rounds_split_the_hot_vertex(eager_splits, links):
    assert n_split_joins(graph._large_star(links)) == 1
    turned = links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))
    assert n_split_joins(graph._small_star(turned)) == 1
    assert n_split_joins(graph._hash_to_min_step(links.select(F.col("lo").alias("v"), F.col("hi").alias("member")))) == 1


def test_a_giant_cluster_is_not_sorted_for_its_join(eager_splits, links):
    step = graph._hash_to_min_step(links.select(F.col("lo").alias("v"), F.col("hi").alias("member")))
    assert "SortMergeJoin" not in step._jdf.queryExecution().executedPlan().toString()


def test_component_edges_split_the_giant_component(eager_splits, links):
    edges = links.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    labels = graph.graph_vertices(edges).select("v", F.when(F.col("v") % 2 == 0, 0).otherwise(F.col("v")).alias("component"))
    assert n_split_joins(graph.component_edges(edges, labels)) >= 1


def test_id_lookups_split_the_hot_account(spark, eager_splits, links):
    edges = links.select(
        F.col("hi").cast("string").alias("edge_key"),
        F.lit("0").alias("src_id"),
        F.concat(F.lit("n"), "hi").alias("src_name"),
        F.lit("0").alias("dst_id"),
        F.concat(F.lit("n"), "lo").alias("dst_name"),
        F.lit(1).cast("bigint").alias("weight"),
    )
    accounts = spark.range(5000).select(
        F.col("id").cast("string").alias("id"), F.concat(F.lit("n"), "id").alias("name"), F.lit(0).alias("posts")
    )
    assert n_split_joins(identity.recover_ids(edges, accounts)) >= 1
    assert n_split_joins(identity.fill_missing_ids(edges, accounts)) >= 1
