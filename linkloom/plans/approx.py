"""Approximate summaries of the repost graph that stay cheap at any scale.

Each function takes ``(spark, root)``. Results are estimates with stated
error bounds, so there is no exact reference SQL for them; the tests check
the bounds against exact answers computed on the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import clean_name, name_key
from linkloom.operators import sketches
from linkloom.plans.reports import weighted_degree
from linkloom.sources.tables import read_table

# Every target above 1% of the total weight must be reported and none below
# 0.5%; reporting from 0.75% leaves room for the summary's error on both sides.
TOP_TARGET_SHARE = 0.0075
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct name keys among non-blank repost ends."""
    reposts = read_table(spark, root, "reposts")
    ends = reposts.select(F.explode(F.array(clean_name("src_name"), clean_name("dst_name"))).alias("n"))
    keys = ends.where(F.col("n") != "").select(name_key("n").alias("key"))
    return sketches.approx_distinct(keys, "key")


def approx_top_reposted_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Heavily reposted target keys with their approximate total weight,
    from one bounded-memory pass over the reposts."""
    reposts = read_table(spark, root, "reposts")
    counted = reposts.where(clean_name("dst_name") != "").select(name_key("dst_name").alias("dst_key"), "weight")
    hitters = sketches.heavy_hitters(counted, "dst_key", "weight", TOP_TARGET_SHARE)
    return hitters.select(F.col("item").alias("dst_key"), "est_weight")


def approx_weighted_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the accounts' weighted degrees."""
    degrees = weighted_degree(spark, root)
    q = sketches.approx_quantiles(degrees, "weight", QUANTILES)
    return q.select("quantile", F.col("value").cast("bigint").alias("weighted_degree"))
