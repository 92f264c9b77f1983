"""Approximate summaries checked against exact answers on the same tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkloom.functions.text import clean_name, name_key
from linkloom.operators import sketches
from linkloom.plans import approx, reports


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def test_distinct_accounts_within_two_percent(spark, root):
    est = approx.approx_distinct_accounts(spark, root).first().n_keys
    reposts = spark.read.parquet(f"{root}/reposts.parquet")
    ends = reposts.select(F.explode(F.array(clean_name("src_name"), clean_name("dst_name"))).alias("n"))
    exact = ends.where(F.col("n") != "").select(name_key("n")).distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_top_reposted_accounts_bounds(spark, root):
    got = {r.dst_key: r.est_weight for r in approx.approx_top_reposted_accounts(spark, root).collect()}
    reposts = spark.read.parquet(f"{root}/reposts.parquet").where(clean_name("dst_name") != "")
    totals = reposts.groupBy(name_key("dst_name").alias("k")).agg(F.sum(F.coalesce("weight", F.lit(0))).alias("w"))
    exact = {r.k: r.w for r in totals.collect()}
    total = sum(exact.values())
    for k, w in exact.items():
        if w > 0.01 * total:
            assert k in got
        if w < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * total


def test_heavy_hitters_on_skewed_random_weights(spark):
    rng = random.Random(3)
    data = [("hot", 1000)] * 50 + [(f"k{rng.randrange(5000)}", rng.randrange(0, 30)) for _ in range(20000)]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "item string, w bigint").repartition(6)
    got = {r.item: r.est_weight for r in sketches.heavy_hitters(df, "item", "w", 0.05, capacity=50).collect()}
    total = sum(w for _, w in data)
    assert set(got) == {"hot"}
    assert 50_000 - total / 51 <= got["hot"] <= 50_000


def test_weighted_degree_quantiles_ranks(spark, root):
    got = {r.quantile: r.weighted_degree for r in approx.approx_weighted_degree_quantiles(spark, root).collect()}
    degrees = sorted(r.weight for r in reports.weighted_degree(spark, root).collect())
    n = len(degrees)
    for q, value in got.items():
        low = sum(1 for d in degrees if d < value)
        high = sum(1 for d in degrees if d <= value)
        assert low - 0.01 * n <= q * n <= high + 0.01 * n, (q, value)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
