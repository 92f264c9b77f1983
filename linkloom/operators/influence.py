"""Scores and communities that spread over the links of a repost graph.

Both operators take keyed edges ``(src, dst)``, ignore repeats and self-links, and
store every round under ``state_dir``, so a stopped run goes on after its last
round and a lost executor costs no more than one.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators import graph
from linkloom.operators.skew import lookup_side
from linkloom.sources import storage

#: Steps along the links in one stored round of influence scores.
STEPS = 8

#: Share of a score below which a change is taken for a rounding difference.
ROUNDING = 1e-9


def _parts(spark) -> int:
    """The partitions that Spark gives to the shuffle of an aggregation."""
    first = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return int(first or spark.conf.get("spark.sql.shuffle.partitions"))


def influence_scores(
    edges: DataFrame, state_dir: str | None = None, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Share out influence along the links: rows ``(v, score)`` that sum to 1.

    A vertex passes ``damping`` of its score on to the vertices that it links to, in
    equal parts; the rest, and all that vertices without outgoing links hold, is spread
    over all vertices. Each score is within ``tolerance`` of the exact solution,
    relative to itself.

    Dead ends spread evenly, like the base score. The solution is therefore a
    multiple of ``1 + A·1 + A·A·1 + ...``, where ``A`` only follows links; dividing by the
    sum gives the scores. The step ``x = 1 + A·x`` adds the next term, and a round takes
    ``STEPS`` of them. Terms are never
    negative, so if one round added at most ``r < 1`` times what the round before it
    added, at every vertex, then all later rounds together add at most
    ``r / (1 - r)`` times what it added. The run ends when that is small enough everywhere,
    or when the total still to come is.

    The links are kept partitioned by their source, as the sums of a step already are,
    so that a step shuffles only what it sends, added up per target beforehand. Dead
    ends pass nothing on, so they get their sums once, after the last round.
    """
    spark = edges.sparkSession
    state_dir = state_dir or storage.new_state_dir(spark, "influence")
    pairs = graph.stored_links(edges, state_dir)
    ids = graph.vertex_ids(pairs, state_dir)
    links = storage.write_once(graph.drop_self_loops(graph.to_ids(pairs, ids)).distinct(), f"{state_dir}/routes")
    shares = links.groupBy("src").agg((damping / F.count("*")).alias("share"))
    routes = links.join(lookup_side(shares), "src")
    onward = routes.join(lookup_side(shares.select(F.col("src").alias("dst"))), "dst", "left_semi")
    onward = onward.select("src", "dst", "share").repartition(_parts(spark), "src").persist(StorageLevel.MEMORY_AND_DISK)

    def seed() -> DataFrame:
        return onward.select(F.col("dst").alias("id")).distinct().select(
            "id", F.lit(1.0).alias("total"), F.lit(0.0).alias("added"), F.lit(0.0).alias("before")
        )

    def passed_on(links: DataFrame, totals: DataFrame) -> DataFrame:
        # Only vertices that receive something have a row; all others stay at 1.
        sent = F.col("share") * F.coalesce("total", F.lit(1.0))
        return (
            links.join(totals, F.col("src") == F.col("id"), "left")
            .groupBy(F.col("dst").alias("id"))
            .agg((F.sum(sent) + 1.0).alias("total"))
        )

    def step(state: DataFrame) -> DataFrame:
        now = state.select("id", "total")
        for _ in range(STEPS):
            now = passed_on(onward, now)
        old = state.select("id", F.col("total").alias("was"), F.col("added").alias("before"))
        return now.join(old, "id").select("id", "total", (F.col("total") - F.col("was")).alias("added"), "before")

    def finished(round_: int, state: DataFrame) -> bool:
        if round_ == 0:
            return False
        # Differences below ROUNDING come from the order of additions.
        ratio = F.when(F.col("before") > 0, F.col("added") / F.col("before")).otherwise(float("inf"))
        growing = F.when(F.col("added") > ROUNDING * F.col("total"), ratio)
        r, share, added = state.agg(F.max(growing), F.max(F.col("added") / F.col("total")), F.sum("added")).first()
        allowed, q = tolerance / 2, damping**STEPS
        return not r or (r < 1 and share * r / (1 - r) <= allowed) or added * q / (1 - q) <= allowed

    state = graph.repeat_rounds(spark, f"{state_dir}/scores", seed, step, finished)
    onward.unpersist()
    # Every vertex with links sends on ``damping`` of its total, so the sum needs no pass over the links.
    sent = shares.count() + (state.agg(F.sum(F.col("total") - 1.0)).first()[0] or 0.0)
    whole = ids.count() + damping * sent
    totals = ids.join(passed_on(routes, lookup_side(state.select("id", "total"))), "id", "left")
    return totals.select("v", (F.coalesce("total", F.lit(1.0)) / F.lit(whole or 1.0)).alias("score"))


def changed_votes(near: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """What changes in the votes ``(v, community, n)`` of neighbours ``(v, member)`` between two
    states ``(v, community)``: a vote more for each new community, one less for the old."""
    changed = now.join(before.select("v", F.col("community").alias("was")), "v").where("community <> was")
    more = F.struct(F.col("member").alias("v"), "community", F.lit(1).cast("bigint").alias("n"))
    less = F.struct(F.col("member").alias("v"), F.col("was").alias("community"), F.lit(-1).cast("bigint").alias("n"))
    return near.join(changed, "v").select(F.inline(F.array(more, less)))


def majority_communities(edges: DataFrame, rounds: int = 20, state_dir: str | None = None) -> DataFrame:
    """Split a graph by majority vote: rows ``(v, community)``.

    Every vertex starts in a community named by its own key. In each round all
    vertices change at once to the community that most of their neighbours, in either
    direction, and they themselves were in; ties go to the smallest name. A vertex without
    neighbours keeps its own.

    All votes are counted and kept in rounds 1, 2, 4, 8 and so on. In the rounds between,
    only vertices that changed since then send theirs again, which soon are few.
    """
    spark = edges.sparkSession
    state_dir = state_dir or storage.new_state_dir(spark, "communities")
    pairs = graph.stored_links(edges, state_dir)
    ids = graph.vertex_ids(pairs, state_dir)
    voters = storage.write_once(graph.neighborhoods(graph.to_ids(pairs, ids)), f"{state_dir}/voters")

    parts = _parts(spark)
    near = voters.repartition(parts, "v").persist(StorageLevel.MEMORY_AND_DISK)
    kept: list[DataFrame] = []
    steps = itertools.count(1)

    def step(state: DataFrame) -> DataFrame:
        n = next(steps)
        if n & (n - 1) == 0:
            for old in kept:
                old.unpersist()
            names = state.repartition(parts, "v").persist(StorageLevel.MEMORY_AND_DISK)
            votes = near.join(names, "v").select(F.col("member").alias("v"), "community").repartition(parts, "v")
            counts = votes.groupBy("v", "community").agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
            kept[:] = names, counts
        else:
            names, counts = kept
            counts = counts.unionByName(changed_votes(near, names, state).repartition(parts, "v"))
            counts = counts.groupBy("v", "community").agg(F.sum("n").alias("n")).where("n > 0")
        # The smallest pair has the most votes and, among equals, the smallest name.
        return counts.groupBy("v").agg(F.min(F.struct(-F.col("n"), "community"))["community"].alias("community"))

    state = graph.repeat_rounds(
        spark,
        f"{state_dir}/votes",
        seed=lambda: voters.select("v").distinct().withColumn("community", F.col("v")),
        step=step,
        finished=lambda round_, _: round_ >= rounds,
    )
    for df in (near, *kept):
        df.unpersist()
    named = ids.join(state.withColumnRenamed("v", "id"), "id", "left").select("v", F.coalesce("community", "id").alias("community"))
    return graph.from_ids(named, ids, ["community"])
