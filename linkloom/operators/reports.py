"""Component reports: size, total weight and members of every component.

A report joins component labels to a per-vertex table of display name and
weight, then rolls everything up in a single aggregation per component.
Weights are either the weighted degree (no account table) or the posts of
the account table summed per name key.

Member lists put a whole component in one row, as the text report format
requires. Size and total are computed without lists, so they stay exact and
cheap for giant components; ``max_members`` caps the list of each component
with a per-component top-k that Spark applies before the shuffle, so a giant
component never has to be gathered to be capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.text import clean_name, trim_field
from linkloom.operators.identity import vertex_key
from linkloom.sources.tables import trimmed_accounts

MEMBER_TYPE = "array<struct<name:string,weight:bigint>>"


def report_edges(reposts: DataFrame, key: str = "name") -> DataFrame:
    """Graph rows of the reports: distinct trimmed repost records with both
    names non-blank, keyed at both ends, spellings kept. A NULL id is not the
    unknown id ``"0"``: such records differ."""
    trimmed = reposts.select(
        trim_field("edge_key").alias("edge_key"),
        trim_field("src_id").alias("src_id"),
        clean_name("src_name").alias("src_name"),
        trim_field("dst_id").alias("dst_id"),
        clean_name("dst_name").alias("dst_name"),
        "weight",
    )
    rows = trimmed.distinct().where((F.col("src_name") != "") & (F.col("dst_name") != ""))
    return rows.select(
        vertex_key("src_name", key).alias("src"),
        vertex_key("dst_name", key).alias("dst"),
        "weight",
        "src_name",
        "dst_name",
    )


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("v"), F.col("src_name").alias("name"), F.col("weight").alias("w")),
                F.struct(F.col("dst").alias("v"), F.col("dst_name").alias("name"), F.col("weight").alias("w")),
            )
        )
    )


def vertex_names(edges: DataFrame) -> DataFrame:
    """Display name of each vertex: its smallest spelling on the edges."""
    return _ends(edges).groupBy("v").agg(F.min("name").alias("name"))


def degree_vertices(edges: DataFrame) -> DataFrame:
    """``(v, name, weight)`` with the weighted degree as weight, computed in
    the same aggregation as the name (a self-link counts twice)."""
    return _ends(edges).groupBy("v").agg(
        F.min("name").alias("name"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("weight"),
    )


def account_post_weights(accounts: DataFrame, key: str = "name", distinct_rows: bool = True) -> DataFrame:
    """Posts summed per name key across ids and spellings: ``(key, posts)``.

    With ``distinct_rows`` the rows identical after trimming count once, as
    the component reports weigh accounts; without it every row counts, as
    the cluster report does. The empty key of blank names is included.
    """
    rows = trimmed_accounts(accounts)
    if distinct_rows:
        rows = rows.distinct()
    return rows.groupBy(vertex_key("name", key).alias("key")).agg(
        F.coalesce(F.sum("posts"), F.lit(0)).cast("bigint").alias("posts")
    )


def attach_weights(names: DataFrame, post_weights: DataFrame) -> DataFrame:
    """Give each graph vertex ``(v, name)`` the posts weight of its key, 0 if
    the account table lacks it. Accounts on no edge are left out."""
    weights = post_weights.select(F.col("key").alias("v"), F.col("posts").alias("weight"))
    return names.join(weights, "v", "left").select(
        "v", "name", F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight")
    )


def posts_vertices(edges: DataFrame, accounts: DataFrame, key: str = "name") -> DataFrame:
    """``(v, name, weight)`` with the posts weight from the account table."""
    return attach_weights(vertex_names(edges), account_post_weights(accounts, key))


def _member(name="name", weight="weight"):
    return F.struct(F.col(name).alias("name"), F.col(weight).alias("weight"))


def component_stats(labels: DataFrame, vertices: DataFrame) -> DataFrame:
    """Member count and total weight per component: ``(component, size, total_weight)``."""
    joined = labels.join(vertices, "v", "left")
    return joined.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total_weight"),
    )


def component_members(labels: DataFrame, vertices: DataFrame) -> DataFrame:
    """Each component's ``(name, weight)`` members, sorted by name then weight."""
    joined = labels.join(vertices, "v", "left")
    return joined.groupBy("component").agg(F.array_sort(F.collect_list(_member())).alias("members"))


def component_report(
    labels: DataFrame, vertices: DataFrame, max_members: int | None = None, with_total: bool = True
) -> DataFrame:
    """Size, total weight and sorted members of every component, smallest
    component first, ties by label.

    ``max_members`` keeps only the first entries of each sorted member list,
    while size and total still count every member.
    """
    joined = labels.join(vertices, "v", "left")
    stats = [F.count(F.lit(1)).alias("size")]
    if with_total:
        stats.append(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total_weight"))
    if max_members is None:
        report = joined.groupBy("component").agg(
            *stats, F.array_sort(F.collect_list(_member())).alias("members")
        )
    else:
        totals = joined.groupBy("component").agg(*stats)
        order = Window.partitionBy("component").orderBy(F.col("name").asc(), F.col("weight").asc())
        first = (
            joined.withColumn("pos", F.row_number().over(order))
            .where(F.col("pos") <= max_members)
            .groupBy("component")
            .agg(F.array_sort(F.collect_list(_member())).alias("members"))
        )
        report = totals.join(first, "component")
    return report.orderBy("size", "component")


def cluster_member_vertices(reposts: DataFrame, accounts: DataFrame, key: str = "name") -> DataFrame:
    """``(v, name, weight)`` as the cluster report names members: the
    smallest non-blank spelling on any repost row, and posts summed over
    every account row of the key, repeated rows each counted."""
    occurrences = reposts.select(
        F.inline(
            F.array(
                F.struct(clean_name("src_name").alias("name")),
                F.struct(clean_name("dst_name").alias("name")),
            )
        )
    ).where(F.col("name") != "")
    names = occurrences.groupBy(vertex_key("name", key).alias("v")).agg(F.min("name").alias("name"))
    return attach_weights(names, account_post_weights(accounts, key, distinct_rows=False))


def cluster_report(membership: DataFrame, vertices: DataFrame) -> DataFrame:
    """Size and ``name:posts`` members of every stored root cluster, smallest
    first, with no total. A member without a name shows as ``None`` with
    weight 0."""
    joined = membership.join(vertices, "v", "left").select(
        "component",
        F.coalesce("name", F.lit("None")).alias("name"),
        F.when(F.col("name").isNull(), F.lit(0)).otherwise(F.col("weight")).cast("bigint").alias("weight"),
    )
    return (
        joined.groupBy("component")
        .agg(F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list(_member())).alias("members"))
        .orderBy("size", "component")
    )


def report_line(report: DataFrame) -> DataFrame:
    """Text form of report rows: ``size,total,name:weight,...`` (the total is
    left out when the report has none), one ``line`` per row."""
    parts = [F.col("size").cast("string")]
    if "total_weight" in report.columns:
        parts.append(F.col("total_weight").cast("string"))
    members = F.array_join(
        F.transform("members", lambda m: F.concat(m["name"], F.lit(":"), m["weight"].cast("string"))), ","
    )
    return report.select(*[c for c in report.columns], F.concat_ws(",", *parts, members).alias("line"))
