"""Merging new batches into stored results without starting over.

Every merge here is associative, so merging batches one at a time gives the
same table as merging everything at once:

* merged reposts: per edge key, the smallest endpoint tuple and the summed
  weight;
* merged accounts: per id, the smallest name and the summed posts;
* component labels: new edges only join components, never split them, so
  the new labels follow from a small graph over the old labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators import graph
from linkloom.operators.clean import merge_accounts, merge_reposts
from linkloom.operators.skew import lookup_side
from linkloom.sources.storage import write_once
from linkloom.sources.tables import ENDPOINT_FIELDS

MERGED_REPOST_COLUMNS = ("edge_key", *ENDPOINT_FIELDS, "weight")
MERGED_ACCOUNT_COLUMNS = ("id", "name", "posts")


def upsert_reposts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge cleaned, non-blank repost rows into a merged repost table:
    new keys are inserted, existing keys add the batch weight and keep the
    smaller endpoint tuple.

    When the stored table is bucketed on ``edge_key`` and the batch is
    hash-partitioned the same way, the union keeps that partitioning and the
    merge runs without moving the stored table.
    """
    rows = batch.select(*MERGED_REPOST_COLUMNS)
    if stored is not None:
        rows = stored.select(*MERGED_REPOST_COLUMNS).unionByName(rows)
    return merge_reposts(rows)


def upsert_accounts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge cleaned, non-blank account rows into a merged account table by
    id: new ids are inserted, existing ids add posts and keep the smaller
    name."""
    rows = batch.select(*MERGED_ACCOUNT_COLUMNS)
    if stored is not None:
        rows = stored.select(*MERGED_ACCOUNT_COLUMNS).unionByName(rows)
    return merge_accounts(rows)


def lowest_labels(labels: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge label rows ``(v, component)`` by vertex. Components only ever join, so a
    vertex's smallest label is its latest."""
    rows = changes if labels is None else labels.unionByName(changes)
    return rows.groupBy("v").agg(F.min("component").alias("component"))


def end_labels(labels: DataFrame, pairs: DataFrame, state_dir: str) -> DataFrame:
    """The vertices of new ``pairs (src, dst)`` with their labels so far, NULL for new
    vertices, stored under ``state_dir``. ``labels`` may hold older labels too."""
    ends = graph.graph_vertices(pairs).join(labels, "v", "left")
    return write_once(ends.groupBy("v").agg(F.min("component").alias("component")), f"{state_dir}/ends")


def label_mapping(ends: DataFrame, pairs: DataFrame, state_dir: str) -> DataFrame:
    """What new ``pairs (src, dst)`` do to the labels of their ends: rows
    ``(component, new_component)``.

    Each new edge is lifted to the labels of its ends (an unseen key stands
    for itself); components of that small label graph say which old
    components merge and under which smallest key. It has at most one edge per new
    edge, so the rounds cost as much as the batch is large, not the table.
    """
    known = ends.select("v", F.coalesce("component", "v").alias("label"))
    lifted = (
        pairs.join(lookup_side(known.toDF("src", "ls")), "src")
        .join(lookup_side(known.toDF("dst", "ld")), "dst")
        .select(F.col("ls").alias("src"), F.col("ld").alias("dst"))
    )
    mapping = graph.connected_components(lifted, state_dir)
    return mapping.select(F.col("v").alias("component"), F.col("component").alias("new_component"))


def changed_labels(labels: DataFrame, ends: DataFrame, mapping: DataFrame, state_dir: str) -> DataFrame:
    """The label rows that a batch adds: those of its new vertices, and new ones for
    the vertices of components that joined a smaller one. Those components are stored
    first, as they are few: all labels are then searched without being shuffled."""
    old = ends.where("component IS NOT NULL").select("component").distinct()
    moved = write_once(mapping.where("component <> new_component").join(old, "component"), f"{state_dir}/moved")
    renamed = labels.join(moved, "component").select("v", F.col("new_component").alias("component"))
    fresh = ends.where("component IS NULL").select("v").join(mapping.toDF("v", "component"), "v")
    return renamed.unionByName(fresh)


def merge_labels(labels: DataFrame | None, edges: DataFrame, state_dir: str) -> DataFrame:
    """The label rows ``(v, component)`` that keyed ``edges`` add to ``labels``; merge
    them with ``lowest_labels``."""
    pairs = edges.select("src", "dst").distinct()
    if labels is None:
        return graph.connected_components(pairs, state_dir)
    ends = end_labels(labels, pairs, state_dir)
    return changed_labels(labels, ends, label_mapping(ends, pairs, state_dir), state_dir)


def joined_components(ends: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows ``(old_component, component)``: components, found by the labels of ``ends``,
    that now share one with another of them."""
    old = mapping.join(ends.where("component IS NOT NULL").select("component").distinct(), "component").select(
        F.col("component").alias("old_component"), F.col("new_component").alias("component")
    )
    joined = old.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component")
    return old.join(lookup_side(joined), "component").select("old_component", "component")
