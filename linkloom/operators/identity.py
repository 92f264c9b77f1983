"""Account identity: keying repost rows by name and repairing their ids.

An account is identified by its name key (see ``functions.text.name_key``),
or, in ``hash32`` mode, by the 32-bit ``String.hashCode`` of that key. Ids in
the exports are unreliable: often ``"0"``, sometimes stale or junk. The jobs
here derive one id and spelling per key from the edges themselves and from
the account table, and rewrite edge endpoints with them.

Every lookup is a keyed aggregation followed by an equi-join on the key. No
side is forced to broadcast, because every lookup grows with the number of
accounts; adaptive execution broadcasts a side only once its measured size
is under the threshold, and splits skewed join partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.hashing import hash32
from linkloom.functions.text import UNKNOWN_ID, name_key, trim_field
from linkloom.operators.skew import lookup_side
from linkloom.sources.tables import clean_reposts

KEY_MODES = ("name", "hash32")


def vertex_key(name: Column | str, key: str = "name") -> Column:
    """Vertex key of a name column: the name key, or its 32-bit hash."""
    if key not in KEY_MODES:
        raise ValueError(f"key must be one of {KEY_MODES}, got {key!r}")
    k = name_key(name)
    return hash32(k) if key == "hash32" else k


def key_reposts(reposts: DataFrame, key: str = "name") -> DataFrame:
    """Graph edges of every repost row: ``(edge_key, src, dst, weight)``.

    Nothing is filtered; a blank name gives the empty key (hash 0).
    """
    return reposts.select(
        trim_field("edge_key").alias("edge_key"),
        vertex_key("src_name", key).alias("src"),
        vertex_key("dst_name", key).alias("dst"),
        "weight",
    )


def endpoint_occurrences(reposts: DataFrame, key: str = "name") -> DataFrame:
    """Both ends of every cleaned repost row as ``(v, id, name)`` rows."""
    cleaned = clean_reposts(reposts)
    ends = F.array(
        F.struct(F.col("src_id").alias("id"), F.col("src_name").alias("name")),
        F.struct(F.col("dst_id").alias("id"), F.col("dst_name").alias("name")),
    )
    return (
        cleaned.select(F.inline(ends))
        .select(vertex_key("name", key).alias("v"), "id", "name")
    )


def dictionary_entries(occurrences: DataFrame) -> DataFrame:
    """One ``(v, id, name)`` per key: the occurrence smallest by
    ``(id == "0", name, id)``, so a known id wins over the unknown one."""
    best = F.min(F.struct((F.col("id") == UNKNOWN_ID).alias("unknown"), "name", "id"))
    return occurrences.groupBy("v").agg(best.alias("e")).select(
        "v", F.col("e.id").alias("id"), F.col("e.name").alias("name")
    )


def vertex_dictionary(reposts: DataFrame, key: str = "name") -> DataFrame:
    """One id and display name per key, derived from both ends of every
    repost row, blank names included (they form the empty key)."""
    return dictionary_entries(endpoint_occurrences(reposts, key)).withColumnRenamed("v", "key")


def account_id_lookup(accounts: DataFrame, on: Column, key_name: str = "v") -> DataFrame:
    """Per lookup value, the smallest id of the merged accounts that carry
    it, preferring ids other than ``"0"``."""
    best = F.min(F.struct((F.col("id") == UNKNOWN_ID).alias("unknown"), "id"))
    return accounts.select(on.alias(key_name), "id").groupBy(key_name).agg(
        best["id"].alias("found_id")
    )


def _rewrite_ends(edges: DataFrame, entries: DataFrame) -> DataFrame:
    """Replace both endpoints of keyed edges with the entries of their keys."""
    entries = lookup_side(entries)
    src = entries.select(
        F.col("v").alias("src"), F.col("id").alias("new_src_id"), F.col("name").alias("new_src_name")
    )
    dst = entries.select(
        F.col("v").alias("dst"), F.col("id").alias("new_dst_id"), F.col("name").alias("new_dst_name")
    )
    return (
        edges.join(src, "src", "left")
        .join(dst, "dst", "left")
        .select(
            "edge_key",
            F.col("new_src_id").alias("src_id"),
            F.col("new_src_name").alias("src_name"),
            F.col("new_dst_id").alias("dst_id"),
            F.col("new_dst_name").alias("dst_name"),
            "weight",
        )
    )


def recovered_entries(merged_edges: DataFrame, merged_accounts: DataFrame, key: str = "name") -> DataFrame:
    """Per endpoint key of the merged edges: the id to use and the spelling.

    The id comes from the account table when it has the key, even when the
    edge already carried a known id; otherwise it is the dictionary id.
    ``resolved`` tells the two cases apart.
    """
    dictionary = dictionary_entries(endpoint_occurrences(merged_edges, key))
    lookup = account_id_lookup(merged_accounts, vertex_key("name", key))
    return dictionary.join(lookup, "v", "left").select(
        "v",
        F.coalesce("found_id", "id").alias("id"),
        "name",
        F.col("found_id").isNotNull().alias("resolved"),
        F.col("id").alias("edge_id"),
    )


def recover_ids(merged_edges: DataFrame, merged_accounts: DataFrame, key: str = "name") -> DataFrame:
    """Rewrite both ends of every merged repost by name key.

    Row count, edge key and weight do not change.
    """
    entries = recovered_entries(merged_edges, merged_accounts, key)
    keyed = merged_edges.select(
        "edge_key",
        vertex_key("src_name", key).alias("src"),
        vertex_key("dst_name", key).alias("dst"),
        "weight",
    )
    return _rewrite_ends(keyed, entries)


def unresolved_vertices(merged_edges: DataFrame, merged_accounts: DataFrame, key: str = "name") -> DataFrame:
    """Endpoint accounts of the merged edges whose key the account table
    lacks, as zero-post account rows ``(id, name, posts)``."""
    dictionary = dictionary_entries(endpoint_occurrences(merged_edges, key))
    known = merged_accounts.select(vertex_key("name", key).alias("v")).distinct()
    return dictionary.join(known, "v", "left_anti").select(
        "id", "name", F.lit(0).cast("bigint").alias("posts")
    )


def fill_missing_ids(merged_edges: DataFrame, merged_accounts: DataFrame) -> DataFrame:
    """Fill only unknown endpoint ids, by exact trimmed name.

    A known id is never changed; an unknown one takes the smallest id of the
    accounts with exactly that name, preferring known ids, or stays ``"0"``.
    """
    lookup = lookup_side(account_id_lookup(merged_accounts, F.col("name"), key_name="lookup_name"))
    src = lookup.select(F.col("lookup_name").alias("src_name"), F.col("found_id").alias("found_src"))
    dst = lookup.select(F.col("lookup_name").alias("dst_name"), F.col("found_id").alias("found_dst"))

    def fill(id_col: str, found: str) -> Column:
        return F.when(F.col(id_col) == UNKNOWN_ID, F.coalesce(F.col(found), F.lit(UNKNOWN_ID))).otherwise(
            F.col(id_col)
        )

    return (
        merged_edges.join(src, "src_name", "left")
        .join(dst, "dst_name", "left")
        .select(
            "edge_key",
            fill("src_id", "found_src").alias("src_id"),
            "src_name",
            fill("dst_id", "found_dst").alias("dst_id"),
            "dst_name",
            "weight",
        )
    )
