"""Which ids and names belong to the same real account.

Exports spell one account's name in several ways and keep ids that the account
no longer has. A record ties one name key to one id. Records that share either,
directly or through others, are one account, so accounts are the connected
components of a graph with two kinds of vertices: name keys and known ids.

A record has the columns ``key``, ``id`` (NULL when unknown), ``name``, ``posts`` and
``seen``; only the columns that a function names are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import clean_name, name_key, trim_field
from linkloom.operators.graph import connected_components
from linkloom.operators.skew import lookup_side

# First letters of the two kinds of vertices. Names sort first, so that the smallest
# vertex of an account, which labels it, is its smallest name key.
NAME, ID = "a", "b"


def known_id(c: Column | str) -> Column:
    """The trimmed id if it can tell accounts apart: digits, not all zeros."""
    trimmed = trim_field(c)
    return F.when(trimmed.rlike(r"^[0-9]*[1-9][0-9]*\z"), trimmed)


def account_records(accounts: DataFrame, reposts: DataFrame) -> DataFrame:
    """A record for every account row and for both ends of every repost row;
    records with a blank name are left out."""

    def record(id_: str, name: str, posts: Column, seen: Column) -> Column:
        return F.struct(
            name_key(name).alias("key"),
            known_id(id_).alias("id"),
            clean_name(name).alias("name"),
            posts.cast("bigint").alias("posts"),
            seen.cast("timestamp").alias("seen"),
        )

    nothing = F.lit(None)
    ends = [record(f"{end}_id", f"{end}_name", nothing, F.col("crawled_at")) for end in ("src", "dst")]
    listed = accounts.select(F.inline(F.array(record("id", "name", F.coalesce("posts", F.lit(0)), nothing))))
    return listed.unionByName(reposts.select(F.inline(F.array(*ends)))).where("name != ''")


def resolve_identities(records: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Rows ``(kind, value, account)``: for every name key (kind ``name``) and known id
    (kind ``id``) of ``records (key, id)``, the smallest name key of its account."""
    name = F.concat(F.lit(NAME), "key")
    links = records.select(name.alias("src"), F.coalesce(F.concat(F.lit(ID), "id"), name).alias("dst"))
    labels = connected_components(links, state_dir)
    return labels.select(
        F.when(F.left("v", F.lit(1)) == NAME, "name").otherwise("id").alias("kind"),
        F.expr("substring(v, 2)").alias("value"),
        F.expr("substring(component, 2)").alias("account"),
    )


def master_records(records: DataFrame, identities: DataFrame) -> DataFrame:
    """One row per account of ``identities``: its most frequent id and spelling (ties to
    the smallest; id ``"0"`` if none is known), how many ids and names it had, its posts, and
    when it was first and last seen.

    Records are counted by key, id and spelling before they meet their account, so an
    account that holds a third of all records is a few rows by then.
    """
    counted = records.groupBy("key", "id", "name").agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    of_key = identities.where("kind = 'name'").select(F.col("value").alias("key"), "account")
    rows = counted.join(lookup_side(of_key), "key")

    def most_frequent(column: str) -> DataFrame:
        counts = rows.where(F.col(column).isNotNull()).groupBy("account", column).agg(F.sum("n").alias("n"))
        return counts.groupBy("account").agg(F.min(F.struct(-F.col("n"), column))[column].alias(column))

    totals = rows.groupBy("account").agg(
        F.sum("posts").cast("bigint").alias("posts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    kinds = identities.groupBy("account").agg(
        F.count_if(F.col("kind") == "id").alias("n_ids"), F.count_if(F.col("kind") == "name").alias("n_names")
    )
    joined = totals.join(kinds, "account").join(most_frequent("name"), "account").join(most_frequent("id"), "account", "left")
    return joined.select(
        "account", F.coalesce("id", F.lit("0")).alias("id"), "name", "n_ids", "n_names", "posts", "first_seen", "last_seen"
    )
