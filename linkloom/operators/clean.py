"""Cleaning and merging of account and repost records.

These are the first two jobs of the workflow: repeated account crawls are
merged into one row per id, and repeated repost observations into one row
per edge key. Both are single keyed aggregations, so Spark combines rows
map-side before the shuffle and a hot key never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.sources.tables import ENDPOINT_FIELDS, REPOST_FIELDS, clean_accounts, clean_reposts


def drop_blank_accounts(accounts: DataFrame) -> DataFrame:
    """Account rows with a non-blank name, id and name trimmed, repeats kept."""
    return clean_accounts(accounts).where(F.col("name") != "")


def drop_blank_reposts(reposts: DataFrame) -> DataFrame:
    """Repost rows whose two names are both non-blank, string fields trimmed."""
    return clean_reposts(reposts).where((F.col("src_name") != "") & (F.col("dst_name") != ""))


def distinct_reposts(reposts: DataFrame) -> DataFrame:
    """Wholly identical repost records, compared on the six exported fields
    after trimming, collapsed to one. Weights of copies are not added."""
    return clean_reposts(reposts).select(*REPOST_FIELDS).distinct()


def merge_accounts(accounts: DataFrame) -> DataFrame:
    """One row per id from already-cleaned, non-blank account rows.

    The name is the smallest of the id's names in binary order and posts is
    the 64-bit sum, with NULL counts adding nothing. All rows with the same
    id merge, including every row with the unknown id ``"0"``.
    """
    return accounts.groupBy("id").agg(
        F.min("name").alias("name"),
        F.coalesce(F.sum("posts"), F.lit(0)).cast("bigint").alias("posts"),
    )


def merge_repeated_accounts(accounts: DataFrame) -> DataFrame:
    """Merge repeated account crawls into one row per trimmed id, dropping
    rows with a blank name first."""
    return merge_accounts(drop_blank_accounts(accounts))


def merge_reposts(reposts: DataFrame) -> DataFrame:
    """One row per edge key from already-cleaned, non-blank repost rows.

    The four endpoint fields come together from the row whose
    ``(src_id, src_name, dst_id, dst_name)`` is smallest, so every output row
    is one of the inputs; the weight is the 64-bit sum over the key's rows.
    """
    return reposts.groupBy("edge_key").agg(
        F.min(F.struct(*ENDPOINT_FIELDS)).alias("ends"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weight"),
    ).select("edge_key", *[F.col("ends")[c].alias(c) for c in ENDPOINT_FIELDS], "weight")


def merge_repeated_reposts(reposts: DataFrame) -> DataFrame:
    """Merge repeated repost observations into one row per edge key,
    dropping rows with a blank endpoint name first."""
    return merge_reposts(drop_blank_reposts(reposts))
