"""Parquet tables of a social-network export, and their field cleaning.

A dataset folder holds one Parquet file per table: ``reposts`` (one row per
observation of a repost relation), ``accounts`` (one row per crawl of an
account), ``account_roster`` (a second account list), and the raw text
exports ``account_lines`` and ``repost_lines``.

Reading goes through ``spark.read.parquet`` so that Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.text import clean_id, clean_name, trim_field

REPOST_FIELDS = ("edge_key", "src_id", "src_name", "dst_id", "dst_name", "weight")
ACCOUNT_FIELDS = ("id", "name", "posts")
ENDPOINT_FIELDS = ("src_id", "src_name", "dst_id", "dst_name")


def table_path(root: str, name: str) -> str:
    """Location of one table of a dataset folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one table of a dataset folder."""
    return spark.read.parquet(table_path(root, name))


def clean_reposts(reposts: DataFrame) -> DataFrame:
    """Trim the five string fields of repost rows; NULL names become empty
    and NULL ids become ``"0"``. Weight and crawl time pass through."""
    extra = [c for c in reposts.columns if c not in REPOST_FIELDS]
    return reposts.select(
        trim_field("edge_key").alias("edge_key"),
        clean_id("src_id").alias("src_id"),
        clean_name("src_name").alias("src_name"),
        clean_id("dst_id").alias("dst_id"),
        clean_name("dst_name").alias("dst_name"),
        "weight",
        *extra,
    )


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Trim id and name of account rows; NULL names become empty and NULL
    ids become ``"0"``. Posts pass through."""
    return accounts.select(
        clean_id("id").alias("id"),
        clean_name("name").alias("name"),
        "posts",
    )


def trimmed_accounts(accounts: DataFrame) -> DataFrame:
    """Account rows with id and name trimmed and a NULL name read as empty,
    but a NULL id kept as NULL: used where rows are compared as records."""
    return accounts.select(
        trim_field("id").alias("id"),
        clean_name("name").alias("name"),
        "posts",
    )
