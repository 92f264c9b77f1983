"""Cleaning jobs over a dataset folder: merge, filter and reconcile records.

Each function takes ``(spark, root)``, where ``root`` is a folder holding the
dataset's Parquet tables, and returns a lazy DataFrame. The ``*_SQL``
constants restate each result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import clean, reconcile
from linkloom.plans.sqlparts import ident, name, trim
from linkloom.sources.tables import read_table


def merge_repeated_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One row per trimmed account id: smallest name and summed posts,
    after dropping rows with a blank name."""
    return clean.merge_repeated_accounts(read_table(spark, root, "accounts"))


MERGED_ACCOUNTS_SQL = f"""
SELECT id, min(name) AS name, CAST(coalesce(sum(posts), 0) AS BIGINT) AS posts
FROM (SELECT {ident('id')} AS id, {name('name')} AS name, posts FROM accounts)
WHERE name <> ''
GROUP BY id
"""


def merge_repeated_reposts(spark: SparkSession, root: str) -> DataFrame:
    """One row per edge key: the smallest endpoint tuple and summed weight,
    after dropping rows with a blank endpoint name."""
    return clean.merge_repeated_reposts(read_table(spark, root, "reposts"))


MERGED_REPOSTS_SQL = f"""
SELECT edge_key, e.src_id, e.src_name, e.dst_id, e.dst_name, w AS weight
FROM (
  SELECT edge_key,
         min({{'src_id': src_id, 'src_name': src_name, 'dst_id': dst_id, 'dst_name': dst_name}}) AS e,
         CAST(coalesce(sum(weight), 0) AS BIGINT) AS w
  FROM (SELECT {trim('edge_key')} AS edge_key, {ident('src_id')} AS src_id, {name('src_name')} AS src_name,
               {ident('dst_id')} AS dst_id, {name('dst_name')} AS dst_name, weight FROM reposts)
  WHERE src_name <> '' AND dst_name <> ''
  GROUP BY edge_key)
"""


def drop_blank_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account rows with a non-blank name, trimmed, repeats kept."""
    return clean.drop_blank_accounts(read_table(spark, root, "accounts"))


DROP_BLANK_ACCOUNTS_SQL = f"""
SELECT * FROM (SELECT {ident('id')} AS id, {name('name')} AS name, posts FROM accounts) WHERE name <> ''
"""


def drop_blank_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Repost rows with both names non-blank, string fields trimmed."""
    return clean.drop_blank_reposts(read_table(spark, root, "reposts"))


DROP_BLANK_REPOSTS_SQL = f"""
SELECT * FROM (
  SELECT {trim('edge_key')} AS edge_key, {ident('src_id')} AS src_id, {name('src_name')} AS src_name,
         {ident('dst_id')} AS dst_id, {name('dst_name')} AS dst_name, weight, crawled_at FROM reposts)
WHERE src_name <> '' AND dst_name <> ''
"""


def distinct_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Repost records made distinct over their six trimmed fields."""
    return clean.distinct_reposts(read_table(spark, root, "reposts"))


DISTINCT_REPOSTS_SQL = f"""
SELECT DISTINCT {trim('edge_key')} AS edge_key, {ident('src_id')} AS src_id, {name('src_name')} AS src_name,
       {ident('dst_id')} AS dst_id, {name('dst_name')} AS dst_name, weight
FROM reposts
"""


def diff_account_names(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the names of ``accounts`` (first list) against
    ``account_roster`` (second list), exactly."""
    return reconcile.diff_names(read_table(spark, root, "accounts"), read_table(spark, root, "account_roster"))


DIFF_ACCOUNT_NAMES_SQL = f"""
WITH a AS (SELECT {name('name')} AS name, count(*) AS n FROM accounts GROUP BY 1),
     b AS (SELECT DISTINCT {name('name')} AS name FROM account_roster)
SELECT coalesce(a.name, b.name) AS name,
       CAST(CASE WHEN b.name IS NULL THEN 0 WHEN a.name IS NULL THEN -1 ELSE a.n END AS BIGINT) AS code
FROM a FULL OUTER JOIN b ON a.name = b.name
WHERE (CASE WHEN b.name IS NULL THEN 0 WHEN a.name IS NULL THEN -1 ELSE a.n END) <> 1
"""
