"""Data-quality audits of raw exports, run before cleaning.

Rule counts and conflict lists show how dirty an export is and which
ambiguities the merge and id-recovery jobs will have to resolve. Each audit
is a handful of keyed aggregations over one table; none collects rows to
the driver.

Each function takes ``(spark, root)``; the ``*_SQL`` constants restate the
results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.hashing import hash32
from linkloom.functions.text import UNKNOWN_ID, clean_id, clean_name, is_digit_id, name_key, trim_field
from linkloom.plans.sqlparts import hash32 as hash32_sql
from linkloom.plans.sqlparts import ident, key, name, trim
from linkloom.sources.tables import read_table


def _flag(c: Column) -> Column:
    return F.count_if(c)


def _repeats(df: DataFrame, cols, rule: str) -> DataFrame:
    """One ``(rule, n_rows)`` row: rows beyond the first of each group of
    ``cols``, NULLs comparing equal."""
    extra = F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint")
    return df.groupBy(*cols).count().agg(extra.alias("n_rows")).select(F.lit(rule).alias("rule"), "n_rows")


def _rules(counts: DataFrame, names) -> DataFrame:
    """Turn one wide row of counts into ``(rule, n_rows)`` rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (rule, n_rows)")


def repost_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of repost rows failing each data-quality rule."""
    raw = read_table(spark, root, "reposts")
    src_id, dst_id = clean_id("src_id"), clean_id("dst_id")
    src, dst = clean_name("src_name"), clean_name("dst_name")
    flags = raw.agg(
        _flag(src == "").alias("blank_src_name"),
        _flag(dst == "").alias("blank_dst_name"),
        _flag(src_id == UNKNOWN_ID).alias("unknown_src_id"),
        _flag(dst_id == UNKNOWN_ID).alias("unknown_dst_id"),
        _flag(~is_digit_id(src_id) | ~is_digit_id(dst_id)).alias("bad_id"),
        _flag(F.col("weight").isNull()).alias("null_weight"),
        _flag((src != "") & (dst != "") & (name_key("src_name") == name_key("dst_name"))).alias("self_loop"),
        _flag(F.col("crawled_at").isNull()).alias("null_crawled_at"),
    )
    rules = _rules(flags, flags.columns)
    repeated_row = _repeats(raw, raw.columns, "repeated_row")
    repeated_key = _repeats(raw.select(trim_field("edge_key").alias("k")), ["k"], "repeated_edge_key")
    return rules.unionByName(repeated_row).unionByName(repeated_key)


def _count_sql(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


REPOST_QUALITY_SUMMARY_SQL = f"""
WITH f AS (SELECT
  {_count_sql(f"{name('src_name')} = ''")} AS blank_src_name,
  {_count_sql(f"{name('dst_name')} = ''")} AS blank_dst_name,
  {_count_sql(f"{ident('src_id')} = '0'")} AS unknown_src_id,
  {_count_sql(f"{ident('dst_id')} = '0'")} AS unknown_dst_id,
  {_count_sql(f"NOT regexp_full_match({ident('src_id')}, '[0-9]+') OR NOT regexp_full_match({ident('dst_id')}, '[0-9]+')")} AS bad_id,
  {_count_sql("weight IS NULL")} AS null_weight,
  {_count_sql(f"{name('src_name')} <> '' AND {name('dst_name')} <> '' AND {key('src_name')} = {key('dst_name')}")} AS self_loop,
  {_count_sql("crawled_at IS NULL")} AS null_crawled_at
  FROM reposts),
 r AS (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n FROM
       (SELECT count(*) AS c FROM reposts GROUP BY ALL_COLUMNS_PLACEHOLDER)),
 k AS (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n FROM (SELECT count(*) AS c FROM reposts GROUP BY {trim('edge_key')}))
SELECT 'blank_src_name' AS rule, blank_src_name AS n_rows FROM f
UNION ALL SELECT 'blank_dst_name', blank_dst_name FROM f
UNION ALL SELECT 'unknown_src_id', unknown_src_id FROM f
UNION ALL SELECT 'unknown_dst_id', unknown_dst_id FROM f
UNION ALL SELECT 'bad_id', bad_id FROM f
UNION ALL SELECT 'null_weight', null_weight FROM f
UNION ALL SELECT 'self_loop', self_loop FROM f
UNION ALL SELECT 'repeated_row', n FROM r
UNION ALL SELECT 'repeated_edge_key', n FROM k
UNION ALL SELECT 'null_crawled_at', null_crawled_at FROM f
""".replace("ALL_COLUMNS_PLACEHOLDER", "edge_key, src_id, src_name, dst_id, dst_name, weight, crawled_at")


def account_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of account rows failing each data-quality rule."""
    raw = read_table(spark, root, "accounts")
    ident_col = clean_id("id")
    flags = raw.agg(
        _flag(clean_name("name") == "").alias("blank_name"),
        _flag(ident_col == UNKNOWN_ID).alias("unknown_id"),
        _flag(~is_digit_id(ident_col)).alias("bad_id"),
        _flag(F.col("posts").isNull()).alias("null_posts"),
    )
    rules = _rules(flags, flags.columns)
    repeated_row = _repeats(raw, raw.columns, "repeated_row")
    repeated_id = _repeats(raw.select(ident_col.alias("i")), ["i"], "repeated_id")
    return rules.unionByName(repeated_row).unionByName(repeated_id)


ACCOUNT_QUALITY_SUMMARY_SQL = f"""
WITH f AS (SELECT
  {_count_sql(f"{name('name')} = ''")} AS blank_name,
  {_count_sql(f"{ident('id')} = '0'")} AS unknown_id,
  {_count_sql(f"NOT regexp_full_match({ident('id')}, '[0-9]+')")} AS bad_id,
  {_count_sql("posts IS NULL")} AS null_posts
  FROM accounts),
 r AS (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n FROM (SELECT count(*) AS c FROM accounts GROUP BY id, name, posts)),
 k AS (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n FROM (SELECT count(*) AS c FROM accounts GROUP BY {ident('id')}))
SELECT 'blank_name' AS rule, blank_name AS n_rows FROM f
UNION ALL SELECT 'unknown_id', unknown_id FROM f
UNION ALL SELECT 'bad_id', bad_id FROM f
UNION ALL SELECT 'null_posts', null_posts FROM f
UNION ALL SELECT 'repeated_row', n FROM r
UNION ALL SELECT 'repeated_id', n FROM k
"""


def edge_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Edge keys whose observations join different pairs of accounts."""
    raw = read_table(spark, root, "reposts")
    named = raw.where((clean_name("src_name") != "") & (clean_name("dst_name") != ""))
    pairs = named.select(
        trim_field("edge_key").alias("edge_key"), name_key("src_name").alias("s"), name_key("dst_name").alias("d")
    ).distinct()
    return pairs.groupBy("edge_key").agg(F.count(F.lit(1)).alias("n_pairs")).where(F.col("n_pairs") >= 2)


EDGE_KEY_CONFLICTS_SQL = f"""
SELECT edge_key, count(*) AS n_pairs FROM (
  SELECT DISTINCT {trim('edge_key')} AS edge_key, {key('src_name')} AS s, {key('dst_name')} AS d
  FROM reposts WHERE {name('src_name')} <> '' AND {name('dst_name')} <> '')
GROUP BY edge_key HAVING count(*) >= 2
"""


def _listed(df: DataFrame, group: str, item: str, n_name: str, list_name: str) -> DataFrame:
    """Groups with two or more distinct items, with the sorted item list.

    Items are made distinct first, and only groups already known to hold
    two or more items are collected, so the lists stay small.
    """
    distinct = df.select(group, item).distinct()
    multi = distinct.groupBy(group).agg(F.count(F.lit(1)).alias(n_name)).where(F.col(n_name) >= 2)
    lists = distinct.join(multi.select(group), group, "left_semi").groupBy(group).agg(
        F.array_sort(F.collect_list(item)).alias(list_name)
    )
    return multi.join(lists, group).select(group, n_name, list_name)


def name_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Name keys carrying two or more known ids."""
    raw = read_table(spark, root, "accounts").where(clean_name("name") != "")
    rows = raw.select(name_key("name").alias("key"), clean_id("id").alias("id")).where(
        (F.col("id") != UNKNOWN_ID) & (F.col("id") != "")
    )
    return _listed(rows, "key", "id", "n_ids", "ids")


NAME_ID_CONFLICTS_SQL = f"""
SELECT key, count(*) AS n_ids, list_sort(list(id)) AS ids FROM (
  SELECT DISTINCT {key('name')} AS key, {ident('id')} AS id FROM accounts
  WHERE {name('name')} <> '' AND {ident('id')} NOT IN ('0', ''))
GROUP BY key HAVING count(*) >= 2
"""


def account_id_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Account ids carrying two or more name keys."""
    raw = read_table(spark, root, "accounts").where(clean_name("name") != "")
    rows = raw.select(clean_id("id").alias("id"), name_key("name").alias("key"))
    return _listed(rows, "id", "key", "n_keys", "keys")


ACCOUNT_ID_NAME_CONFLICTS_SQL = f"""
SELECT id, count(*) AS n_keys, list_sort(list(key)) AS keys FROM (
  SELECT DISTINCT {ident('id')} AS id, {key('name')} AS key FROM accounts WHERE {name('name')} <> '')
GROUP BY id HAVING count(*) >= 2
"""


def _spellings(spark: SparkSession, root: str) -> DataFrame:
    accounts = read_table(spark, root, "accounts").select(clean_name("name").alias("s"))
    reposts = read_table(spark, root, "reposts")
    ends = reposts.select(F.explode(F.array(clean_name("src_name"), clean_name("dst_name"))).alias("s"))
    return accounts.unionByName(ends).where(F.col("s") != "")


def name_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Name keys written with two or more spellings, with the spellings."""
    rows = _spellings(spark, root).select(name_key("s").alias("key"), F.col("s").alias("spelling"))
    return _listed(rows, "key", "spelling", "n_spellings", "spellings")


_SPELLINGS_SQL = f"""
SELECT {name('name')} AS s FROM accounts UNION ALL SELECT {name('src_name')} FROM reposts
UNION ALL SELECT {name('dst_name')} FROM reposts
"""

NAME_SPELLING_VARIANTS_SQL = f"""
SELECT key, count(*) AS n_spellings, list_sort(list(s)) AS spellings FROM (
  SELECT DISTINCT {key('s')} AS key, s FROM ({_SPELLINGS_SQL}) WHERE s <> '')
GROUP BY key HAVING count(*) >= 2
"""


def hash32_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct name keys that share a 32-bit hash, one row per key."""
    keys = _spellings(spark, root).select(name_key("s").alias("key")).distinct()
    hashed = keys.select(hash32("key").alias("hash32"), "key")
    shared = hashed.groupBy("hash32").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return hashed.join(shared.select("hash32"), "hash32", "left_semi")


HASH32_COLLISIONS_SQL = f"""
WITH k AS (SELECT DISTINCT {key('s')} AS key FROM ({_SPELLINGS_SQL}) WHERE s <> ''),
     h AS (SELECT {hash32_sql('key')} AS hash32, key FROM k)
SELECT hash32, key FROM h WHERE hash32 IN (SELECT hash32 FROM h GROUP BY hash32 HAVING count(*) >= 2)
"""

