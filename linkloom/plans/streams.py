"""Streaming jobs run to completion over a dataset folder's repost files.

Each function starts the streaming job on the folder's ``reposts`` table, a
single file or a folder of part files, with
an ``availableNow`` trigger, waits until every available row is processed,
and returns the job's current result. In production the same jobs run with
a processing-time trigger on a landing folder (see ``streaming.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.cleaning import MERGED_REPOSTS_SQL
from linkloom.plans.components import CONNECTED_COMPONENTS_SQL
from linkloom.plans.sqlparts import ident, key, name, trim
from linkloom.sources import storage
from linkloom.sources.tables import read_table, table_path
from linkloom.streaming import jobs

REPOSTS_FILE = "reposts.parquet"


def _stream(spark: SparkSession, root: str) -> DataFrame:
    table = table_path(root, "reposts")
    if storage.is_folder(spark, table):
        return jobs.read_repost_stream(spark, table)
    return jobs.read_repost_stream(spark, root, REPOSTS_FILE)


def _run_changelog(spark: SparkSession, root: str, purpose: str, build, keys, schema: str) -> DataFrame:
    state = storage.new_state_dir(spark, purpose)
    query = jobs.start_changelog(build(_stream(spark, root)), f"{state}/out", f"{state}/checkpoint", keys=keys)
    query.awaitTermination()
    return jobs.read_changelog(spark, f"{state}/out", keys, schema)


def stream_merge_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Reposts merged by edge key as crawl files arrive."""
    return _run_changelog(
        spark, root, "stream-merge", jobs.merge_reposts_updates, ["edge_key"], jobs.MERGED_REPOSTS_SCHEMA
    )


def stream_weighted_degree(spark: SparkSession, root: str) -> DataFrame:
    """Running weighted degree per account key over the repost stream."""
    return _run_changelog(
        spark, root, "stream-degree", jobs.weighted_degree_updates, ["v"], "v string, weight bigint"
    )


def stream_daily_repost_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, total weight and distinct relations per crawl day."""
    state = storage.new_state_dir(spark, "stream-daily")
    jobs.start_daily_volume(_stream(spark, root), f"{state}/out", f"{state}/checkpoint").awaitTermination()
    per_key = jobs.read_changelog(spark, f"{state}/out", jobs.DAILY_VOLUME_KEYS, jobs.DAILY_VOLUME_SCHEMA)
    return jobs.daily_volume_result(per_key)


def stream_hourly_top_targets(spark: SparkSession, root: str) -> DataFrame:
    """The three most reposted accounts of every crawl hour."""
    per_key = _run_changelog(
        spark,
        root,
        "stream-hourly",
        jobs.hourly_target_updates,
        ["hour", "dst_key"],
        "hour timestamp, dst_key string, weight bigint",
    )
    return jobs.hourly_top_result(per_key)


def stream_unresolved_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Endpoint accounts of the stream missing from the static account table."""
    accounts = read_table(spark, root, "accounts")
    return _run_changelog(
        spark,
        root,
        "stream-unresolved",
        lambda s: jobs.unresolved_updates(s, accounts),
        ["key"],
        "key string, id string, name string",
    )


def stream_component_labels(spark: SparkSession, root: str) -> DataFrame:
    """Component labels maintained as edges stream in."""
    state = storage.new_state_dir(spark, "stream-labels")
    query = jobs.start_component_labels(_stream(spark, root), f"{state}/store", f"{state}/checkpoint")
    query.awaitTermination()
    return jobs.current_labels(spark, f"{state}/store")


def stream_late_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Repost rows that arrive more than a day behind the latest crawl time
    already seen in the stream."""
    state = storage.new_state_dir(spark, "stream-late")
    query = jobs.start_late_rows(_stream(spark, root), f"{state}/out", f"{state}/checkpoint")
    query.awaitTermination()
    return jobs.read_late_rows(spark, f"{state}/out")


_NAMED = f"{name('src_name')} <> '' AND {name('dst_name')} <> ''"

STREAM_MERGE_REPOSTS_SQL = MERGED_REPOSTS_SQL

STREAM_WEIGHTED_DEGREE_SQL = f"""
SELECT v, CAST(sum(w) AS BIGINT) AS weight FROM (
  SELECT {key('src_name')} AS v, coalesce(weight, 0) AS w FROM reposts WHERE {_NAMED}
  UNION ALL SELECT {key('dst_name')}, coalesce(weight, 0) FROM reposts WHERE {_NAMED})
GROUP BY v
"""

STREAM_DAILY_REPOST_VOLUME_SQL = f"""
SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS day, count(*) AS n_rows,
       CAST(coalesce(sum(weight), 0) AS BIGINT) AS total_weight, count(DISTINCT {trim('edge_key')}) AS n_edge_keys
FROM reposts WHERE crawled_at IS NOT NULL GROUP BY 1
"""

STREAM_HOURLY_TOP_TARGETS_SQL = f"""
SELECT hour, rank, dst_key, weight FROM (
  SELECT hour, dst_key, weight, CAST(row_number() OVER (PARTITION BY hour ORDER BY weight DESC, dst_key) AS BIGINT) AS rank
  FROM (SELECT date_trunc('hour', timezone('UTC', crawled_at)) AS hour, {key('dst_name')} AS dst_key,
               CAST(sum(coalesce(weight, 0)) AS BIGINT) AS weight
        FROM reposts WHERE {name('dst_name')} <> '' AND crawled_at IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

STREAM_UNRESOLVED_ACCOUNTS_SQL = f"""
WITH e AS (SELECT {key('src_name')} AS v, {ident('src_id')} AS id, {name('src_name')} AS name FROM reposts WHERE {_NAMED}
           UNION ALL SELECT {key('dst_name')}, {ident('dst_id')}, {name('dst_name')} FROM reposts WHERE {_NAMED}),
     k AS (SELECT DISTINCT {key('name')} AS k FROM accounts)
SELECT v AS key, min({{'unknown': id = '0', 'name': name, 'id': id}}).id AS id,
       min({{'unknown': id = '0', 'name': name, 'id': id}}).name AS name
FROM e WHERE v NOT IN (SELECT k FROM k) GROUP BY v
"""

STREAM_COMPONENT_LABELS_SQL = CONNECTED_COMPONENTS_SQL
