"""Incremental jobs: upsert daily crawls and keep labels current.

Batches are the UTC calendar days of ``crawled_at`` in day order, with the
rows that have no crawl time merged first as their own batch. Input files are
staged once, partitioned by day, so every batch reads only its own partition;
files that arrive later are staged and merged by the next run. Results are stored after each batch (see
``sources.versioned``): re-running a merged batch changes nothing, and a
stopped run resumes with the first unmerged batch when called again with the
same ``state_dir``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import clean, incremental
from linkloom.plans.cleaning import MERGED_REPOSTS_SQL
from linkloom.plans.components import CONNECTED_COMPONENTS_SQL, repost_graph
from linkloom.plans.sqlparts import ident, name
from linkloom.sources import storage
from linkloom.sources.tables import read_table
from linkloom.sources.versioned import VersionedTable

NO_DAY = "undated"


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp as ``yyyymmdd`` text, whatever
    the session time zone; NULL stays NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, "yyyyMMdd")


def stage_daily(reposts: DataFrame, path: str) -> list[str]:
    """Write the repost files that are new since the last call, partitioned by
    UTC day, as one load; return all batch ids in merge order (loads in order,
    the undated batch of each first).

    Later days and late rows of merged days come in a later load and so are
    batches of their own. A file that changed after it was staged is refused,
    since its rows may be merged already.
    """
    spark = reposts.sparkSession
    stamps, known, loads = storage.file_stamps(reposts), {}, 0
    while (record := storage.read_text(spark, f"{path}/files-{loads:05d}")) is not None:
        known |= json.loads(record)
        loads += 1
    changed = [f for f, stamp in stamps.items() if known.get(f, stamp) != stamp]
    if changed:
        raise ValueError(f"{changed[0]} changed after it was merged; use a new state folder")
    fresh = {f: stamp for f, stamp in stamps.items() if f not in known}
    if fresh:
        rows = spark.read.schema(reposts.schema).parquet(*fresh)
        staged = rows.withColumn("batch", F.coalesce(utc_day("crawled_at"), F.lit(NO_DAY)))
        staged.write.mode("overwrite").partitionBy("batch").parquet(f"{path}/load-{loads:05d}")
        storage.write_text(spark, f"{path}/files-{loads:05d}", json.dumps(fresh))
        loads += 1
    batches = []
    for load in range(loads):
        names = storage.list_children(spark, f"{path}/load-{load:05d}")
        days = [name.split("=", 1)[1] for name in names if name.startswith("batch=")]
        later = f"+{load:05d}" if load else ""
        batches += [day + later for day in sorted(days, key=lambda d: (d != NO_DAY, d))]
    return batches


def _batch(spark: SparkSession, staged: str, batch_id: str) -> DataFrame:
    day, _, load = batch_id.partition("+")
    return spark.read.parquet(f"{staged}/load-{load or '00000'}").where(F.col("batch") == day).drop("batch")


def _pending(table: VersionedTable, batches: list[str], max_batches: int | None) -> list[str]:
    done = set(table.merged_batches())
    todo = [b for b in batches if b not in done]
    return todo if max_batches is None else todo[:max_batches]


def daily_repost_upsert(
    spark: SparkSession,
    root: str,
    state_dir: str | None = None,
    max_batches: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The merged repost table after upserting every day's crawl in order;
    it equals a full merge of all rows. ``max_batches`` limits how many
    unmerged days one run merges; the next run goes on from there.

    A day is stored as the rows it brings, not as a new copy of the table; reading
    merges them, and now and then they are merged for good (see
    ``sources.versioned``).

    The stored table is bucketed on ``edge_key``. Each day is merged by key
    on its own first, with map-side combining, so a key repeated in a third
    of a day's rows is collapsed before any shuffle; then at most one row per
    key is partitioned like the stored buckets and merged into them.
    ``buckets`` fixes the bucket count when the table is first written
    (default ``spark.sql.shuffle.partitions``); size it so that one bucket of
    the merged table fits a task, as for shuffle partitions. Later runs keep
    the recorded count.
    """
    state_dir = state_dir or storage.new_state_dir(spark, "daily-upsert")
    batches = stage_daily(read_table(spark, root, "reposts"), f"{state_dir}/input")
    table = VersionedTable(
        spark, f"{state_dir}/table", bucket_key="edge_key", buckets=buckets, fold=incremental.upsert_reposts
    )
    for batch_id in _pending(table, batches, max_batches):
        table.merge(
            batch_id,
            lambda b=batch_id: clean.merge_reposts(clean.drop_blank_reposts(_batch(spark, f"{state_dir}/input", b))),
        )
    return table.current()


def upsert_roster_into_accounts(
    spark: SparkSession, root: str, state_dir: str | None = None, buckets: int | None = None
) -> DataFrame:
    """The merged account table with the second account list upserted into
    it by id; it equals merging both lists at once.

    Each list is merged by id on its own first (so the many rows of the
    unknown id ``"0"`` collapse before any shuffle), and the stored table is
    bucketed on ``id`` (``buckets`` as in ``daily_repost_upsert``), so
    merging the second list does not move the first.
    """
    state_dir = state_dir or storage.new_state_dir(spark, "roster-upsert")
    table = VersionedTable(spark, f"{state_dir}/table", bucket_key="id", buckets=buckets)

    def merged_list(name: str) -> DataFrame:
        return clean.merge_accounts(clean.drop_blank_accounts(read_table(spark, root, name)))

    table.merge("accounts", lambda: merged_list("accounts"), incremental.upsert_accounts)
    return table.merge("roster", lambda: merged_list("account_roster"), incremental.upsert_accounts)


def incremental_component_labels(
    spark: SparkSession, root: str, state_dir: str | None = None, max_batches: int | None = None
) -> DataFrame:
    """Component labels kept current as each day's reposts arrive; the final
    labels equal a full computation. ``max_batches`` limits how many
    unmerged days one run merges.

    A day is stored as the labels that it adds or changes; reading merges them (see
    ``sources.versioned``)."""
    state_dir = state_dir or storage.new_state_dir(spark, "incremental-labels")
    batches = stage_daily(read_table(spark, root, "reposts"), f"{state_dir}/input")
    table = VersionedTable(spark, f"{state_dir}/labels", fold=incremental.lowest_labels)
    for batch_id in _pending(table, batches, max_batches):
        edges = repost_graph(_batch(spark, f"{state_dir}/input", batch_id))
        table.merge(
            batch_id, lambda e=edges, b=batch_id: incremental.merge_labels(table.rows(), e, f"{state_dir}/rounds/{b}")
        )
    return table.current()


def component_merge_history(
    spark: SparkSession, root: str, state_dir: str | None = None, max_batches: int | None = None
) -> DataFrame:
    """When communities merged: for each day, the components that its reposts
    joined, ``(day, old_component, component)``.

    Labels are kept current as in ``incremental_component_labels``. A batch's merges are
    written before its labels, into a folder of their own, and only those of batches with
    labels count. So a run that stops in between writes them again, and one that
    meets a merged batch again adds nothing.
    """
    state_dir = state_dir or storage.new_state_dir(spark, "merge-history")
    batches = stage_daily(read_table(spark, root, "reposts"), f"{state_dir}/input")
    table = VersionedTable(spark, f"{state_dir}/labels", fold=incremental.lowest_labels)
    for batch_id in _pending(table, batches, max_batches):
        pairs = repost_graph(_batch(spark, f"{state_dir}/input", batch_id)).select("src", "dst").distinct()

        def changes(pairs=pairs, b=batch_id):
            labels, rounds = table.rows(), f"{state_dir}/rounds/{b}"
            if labels is None:
                return incremental.merge_labels(None, pairs, rounds)
            ends = incremental.end_labels(labels, pairs, rounds)
            mapping = incremental.label_mapping(ends, pairs, rounds)
            day = F.try_to_date(F.lit(b[:8]), "yyyyMMdd").alias("day")
            joined = incremental.joined_components(ends, mapping).select(day, "old_component", "component")
            joined.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/history/{b}")
            return incremental.changed_labels(labels, ends, mapping, rounds)

        table.merge(batch_id, changes)
    folders = [f"{state_dir}/history/{b}" for b in table.merged_batches()[1:]]
    schema = "day date, old_component string, component string"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


DAILY_REPOST_UPSERT_SQL = MERGED_REPOSTS_SQL

UPSERT_ROSTER_INTO_ACCOUNTS_SQL = f"""
SELECT id, min(name) AS name, CAST(coalesce(sum(posts), 0) AS BIGINT) AS posts FROM (
  SELECT {ident('id')} AS id, {name('name')} AS name, posts FROM accounts
  UNION ALL SELECT {ident('id')}, {name('name')}, posts FROM account_roster)
WHERE name <> '' GROUP BY id
"""

INCREMENTAL_COMPONENT_LABELS_SQL = CONNECTED_COMPONENTS_SQL
