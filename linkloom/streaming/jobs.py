"""Structured Streaming jobs over repost files as they arrive.

Every job reads new repost Parquet files from a folder as a stream and
keeps its result current after each micro-batch. Results are written as a
change log: each micro-batch writes the rows it changed into its own epoch
folder, replacing that folder if the epoch is replayed, so a restart from
the checkpoint neither loses nor double counts rows. The current result is
the latest version of every key (``read_changelog``). Every ``SNAPSHOT_EVERY`` epochs it is
stored as a snapshot, so reading takes in one snapshot and the few changes after
it, however long the stream has run.

Streaming state lives in Spark's state store under the checkpoint folder;
for large deployments set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider so state spills to local disk instead of the heap.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.text import clean_name, name_key, trim_field
from linkloom.operators import incremental
from linkloom.operators.clean import drop_blank_reposts
from linkloom.operators.identity import dictionary_entries, endpoint_occurrences
from linkloom.plans.components import repost_graph
from linkloom.sources import storage
from linkloom.sources.tables import ENDPOINT_FIELDS
from linkloom.sources.versioned import VersionedTable

REPOSTS_SCHEMA = (
    "edge_key string, src_id string, src_name string, dst_id string, dst_name string, "
    "weight bigint, crawled_at timestamp"
)
EPOCH_COLUMN = "_epoch"
SNAPSHOT_EVERY = 20


def read_repost_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Repost rows of new Parquet files in ``source_dir`` as a stream, with
    the file and row position of each row kept for arrival order."""
    reader = spark.readStream.schema(REPOSTS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.row_index").alias("_row"),
    )


def _epochs(spark: SparkSession, folder: str) -> dict[int, str]:
    """Epochs with a completely written table under ``folder``, and its path."""
    names = [n for n in storage.list_children(spark, folder) if n.startswith(f"{EPOCH_COLUMN}=")]
    return {int(n.split("=")[1]): f"{folder}/{n}" for n in names if storage.is_complete(spark, f"{folder}/{n}")}


def _epoch_path(folder: str, epoch_id: int) -> str:
    return f"{folder}/{EPOCH_COLUMN}={epoch_id:012d}"


def start_changelog(
    updates: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    name: str | None = None,
    keys: list[str] | None = None,
    after_epoch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation in update mode, logging every updated
    row under ``out_dir`` after each micro-batch.

    With ``keys``, the columns that identify a row of the result, snapshots are stored.
    ``after_epoch`` is called once the changes of an epoch are written, and again if
    the epoch is replayed.
    """
    spark = updates.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(f"{out_dir}/changes", epoch_id))
        if keys and epoch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            current = _latest(spark, out_dir, keys, before=epoch_id)
            current.write.mode("overwrite").parquet(_epoch_path(f"{out_dir}/snapshots", epoch_id))
        if after_epoch:
            after_epoch(epoch_id)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(write).start()


def _latest(spark: SparkSession, out_dir: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The latest version of every key in the last snapshot (of an epoch earlier than
    ``before``) and the changes since, or None without any."""
    snapshots = {e: p for e, p in _epochs(spark, f"{out_dir}/snapshots").items() if before is None or e < before}
    start = max(snapshots, default=-1)
    parts = [(e, p) for e, p in _epochs(spark, f"{out_dir}/changes").items() if e > start]
    logs = [spark.read.option("basePath", f"{out_dir}/changes").parquet(*(p for _, p in parts))] if parts else []
    if snapshots:
        logs.append(spark.read.option("basePath", f"{out_dir}/snapshots").parquet(snapshots[start]))
    if not logs:
        return None
    log = reduce(DataFrame.unionByName, logs)
    values = [c for c in log.columns if c not in keys and c != EPOCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), EPOCH_COLUMN).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def read_changelog(spark: SparkSession, out_dir: str, keys, schema: str) -> DataFrame:
    """The current result: the latest logged version of every key."""
    latest = _latest(spark, out_dir, list(keys))
    return spark.createDataFrame([], schema) if latest is None else latest


# --------------------------------------------------------------------------
# Aggregating streams
# --------------------------------------------------------------------------


def merge_reposts_updates(stream: DataFrame) -> DataFrame:
    """Per edge key, the smallest endpoint tuple and summed weight of the
    non-blank rows seen so far."""
    rows = drop_blank_reposts(stream)
    return rows.groupBy("edge_key").agg(
        F.min(F.struct(*ENDPOINT_FIELDS)).alias("ends"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weight"),
    ).select("edge_key", *[F.col("ends")[c].alias(c) for c in ENDPOINT_FIELDS], "weight")


MERGED_REPOSTS_SCHEMA = (
    "edge_key string, src_id string, src_name string, dst_id string, dst_name string, weight bigint"
)


def weighted_degree_updates(stream: DataFrame) -> DataFrame:
    """Running weighted degree of every key of a non-blank repost row."""
    named = stream.where((clean_name("src_name") != "") & (clean_name("dst_name") != ""))
    ends = named.select(
        F.explode(F.array(name_key("src_name"), name_key("dst_name"))).alias("v"),
        F.coalesce("weight", F.lit(0)).alias("w"),
    )
    return ends.groupBy("v").agg(F.sum("w").cast("bigint").alias("weight"))


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_volume_updates(stream: DataFrame) -> DataFrame:
    """Per UTC day and edge key, row count, weight and latest crawl time so far.
    There is no watermark: a row counts in its day however late it comes, and the
    state keeps one row per day and edge key."""
    dated = stream.where(F.col("crawled_at").isNotNull())
    per_key = dated.groupBy(F.window("crawled_at", "1 day").alias("w"), trim_field("edge_key").alias("edge_key")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.coalesce("weight", F.lit(0))).cast("bigint").alias("weight"),
        F.max("crawled_at").alias("latest"),
    )
    return per_key.select(_utc_date(F.col("w.start")).alias("day"), "edge_key", "n_rows", "weight", "latest")


DAILY_VOLUME_KEYS = ["day", "edge_key"]
DAILY_VOLUME_SCHEMA = "day date, edge_key string, n_rows bigint, weight bigint, latest timestamp"
FINAL_DAYS_SCHEMA = "day date, n_rows bigint, total_weight bigint, n_edge_keys bigint, state string"
LATENESS_DAYS = 5


def daily_volume_result(per_key: DataFrame) -> DataFrame:
    """Rows, total weight and distinct edge keys per day."""
    return per_key.groupBy("day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("weight").cast("bigint").alias("total_weight"),
        F.count(F.lit(1)).alias("n_edge_keys"),
    )


def start_daily_volume(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, lateness_days: int = LATENESS_DAYS
) -> StreamingQuery:
    """Count reposts per UTC day and settle each day's figures.

    A day is open while rows for it may still come. Once the latest crawl time seen is
    ``lateness_days`` past its end, its figures are published as ``final``. A row that
    comes later still counts, and the day is published again as ``corrected``. The
    published figures are in ``read_final_days``, the current ones of all days in
    ``read_changelog``.

    Between epochs only the calendar is kept: the latest crawl time, and which days
    are open or final.
    """
    spark = stream.sparkSession

    def settle(epoch_id: int) -> None:
        earlier = [e for e in map(int, storage.list_children(spark, f"{out_dir}/calendar")) if e < epoch_id]
        text = storage.read_text(spark, f"{out_dir}/calendar/{max(earlier):012d}") if earlier else None
        calendar = json.loads(text) if text else {"latest": 0, "open": [], "final": []}
        changes = spark.read.parquet(_epoch_path(f"{out_dir}/changes", epoch_id))
        days = changes.groupBy(F.unix_date("day").alias("day")).agg(F.max(F.unix_micros("latest")).alias("latest")).collect()
        touched = {r["day"] for r in days}
        latest = max([calendar["latest"], *(r["latest"] for r in days)])
        final = set(calendar["final"])
        still_open = set(calendar["open"]) | touched - final
        settled = {day for day in still_open if (day + 1 + lateness_days) * 86_400_000_000 <= latest}
        publish = settled | touched & final
        if publish:
            rows = _latest(spark, out_dir, DAILY_VOLUME_KEYS).where(F.unix_date("day").isin(sorted(publish)))
            state = F.when(F.unix_date("day").isin(sorted(settled)), "final").otherwise("corrected")
            daily_volume_result(rows).withColumn("state", state).write.mode("overwrite").parquet(
                _epoch_path(f"{out_dir}/final", epoch_id)
            )
        calendar = {"latest": latest, "open": sorted(still_open - settled), "final": sorted(final | settled)}
        storage.write_text(spark, f"{out_dir}/calendar/{epoch_id:012d}", json.dumps(calendar))

    updates = daily_volume_updates(stream)
    return start_changelog(updates, out_dir, checkpoint_dir, available_now, keys=DAILY_VOLUME_KEYS, after_epoch=settle)


def read_final_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last published figures of every day that is final, and whether late rows
    have corrected them."""
    published = list(_epochs(spark, f"{out_dir}/final").values())
    if not published:
        return spark.createDataFrame([], FINAL_DAYS_SCHEMA)
    log = spark.read.option("basePath", f"{out_dir}/final").parquet(*published)
    row = F.struct("n_rows", "total_weight", "n_edge_keys", "state")
    return log.groupBy("day").agg(F.max_by(row, EPOCH_COLUMN).alias("r")).select("day", "r.*")


def hourly_target_updates(stream: DataFrame) -> DataFrame:
    """Per UTC clock hour and target key, the weight so far."""
    rows = stream.where((clean_name("dst_name") != "") & F.col("crawled_at").isNotNull())
    return rows.groupBy(F.window("crawled_at", "1 hour").alias("w"), name_key("dst_name").alias("dst_key")).agg(
        F.sum(F.coalesce("weight", F.lit(0))).cast("bigint").alias("weight")
    ).select(F.col("w.start").alias("hour"), "dst_key", "weight")


def hourly_top_result(per_key: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` heaviest targets of every hour, ties by key; Spark keeps at
    most ``k`` rows per hour in each task before the shuffle."""
    order = Window.partitionBy("hour").orderBy(F.col("weight").desc(), F.col("dst_key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("hour", "rank", "dst_key", "weight")


def unresolved_updates(stream: DataFrame, accounts: DataFrame) -> DataFrame:
    """Endpoint keys of non-blank stream rows that no account name has,
    with the best ``(id, name)`` seen so far (known ids first). Rows are
    aggregated before the lookup, so a hot account joins as one row."""
    named = stream.where((clean_name("src_name") != "") & (clean_name("dst_name") != ""))
    known = accounts.select(name_key("name").alias("v")).distinct().withColumn("_known", F.lit(True))
    missing = dictionary_entries(endpoint_occurrences(named)).join(known, "v", "left").where(F.col("_known").isNull())
    return missing.select(F.col("v").alias("key"), "id", "name")


# --------------------------------------------------------------------------
# Streams that keep their own stored tables
# --------------------------------------------------------------------------


def start_component_labels(
    stream: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep component labels current as edges arrive. Each micro-batch
    merges its edges into the stored labels (see
    ``operators.incremental.merge_labels``); a replayed epoch finds its
    version already committed and changes nothing."""
    table = VersionedTable(stream.sparkSession, f"{state_dir}/labels", fold=incremental.lowest_labels)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        edges = repost_graph(batch)
        batch_id = f"e{epoch_id:012d}"
        table.merge(batch_id, lambda: incremental.merge_labels(table.rows(), edges, f"{state_dir}/rounds/{batch_id}"))

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(merge).start()


def current_labels(spark: SparkSession, state_dir: str) -> DataFrame:
    """The labels stored after the last committed micro-batch."""
    labels = VersionedTable(spark, f"{state_dir}/labels", fold=incremental.lowest_labels).current()
    return labels if labels is not None else spark.createDataFrame([], "v string, component string")


LATE_BLOCK_ROWS = 1 << 20


def flag_late_rows(
    batch: DataFrame, seen_before: int | None, max_lag_seconds: int, block_rows: int = LATE_BLOCK_ROWS
) -> DataFrame:
    """Rows of one micro-batch that arrive more than ``max_lag_seconds``
    behind the latest crawl time already seen, in arrival order (file time,
    file, row position). ``seen_before`` is the latest crawl time of earlier
    micro-batches in epoch microseconds, or None.

    The running maximum is a distributed prefix scan: the maximum of every
    block of ``block_rows`` rows, a running maximum over the few block rows,
    and a running maximum inside each block, so no window holds more than
    one block.
    """
    rows = batch.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
    order_cols = ["_file_time", "_file", "_block"]
    blocks = rows.groupBy(*order_cols).agg(F.max("crawled_at").alias("_block_max"))
    before_block = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prior_blocks", F.max("_block_max").over(before_block))
    inside = Window.partitionBy(*order_cols).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_prior_rows", F.max("crawled_at").over(inside)).join(blocks, order_cols)
    start = F.timestamp_micros(F.lit(seen_before).cast("bigint"))
    latest = F.greatest(start, F.col("_prior_blocks"), F.col("_prior_rows"))
    lag = F.unix_micros("crawled_at") - F.unix_micros(latest)
    late = scanned.where(-lag > max_lag_seconds * 1_000_000)
    return late.select(
        trim_field("edge_key").alias("edge_key"),
        clean_name("src_name").alias("src_name"),
        clean_name("dst_name").alias("dst_name"),
        "crawled_at",
        latest.alias("latest_seen"),
        (-lag / F.lit(1_000_000)).cast("bigint").alias("behind_seconds"),
        F.col("_file").alias("file"),
        F.col("_row").alias("row_index"),
    )


def start_late_rows(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, max_lag_seconds: int = 86_400, available_now: bool = True
) -> StreamingQuery:
    """Log the late rows of every micro-batch, carrying the latest crawl
    time seen from one epoch to the next."""
    spark = stream.sparkSession

    def mark_path(epoch_id: int) -> str:
        return f"{out_dir}/high_water/{epoch_id:012d}"

    def flag(batch: DataFrame, epoch_id: int) -> None:
        earlier = [int(n) for n in storage.list_children(spark, f"{out_dir}/high_water") if n.isdigit()]
        earlier = [e for e in earlier if e < epoch_id]
        text = storage.read_text(spark, mark_path(max(earlier))) if earlier else None
        seen = int(text) if text else None
        flag_late_rows(batch, seen, max_lag_seconds).write.mode("overwrite").parquet(
            f"{out_dir}/late/{EPOCH_COLUMN}={epoch_id:012d}"
        )
        batch_max = batch.agg(F.max(F.unix_micros("crawled_at"))).first()[0]
        candidates = [t for t in (seen, batch_max) if t is not None]
        storage.write_text(spark, mark_path(epoch_id), str(max(candidates)) if candidates else "")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(flag).start()


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All late rows logged so far."""
    return spark.read.parquet(f"{out_dir}/late").drop(EPOCH_COLUMN)
