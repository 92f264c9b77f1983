"""No job may leave out input rows or answer for input it has not read."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from linkloom.operators import graph, reports
from linkloom.plans import incremental, jobs, quality, streams
from linkloom.streaming import jobs as streaming
from tests.helpers import rows

UTC = datetime.timezone.utc


def repost(key: str, day: int, weight: int = 1, seconds: float = 0):
    at = datetime.datetime(2026, 3, day, tzinfo=UTC) + datetime.timedelta(seconds=seconds)
    return key, "1", f"src {key}", "2", "Target", weight, at


def frame(spark, *data):
    return spark.createDataFrame(list(data), streaming.REPOSTS_SCHEMA)


def test_streams_read_a_table_folder_of_part_files(spark, data_dir, scratch):
    one_file = str(data_dir / "sf0.001")
    table = spark.read.parquet(f"{one_file}/reposts.parquet")
    table.repartition(3).write.parquet(f"{scratch}/reposts.parquet")
    for job in (streams.stream_merge_reposts, streams.stream_daily_repost_volume):
        expected = rows(job(spark, one_file))
        assert expected and rows(job(spark, scratch)) == expected


def test_later_days_and_late_rows_are_merged_by_the_next_run(spark, scratch):
    table, state = f"{scratch}/in/reposts.parquet", f"{scratch}/state"
    frame(spark, repost("a", 1, 5)).write.parquet(table)
    assert incremental.daily_repost_upsert(spark, f"{scratch}/in", state).count() == 1
    frame(spark, repost("a", 1, 2), repost("b", 2)).write.mode("append").parquet(table)
    merged = incremental.daily_repost_upsert(spark, f"{scratch}/in", state)
    assert {(r["edge_key"], r["weight"]) for r in merged.collect()} == {("a", 7), ("b", 1)}


def test_a_state_folder_refuses_another_input(spark, scratch):
    first = spark.createDataFrame([("a", "b")], "src string, dst string")
    other = spark.createDataFrame([("x", "y"), ("y", "z")], "src string, dst string")
    assert graph.connected_components(first, scratch).count() == 2
    assert graph.connected_components(first, scratch).count() == 2
    with pytest.raises(ValueError, match="another input"):
        graph.connected_components(other, scratch)


def test_rows_weeks_late_count_in_their_day(spark, scratch):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    for data in (repost("a", 30), repost("b", 15)):
        frame(spark, data).write.mode("append").parquet(landing)
        updates = streaming.daily_volume_updates(streaming.read_repost_stream(spark, landing))
        streaming.start_changelog(updates, out, f"{scratch}/checkpoint").awaitTermination()
    log = streaming.read_changelog(spark, out, ["day", "edge_key"], "day date, edge_key string, n_rows bigint, weight bigint")
    assert {r["day"].day for r in streaming.daily_volume_result(log).collect()} == {15, 30}


def test_lateness_is_compared_in_microseconds(spark):
    batch = frame(spark, repost("a", 3, seconds=0.5), repost("b", 2), repost("c", 2, seconds=0.5)).coalesce(1)
    placed = batch.withColumns(
        {"_file": F.lit("f"), "_file_time": F.lit(0), "_row": F.when(F.col("edge_key") == "a", 0).otherwise(1)}
    )
    late = streaming.flag_late_rows(placed, None, 86_400).collect()
    assert [(r["edge_key"], r["behind_seconds"]) for r in late] == [("b", 86_400)]


def test_name_reconciliation_keeps_names_with_a_bad_count(spark, scratch):
    for name, lines in (("a", ["1,Ann,x", "2,Bob,3"]), ("b", ["1,Ann,4"])):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    jobs.diff_names_job(spark, f"{scratch}/a", f"{scratch}/b", f"{scratch}/out")
    assert {r[0].split(",")[0] for r in spark.read.text(f"{scratch}/out").collect()} == {"Bob"}


def test_a_null_id_and_an_unknown_id_are_different_records(spark):
    data = [("k", None, "A", "2", "B", 3, None), ("k", "0", "A", "2", "B", 3, None)]
    edges = reports.report_edges(frame(spark, *data))
    assert {(r["v"], r["weight"]) for r in graph.weighted_degree(edges).collect()} == {("a", 6), ("b", 6)}


def test_quality_summary_of_an_empty_table_is_all_zero(spark, scratch):
    frame(spark).write.parquet(f"{scratch}/reposts.parquet")
    assert {r["n_rows"] for r in quality.repost_quality_summary(spark, scratch).collect()} == {0}
