"""Streaming jobs: files arriving over two runs give the same result as one
batch computation, and a restart neither loses nor double counts rows.

The repost rows are made up for the test.
"""

from __future__ import annotations

import datetime
from pathlib import Path

from linkloom.operators import clean
from linkloom.operators.graph import connected_components
from linkloom.plans.components import repost_graph
from linkloom.streaming import jobs
from tests.helpers import rows

UTC = datetime.timezone.utc
SCHEMA = jobs.REPOSTS_SCHEMA


def _t(day, hour):
    return datetime.datetime(2026, 3, day, hour, 0, tzinfo=UTC)


FIRST = [
    ("k1", "1", "Ann", "2", "Bo", 1, _t(1, 10)),
    ("k2", "2", "Bo", "3", "Cy", 2, _t(1, 11)),
    ("k3", "0", "Dee", "0", "Eve", 3, _t(2, 9)),
]
SECOND = [
    ("k1", "0", "ANN", "2", "Bo", 4, _t(3, 10)),
    ("k4", "5", "Eve", "6", "Cy", 1, _t(1, 10)),
    ("k5", "7", "Fay", "8", "", 9, _t(3, 11)),
]


def _land(spark, folder: Path, name: str, data) -> None:
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(str(folder / f"{name}.tmp"))
    part = next((folder / f"{name}.tmp").glob("part-*.parquet"))
    part.rename(folder / f"{name}.parquet")


def _both(spark):
    return spark.createDataFrame(FIRST + SECOND, SCHEMA)


def test_merge_stream_over_two_runs(spark, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, "a", FIRST)
    jobs.start_changelog(jobs.merge_reposts_updates(jobs.read_repost_stream(spark, str(landing))), out, ckpt).awaitTermination()
    _land(spark, landing, "b", SECOND)
    jobs.start_changelog(jobs.merge_reposts_updates(jobs.read_repost_stream(spark, str(landing))), out, ckpt).awaitTermination()
    jobs.start_changelog(jobs.merge_reposts_updates(jobs.read_repost_stream(spark, str(landing))), out, ckpt).awaitTermination()
    got = jobs.read_changelog(spark, out, ["edge_key"], jobs.MERGED_REPOSTS_SCHEMA)
    assert rows(got) == rows(clean.merge_repeated_reposts(_both(spark)))


def test_daily_volume_counts_late_rows_in_their_day(spark, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for name, data in (("a", FIRST), ("b", SECOND)):
        _land(spark, landing, name, data)
        jobs.start_changelog(jobs.daily_volume_updates(jobs.read_repost_stream(spark, str(landing))), out, ckpt).awaitTermination()
    per_key = jobs.read_changelog(spark, out, ["day", "edge_key"], "day date, edge_key string, n_rows bigint, weight bigint")
    got = {(r.day.day, r.n_rows, r.total_weight, r.n_edge_keys) for r in jobs.daily_volume_result(per_key).collect()}
    assert got == {(1, 3, 4, 3), (2, 1, 3, 1), (3, 2, 13, 2)}


def test_component_labels_stream_over_two_runs(spark, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    for name, data in (("a", FIRST), ("b", SECOND)):
        _land(spark, landing, name, data)
        jobs.start_component_labels(jobs.read_repost_stream(spark, str(landing)), store, ckpt).awaitTermination()
    got = jobs.current_labels(spark, store)
    expected = connected_components(repost_graph(_both(spark)).select("src", "dst"), f"{scratch}/full")
    assert rows(got) == rows(expected)


def test_late_rows_are_flagged_against_earlier_batches(spark, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for name, data in (("a", FIRST), ("b", SECOND)):
        _land(spark, landing, name, data)
        jobs.start_late_rows(jobs.read_repost_stream(spark, str(landing)), out, ckpt).awaitTermination()
    late = {(r.edge_key, r.behind_seconds) for r in jobs.read_late_rows(spark, out).collect()}
    assert late == {("k4", 2 * 86400)}


def _volume_run(spark, landing, out, ckpt, name, day, key="k1"):
    _land(spark, landing, name, [(key, "1", "Ann", "2", "Bo", 1, _t(day, 10))])
    jobs.start_daily_volume(jobs.read_repost_stream(spark, str(landing)), out, ckpt).awaitTermination()
    return {(r.day.day, r.state, r.n_rows, r.n_edge_keys) for r in jobs.read_final_days(spark, out).collect()}


def test_days_become_final_and_late_rows_correct_them(spark, scratch):
    landing = Path(scratch) / "landing"
    landing.mkdir()
    run = [spark, landing, f"{scratch}/out", f"{scratch}/ckpt"]
    assert _volume_run(*run, "a", 1) == set()
    assert _volume_run(*run, "b", 6) == set()
    assert _volume_run(*run, "c", 7) == {(1, "final", 1, 1)}
    assert _volume_run(*run, "d", 1, "k2") == {(1, "corrected", 2, 2)}
    assert _volume_run(*run, "e", 20) == {(1, "corrected", 2, 2), (6, "final", 1, 1), (7, "final", 1, 1)}
    per_key = jobs.read_changelog(spark, run[2], jobs.DAILY_VOLUME_KEYS, jobs.DAILY_VOLUME_SCHEMA)
    assert {(r.day.day, r.n_rows) for r in jobs.daily_volume_result(per_key).collect()} == {(1, 2), (6, 1), (7, 1), (20, 1)}


def test_reading_takes_in_one_snapshot_and_newer_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 2)
    landing = Path(scratch) / "landing"
    landing.mkdir()
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(5):
        _land(spark, landing, f"f{i}", FIRST if i % 2 else SECOND)
        updates = jobs.merge_reposts_updates(jobs.read_repost_stream(spark, str(landing)))
        jobs.start_changelog(updates, out, ckpt, keys=["edge_key"]).awaitTermination()
    got = jobs.read_changelog(spark, out, ["edge_key"], jobs.MERGED_REPOSTS_SCHEMA)
    both = spark.createDataFrame(2 * FIRST + 3 * SECOND, SCHEMA)
    assert rows(got) == rows(clean.merge_repeated_reposts(both))
    epochs = sorted({Path(f).parent.name[-2:] + Path(f).parent.parent.name[0] for f in got.inputFiles()})
    assert epochs == ["03s", "04c"]
