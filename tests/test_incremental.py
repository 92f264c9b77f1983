"""Incremental jobs: batch-by-batch results equal one full computation, a
stopped run resumes, and re-running merged batches changes nothing.

The repost rows are made up for the test and spread over three days plus
rows without a crawl time.
"""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pytest

from linkloom.operators import clean
from linkloom.operators.incremental import lowest_labels, merge_labels, upsert_accounts, upsert_reposts
from linkloom.plans import incremental
from linkloom.plans.components import labels as full_labels
from linkloom.sources.versioned import VersionedTable
from tests.helpers import rows

UTC = datetime.timezone.utc


def _rows():
    day = [datetime.datetime(2026, 3, d, 12, 0, tzinfo=UTC) for d in (1, 2, 3)]
    return [
        ("k1", "1", "Ann", "2", "Bo", 1, day[0]),
        ("k1", "0", "ann", "2", "Bo", 2, day[1]),
        ("k2", "2", "Bo", "3", "Cy", 5, day[1]),
        ("k3", "4", "Dee", "5", "Eve", None, day[2]),
        ("k4", "6", "Cy", "7", "Fay", 3, day[2]),
        ("k5", "8", "Gus", "8", "gus", 1, None),
        ("k6", "0", " ", "9", "Hal", 4, day[0]),
        ("k2", "2", "Bo", "3", "Cy", 5, day[1]),
    ]


@pytest.fixture()
def root(spark, scratch):
    schema = "edge_key string, src_id string, src_name string, dst_id string, dst_name string, weight bigint, crawled_at timestamp"
    folder = Path(scratch) / "data"
    spark.createDataFrame(_rows(), schema).coalesce(1).write.parquet(str(folder / "reposts.parquet"))
    return str(folder)


def test_daily_upsert_resumes_and_equals_full_merge(spark, root, scratch):
    state = f"{scratch}/upsert"
    partial = incremental.daily_repost_upsert(spark, root, state, max_batches=2)
    assert VersionedTable(spark, f"{state}/table").merged_batches() == ["undated", "20260301"]
    assert partial.count() < 5
    final = incremental.daily_repost_upsert(spark, root, state)
    expected = clean.merge_repeated_reposts(spark.read.parquet(f"{root}/reposts.parquet"))
    assert rows(final) == rows(expected)
    versions = VersionedTable(spark, f"{state}/table").merged_batches()
    again = incremental.daily_repost_upsert(spark, root, state)
    assert VersionedTable(spark, f"{state}/table").merged_batches() == versions
    assert rows(again) == rows(expected)


def _forget_stored_versions(spark):
    """Drop the catalog entries of stored versions, as a new session would
    start without them; the version folders stay."""
    for t in spark.catalog.listTables():
        if t.name.startswith("versioned_"):
            spark.sql(f"DROP TABLE {t.name}")


def test_daily_upsert_resumes_with_an_empty_catalog(spark, root, scratch):
    state = f"{scratch}/upsert"
    incremental.daily_repost_upsert(spark, root, state, max_batches=2)
    _forget_stored_versions(spark)
    final = incremental.daily_repost_upsert(spark, root, state)
    expected = clean.merge_repeated_reposts(spark.read.parquet(f"{root}/reposts.parquet"))
    assert rows(final) == rows(expected)


def test_bucket_count_is_fixed_by_the_first_version(spark, root, scratch):
    state = f"{scratch}/upsert"
    incremental.daily_repost_upsert(spark, root, state, max_batches=1, buckets=3)
    final = incremental.daily_repost_upsert(spark, root, state, buckets=7)
    assert Path(state, "table", "_BUCKETS").read_text() == "3"
    expected = clean.merge_repeated_reposts(spark.read.parquet(f"{root}/reposts.parquet"))
    assert rows(final) == rows(expected)


def test_bucketed_merge_replaces_a_version_left_half_written(spark, root, scratch):
    state = f"{scratch}/upsert"
    incremental.daily_repost_upsert(spark, root, state, max_batches=1)
    half = Path(state, "table", "v-00001-20260301")
    spark.range(3).write.parquet(str(half))
    (half / "_SUCCESS").unlink()
    _forget_stored_versions(spark)
    final = incremental.daily_repost_upsert(spark, root, state)
    expected = clean.merge_repeated_reposts(spark.read.parquet(f"{root}/reposts.parquet"))
    assert rows(final) == rows(expected)
    assert VersionedTable(spark, f"{state}/table").merged_batches()[:2] == ["undated", "20260301"]


def test_bucketed_merge_shuffles_only_the_batch(spark, root, scratch, capsys):
    state = f"{scratch}/upsert"
    incremental.daily_repost_upsert(spark, root, state)
    table = VersionedTable(spark, f"{state}/table", bucket_key="edge_key", fold=upsert_reposts)
    plans = []

    def combine(stored, batch):
        merged = upsert_reposts(stored, batch)
        plans.append(merged)
        return merged

    table.merge("again", lambda: clean.drop_blank_reposts(spark.read.parquet(f"{root}/reposts.parquet")), combine)
    plans[0].explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan


def test_a_day_writes_its_own_rows_and_old_days_stay_readable(spark, scratch):
    def batch(keys):
        return spark.range(*keys).selectExpr(
            "cast(id AS string) edge_key", "'1' src_id", "'a' src_name", "'2' dst_id", "'b' dst_name", "1L weight"
        )

    table = VersionedTable(spark, f"{scratch}/t", bucket_key="edge_key", buckets=2, fold=upsert_reposts)
    table.merge("all", lambda: batch((0, 200_000)))
    for day in ("d1", "d2", "d3"):
        table.merge(day, lambda: batch((0, 100)))
    sizes = {p.name: sum(f.stat().st_size for f in p.glob("part-*")) for p in Path(scratch, "t").glob("[vd]-*")}
    assert sorted(sizes) == ["d-00001-d1", "d-00002-d2", "d-00003-d3", "v-00000-all"]
    assert 100 * max(sizes[n] for n in sizes if n[0] == "d") < sizes["v-00000-all"]
    assert [table.after(b).agg({"weight": "sum"}).first()[0] for b in ("all", "d2")] == [200_000, 200_200]
    table.merge("d4", lambda: batch((0, 400_000)))
    table.merge("d5", lambda: batch((0, 1)))
    assert Path(scratch, "t", "v-00005-d5").exists()
    assert table.current().count() == 400_000
    assert table.current().agg({"weight": "sum"}).first()[0] == 600_301


def test_incremental_labels_resume_and_equal_full_labels(spark, root, scratch):
    state = f"{scratch}/labels"
    incremental.incremental_component_labels(spark, root, state, max_batches=1)
    final = incremental.incremental_component_labels(spark, root, state)
    expected = full_labels(spark, root, state_dir=f"{scratch}/full")
    assert rows(final) == rows(expected)
    got = {r.v: r.component for r in final.collect()}
    assert got["ann"] == got["bo"] == got["cy"] == got["fay"] == "ann"
    assert got["gus"] == "gus"


def test_merging_a_merged_batch_changes_nothing(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    batch = spark.createDataFrame([("1", "Ann", 2)], "id string, name string, posts bigint")
    first = table.merge("b1", lambda: batch, upsert_accounts)
    second = table.merge("b1", lambda: batch, upsert_accounts)
    assert rows(first) == rows(second) and table.merged_batches() == ["b1"]


def test_roster_upsert_equals_merging_both_lists(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    got = incremental.upsert_roster_into_accounts(spark, root, f"{scratch}/roster")
    both = spark.read.parquet(f"{root}/accounts.parquet").unionByName(spark.read.parquet(f"{root}/account_roster.parquet"))
    assert rows(got) == rows(clean.merge_repeated_accounts(both))


def _merges_by_union_find(rows):
    """Old and new labels of the components that each day joined."""
    root, history, first = {}, set(), True

    def find(v):
        root.setdefault(v, v)
        while root[v] != v:
            v = root[v]
        return v

    for day in sorted({r[-1] for r in rows}, key=str):
        old = {find(v) for v in list(root)}
        for _, _, src, _, dst, _, crawled in rows:
            if crawled == day and src.strip() and dst.strip():
                low, high = sorted((find(src), find(dst)))
                root[high] = low
        after = {}
        for v in old:
            after.setdefault(find(v), []).append(v)
        if not first:
            history |= {(day.date(), v, new) for new, vs in after.items() if len(vs) > 1 for v in vs}
        first = False
    return history


def test_merge_history_equals_union_find_and_grows_only_with_new_days(spark, scratch):
    rng = random.Random(2)
    days = [datetime.datetime(2026, 3, d, 1, tzinfo=UTC) for d in range(1, 5)]
    data = [
        (f"k{i}", "0", f"v{rng.randrange(90)}", "0", f"v{rng.randrange(90)}", 1, rng.choice(days)) for i in range(90)
    ]
    schema = "edge_key string, src_id string, src_name string, dst_id string, dst_name string, weight bigint, crawled_at timestamp"
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{scratch}/data/reposts.parquet")
    want = _merges_by_union_find(data)
    state = f"{scratch}/history"
    partial = set(rows(incremental.component_merge_history(spark, f"{scratch}/data", state, max_batches=2)))
    assert partial == {r for r in want if r[0] == days[1].date()}
    for _ in range(2):
        got = rows(incremental.component_merge_history(spark, f"{scratch}/data", state))
        assert set(got) == want and len(want) > 5 and max(got.values()) == 1


def test_a_day_stores_only_the_labels_that_it_changes(spark, scratch):
    def day(*pairs):
        return spark.createDataFrame(pairs, "src string, dst string")

    table = VersionedTable(spark, f"{scratch}/t", fold=lowest_labels)
    days = {"d1": day(*((f"c{i}", f"d{i}") for i in range(500))), "d2": day(("b", "c1"), ("c2", "d3"), ("x", "x"))}
    for b, edges in days.items():
        table.merge(b, lambda b=b, edges=edges: merge_labels(table.rows(), edges, f"{scratch}/{b}"))
    changed = {tuple(r) for r in spark.read.parquet(f"{scratch}/t/d-00001-d2").collect()}
    assert changed == {("b", "b"), ("c1", "b"), ("d1", "b"), ("c3", "c2"), ("d3", "c2"), ("x", "x")}
    assert table.current().count() == 1002 and table.after("d1").where("v = 'c1'").first()["component"] == "c1"
