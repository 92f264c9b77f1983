"""Audits and analytics on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from linkloom.plans import analytics, components, identity, quality
from linkloom.streaming.jobs import REPOSTS_SCHEMA
from tests.helpers import rows

AT = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)

REPOSTS = [
    ("k1", "1", "Ann", "2", "Bo", 3, AT),
    ("k1", "1", "Ann", "2", "Bo", 3, AT),
    ("k1", "0", " ANN ", "2", "Cy", 4, AT),
    ("k2", "2", "b o", "0", "Ann", 5, AT),
    ("k2", None, "Bo", "1", "ann", None, None),
    ("k3", "x9", "Dee", "0", "Dee", 2, AT),
    ("k4", "5", "", "6", "Eve", 7, AT),
]
ACCOUNTS = [
    ("1", "Ann", 2),
    ("1", "Ann", 2),
    ("2", "Bo", 1),
    ("8", "Dee", 1),
    ("6", "eve", 4),
    ("9", "Solo", 6),
    ("0", " ", None),
    ("z", "Max", 1),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(REPOSTS, REPOSTS_SCHEMA).write.parquet(f"{folder}/reposts.parquet")
    spark.createDataFrame(ACCOUNTS, "id string, name string, posts bigint").write.parquet(f"{folder}/accounts.parquet")
    return folder


def test_repost_quality_summary(spark, root):
    assert dict(quality.repost_quality_summary(spark, root).collect()) == {
        "blank_src_name": 1,
        "blank_dst_name": 0,
        "unknown_src_id": 2,
        "unknown_dst_id": 2,
        "bad_id": 1,
        "null_weight": 1,
        "self_loop": 1,
        "null_crawled_at": 1,
        "repeated_row": 1,
        "repeated_edge_key": 3,
    }


def test_account_quality_summary(spark, root):
    assert dict(quality.account_quality_summary(spark, root).collect()) == {
        "blank_name": 1,
        "unknown_id": 1,
        "bad_id": 1,
        "null_posts": 1,
        "repeated_row": 1,
        "repeated_id": 1,
    }


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (quality.edge_key_conflicts, {("k1", 2)}),
        (components.isolated_accounts, {("9", "Solo", 6), ("z", "Max", 1)}),
        (analytics.mutual_reposts, {("ann", "bo", 6, 5)}),
        (
            analytics.account_repost_degrees,
            {("ann", 2, 1, 10, 5), ("bo", 1, 1, 5, 6), ("cy", 0, 1, 0, 4), ("dee", 1, 1, 2, 2)},
        ),
        (
            identity.recovered_id_changes,
            {("k1", "src", "0", "1"), ("k2", "src", "0", "2"), ("k3", "src", "x9", "8"), ("k3", "dst", "0", "8")},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rows_of(spark, root, job, expected):
    assert rows(job(spark, root)) == dict.fromkeys(expected, 1)
