"""Every job with reference SQL, run in Spark and DuckDB over the same tables.

The small folder exercises every job; the folder of odd rows (nulls,
repeated rows, repeated keys) exercises the single-pass jobs, whose results
depend most on those rules.
"""

from __future__ import annotations

import pytest

from linkloom.plans import analytics, cleaning, components, identity, incremental, quality, reports, streams, textjobs
from tests.conftest import duck_views
from tests.helpers import diff, same_rows

SINGLE_PASS = [
    (cleaning, "merge_repeated_accounts", "MERGED_ACCOUNTS_SQL"),
    (cleaning, "merge_repeated_reposts", "MERGED_REPOSTS_SQL"),
    (cleaning, "drop_blank_accounts", None),
    (cleaning, "drop_blank_reposts", None),
    (cleaning, "distinct_reposts", None),
    (cleaning, "diff_account_names", None),
    (textjobs, "read_account_lines", None),
    (textjobs, "read_repost_lines", None),
    (textjobs, "quarantine_bad_account_lines", None),
    (textjobs, "quarantine_bad_repost_lines", None),
    (textjobs, "write_account_lines", None),
    (identity, "key_reposts_by_name", None),
    (identity, "key_reposts_by_hash32", None),
    (identity, "drop_self_loops", None),
    (identity, "vertex_dictionary", None),
    (identity, "recover_repost_ids", None),
    (identity, "unresolved_accounts", None),
    (identity, "fill_missing_ids", None),
    (identity, "recovered_id_changes", None),
    (identity, "account_name_keys", None),
    (components, "neighborhoods", None),
    (components, "isolated_accounts", None),
    (reports, "weighted_degree", None),
    (reports, "top_accounts_by_weighted_degree", None),
    (reports, "account_post_weights", None),
    (reports, "attach_weights", None),
    (quality, "repost_quality_summary", None),
    (quality, "account_quality_summary", None),
    (quality, "edge_key_conflicts", None),
    (quality, "name_id_conflicts", None),
    (quality, "account_id_name_conflicts", None),
    (quality, "name_spelling_variants", None),
    (quality, "hash32_collisions", None),
    (incremental, "upsert_roster_into_accounts", None),
    (streams, "stream_merge_reposts", None),
    (streams, "stream_weighted_degree", None),
    (streams, "stream_daily_repost_volume", None),
    (streams, "stream_hourly_top_targets", None),
    (streams, "stream_unresolved_accounts", None),
    (analytics, "mutual_reposts", None),
    (analytics, "account_repost_degrees", None),
]

# Iterative jobs whose results depend most on the rules for odd ids and names.
GRAPH = [
    (textjobs, "raw_to_filled_reposts", None),
    (textjobs, "raw_to_hash_keyed_files", None),
    (identity, "resolve_account_identities", None),
    (identity, "account_master_records", None),
    (analytics, "hub_exposure", None),
]

ITERATIVE = [
    (components, "connected_components", None),
    (components, "component_labels", None),
    (components, "component_labels_hash32", None),
    (components, "hash_to_min_clusters", None),
    (components, "cluster_membership", None),
    (components, "component_agreement_check", None),
    (components, "component_edges", None),
    (components, "component_size_histogram", None),
    (components, "largest_components", None),
    (components, "account_components", None),
    (reports, "component_stats", None),
    (reports, "component_members", None),
    (reports, "component_report_by_degree", None),
    (reports, "component_report_by_posts", None),
    (reports, "component_report_capped_members", None),
    (reports, "component_report_hash32", None),
    (reports, "cluster_report", None),
    (textjobs, "read_cluster_lines", None),
    (textjobs, "export_report_single_file", None),
    (incremental, "daily_repost_upsert", None),
    (streams, "stream_component_labels", None),
]


def _case(entry):
    module, name, sql_name = entry
    return pytest.param(getattr(module, name), getattr(module, sql_name or f"{name.upper()}_SQL"), id=name)


@pytest.fixture(scope="module")
def duck_small(data_dir):
    return duck_views(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    return duck_views(data_dir / "odd")


@pytest.mark.parametrize("job,sql", [_case(e) for e in SINGLE_PASS + GRAPH + ITERATIVE])
def test_small_tables(spark, data_dir, duck_small, job, sql):
    df = job(spark, str(data_dir / "sf0.001"))
    expected = duck_small.sql(sql).fetchall()
    assert same_rows(df, expected), diff(df, expected)


@pytest.mark.parametrize("job,sql", [_case(e) for e in SINGLE_PASS + GRAPH])
def test_odd_rows(spark, data_dir, duck_odd, job, sql):
    df = job(spark, str(data_dir / "odd"))
    expected = duck_odd.sql(sql).fetchall()
    assert same_rows(df, expected), diff(df, expected)


def test_component_report_order(spark, data_dir):
    report = reports.component_report_by_posts(spark, str(data_dir / "sf0.001")).collect()
    keys = [(r.size, r.component) for r in report]
    assert keys == sorted(keys)
    assert all(r.members == sorted(r.members, key=lambda m: (m.name, m.weight)) for r in report)
