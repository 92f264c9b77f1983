"""Text-export jobs over a dataset folder: parse, quarantine, write, export.

Raw exports arrive as tables of lines (``account_lines``, ``repost_lines``)
or as text files; both go through the same readers. Written results land in
a fresh folder under the session's checkpoint directory, and the functions
return what was written, read back.

The ``*_SQL`` constants restate the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import clean, identity, reports
from linkloom.plans import components, jobs
from linkloom.plans.cleaning import MERGED_ACCOUNTS_SQL
from linkloom.plans.components import COMPONENT_LABELS_HASH32_SQL, clusters_sql, hash_key
from linkloom.plans.identity import FILL_MISSING_IDS_SQL
from linkloom.plans.reports import (
    COMPONENT_REPORT_BY_POSTS_SQL,
    COMPONENT_REPORT_HASH32_SQL,
    report_labels,
    staged_report_edges,
)
from linkloom.sources import storage, textio
from linkloom.sources.tables import read_table


def read_account_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed account rows from the raw vertex lines, bad lines dropped."""
    return textio.read_vertex_lines(read_table(spark, root, "account_lines"), on_error="drop")


def _fields_sql(table: str) -> str:
    return rf"""SELECT line, list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                     lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f FROM {table}"""


def _int_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


_JUDGED_ACCOUNT_LINES_SQL = f"""
SELECT line, f[1] AS id, f[2] AS name, {_int_sql('f[3]')} AS posts,
       CASE WHEN len(f) < 3 THEN 'missing_field'
            WHEN f[2] <> '' AND {_int_sql('f[3]')} IS NULL THEN 'bad_count' END AS reason
FROM ({_fields_sql('account_lines')})
"""

READ_ACCOUNT_LINES_SQL = f"SELECT id, name, posts FROM ({_JUDGED_ACCOUNT_LINES_SQL}) WHERE reason IS NULL"


def read_repost_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed repost rows from the raw edge lines, bad lines dropped."""
    return textio.read_edge_lines(read_table(spark, root, "repost_lines"), on_error="drop")


_JUDGED_REPOST_LINES_SQL = f"""
SELECT line, f[1] AS edge_key, f[2] AS src_id, f[3] AS src_name, f[4] AS dst_id, f[5] AS dst_name,
       {_int_sql('f[6]')} AS weight,
       CASE WHEN len(f) < 6 THEN 'missing_field'
            WHEN f[3] <> '' AND f[5] <> '' AND {_int_sql('f[6]')} IS NULL THEN 'bad_count' END AS reason
FROM ({_fields_sql('repost_lines')})
"""

READ_REPOST_LINES_SQL = (
    "SELECT edge_key, src_id, src_name, dst_id, dst_name, weight "
    f"FROM ({_JUDGED_REPOST_LINES_SQL}) WHERE reason IS NULL"
)


def quarantine_bad_account_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw vertex line that fails validation, with the reason."""
    return textio.quarantine_vertex_lines(read_table(spark, root, "account_lines"))


QUARANTINE_BAD_ACCOUNT_LINES_SQL = f"SELECT line, reason FROM ({_JUDGED_ACCOUNT_LINES_SQL}) WHERE reason IS NOT NULL"


def quarantine_bad_repost_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw edge line that fails validation, with the reason."""
    return textio.quarantine_edge_lines(read_table(spark, root, "repost_lines"))


QUARANTINE_BAD_REPOST_LINES_SQL = f"SELECT line, reason FROM ({_JUDGED_REPOST_LINES_SQL}) WHERE reason IS NOT NULL"


def write_account_lines(spark: SparkSession, root: str) -> DataFrame:
    """Merged accounts written as ``id,name,posts`` lines to a new folder,
    read back. Fails, writing nothing, if a value needs quoting."""
    out = f"{storage.new_state_dir(spark, 'account-lines')}/lines"
    merged = clean.merge_repeated_accounts(read_table(spark, root, "accounts"))
    textio.write_lines(merged, out, ["id", "name", "posts"])
    return textio.read_lines(spark, out)


WRITE_ACCOUNT_LINES_SQL = f"SELECT id || ',' || name || ',' || CAST(posts AS VARCHAR) AS line FROM ({MERGED_ACCOUNTS_SQL})"


def read_cluster_lines(spark: SparkSession, root: str) -> DataFrame:
    """Hash-keyed clusters stored as ``v,member,...`` lines and read back."""
    state_dir = storage.new_state_dir(spark, "cluster-lines")
    clusters = components.clusters(spark, root, key="hash32", state_dir=f"{state_dir}/rounds")
    textio.write_cluster_lines(clusters, f"{state_dir}/lines")
    return textio.read_cluster_lines(textio.read_lines(spark, f"{state_dir}/lines"), key="hash32")


READ_CLUSTER_LINES_SQL = clusters_sql(hash_key)


def export_report_single_file(spark: SparkSession, root: str) -> DataFrame:
    """The posts-weighted component report delivered as one text file in
    report order, read back as ``(line_no, line)``."""
    state_dir = storage.new_state_dir(spark, "report-export")
    edges = staged_report_edges(read_table(spark, root, "reposts"), state_dir)
    vertices = reports.posts_vertices(edges, read_table(spark, root, "accounts"))
    report = reports.component_report(report_labels(edges, state_dir), vertices)
    report = storage.write_once(report, f"{state_dir}/report")
    textio.check_writable(report.select(F.explode("members.name").alias("name")), ["name"])
    lines = reports.report_line(report).select("size", "component", "line")
    textio.export_single_file(lines, f"{state_dir}/report.txt", order_by=["size", "component"])
    written = textio.read_lines(spark, f"{state_dir}/report.txt").select(
        "line", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")
    )
    numbered = textio.number_in_order(written, ["block", "row"], f"{state_dir}/numbered")
    return numbered.select("line_no", "line")


EXPORT_REPORT_SINGLE_FILE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY size, component) AS BIGINT) AS line_no,
       CAST(size AS VARCHAR) || ',' || CAST(total_weight AS VARCHAR) || ',' ||
       array_to_string(list_transform(members, lambda m: m.name || ':' || CAST(m.weight AS VARCHAR)), ',') AS line
FROM ({COMPONENT_REPORT_BY_POSTS_SQL})
"""


def workflow_report(
    accounts: DataFrame, reposts: DataFrame, state_dir: str | None = None, weights: str = "posts"
) -> DataFrame:
    """The whole workflow on typed account and repost rows: merge both,
    recover ids by name, and report components weighted by the merged
    accounts' posts (``weights="posts"``) or by weighted degree
    (``weights="degree"``)."""
    if weights not in ("posts", "degree"):
        raise ValueError(f"weights must be 'posts' or 'degree', got {weights!r}")
    spark = accounts.sparkSession
    state_dir = state_dir or storage.new_state_dir(spark, "workflow")
    merged_accounts = storage.write_once(clean.merge_repeated_accounts(accounts), f"{state_dir}/accounts")
    merged_edges = clean.merge_repeated_reposts(reposts)
    recovered = storage.write_once(identity.recover_ids(merged_edges, merged_accounts), f"{state_dir}/recovered")
    report_rows = staged_report_edges(recovered, state_dir)
    if weights == "posts":
        vertices = reports.posts_vertices(report_rows, merged_accounts)
    else:
        vertices = reports.degree_vertices(report_rows)
    return reports.component_report(report_labels(report_rows, state_dir), vertices)


def raw_to_component_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw vertex and edge lines to the posts-weighted component report in
    one job: parse in drop mode, merge, recover ids, report."""
    accounts = textio.read_vertex_lines(read_table(spark, root, "account_lines"), on_error="drop")
    edges = textio.read_edge_lines(read_table(spark, root, "repost_lines"), on_error="drop")
    return workflow_report(accounts, edges)


def raw_to_filled_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Raw vertex and edge lines to merged reposts whose unknown ids are filled by
    exact name, skipping lines that do not parse."""
    return jobs.fill_raw_ids(read_account_lines(spark, root), read_repost_lines(spark, root))


RAW_TO_FILLED_REPOSTS_SQL = f"""
WITH accounts AS ({READ_ACCOUNT_LINES_SQL}), reposts AS ({READ_REPOST_LINES_SQL}) SELECT * FROM ({FILL_MISSING_IDS_SQL})
"""


def raw_to_hash_keyed_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw edge lines to hash-keyed labels, clusters and component report, each
    delivered as one text file; ``(file, line)`` as read back."""
    out = f"{storage.new_state_dir(spark, 'graph-files')}/files"
    jobs.write_graph_files(read_repost_lines(spark, root), out)
    files = [
        textio.read_lines(spark, f"{out}/{name}").select(F.lit(name).alias("file"), "line") for name in jobs.GRAPH_FILES
    ]
    return files[0].unionByName(files[1]).unionByName(files[2])


RAW_TO_HASH_KEYED_FILES_SQL = f"""
WITH reposts AS ({READ_REPOST_LINES_SQL})
SELECT 'labels' AS file, name || ',' || CAST(component AS VARCHAR) AS line FROM ({COMPONENT_LABELS_HASH32_SQL})
UNION ALL
SELECT 'clusters', CAST(v AS VARCHAR) || ',' || array_to_string(members, ',') FROM ({READ_CLUSTER_LINES_SQL})
UNION ALL
SELECT 'report', CAST(size AS VARCHAR) || ',' || CAST(total_weight AS VARCHAR) || ',' ||
       array_to_string(list_transform(members, lambda m: m.name || ':' || CAST(m.weight AS VARCHAR)), ',')
FROM ({COMPONENT_REPORT_HASH32_SQL})
"""
