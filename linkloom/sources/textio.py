"""Headerless, unquoted, comma-separated text exports.

Vertex lines are ``id,name,posts`` and edge lines
``edge_key,src_id,src_name,dst_id,dst_name,weight``. A line splits at every
comma (there is no quoting, so quotes stay in values), trailing empty fields
are discarded, and every field is trimmed of characters up to U+0020. Fields
beyond the schema are ignored.

A line is bad when fields are missing, or when its count field is not a
signed 64-bit decimal integer while the line's names are non-blank (lines
with a blank name are dropped by the merge jobs before their count is ever
read). By default a bad line fails the job with the line quoted; in
``on_error="drop"`` mode bad lines are skipped, and ``quarantine_*`` returns
exactly those lines with the reason, so nothing is lost silently.

Readers take a DataFrame with one string column of raw lines (``line`` by
default), as ``spark.read.text`` gives, so the same code serves text files
and tables of lines. Writers refuse values that cannot be written without
quoting, before anything is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.functions.text import parse_int64, trim_field
from linkloom.sources import storage

ON_ERROR_MODES = ("fail", "drop")
VERTEX_FIELDS = ("id", "name", "posts")
EDGE_FIELDS = ("edge_key", "src_id", "src_name", "dst_id", "dst_name", "weight")


class UnwritableValueError(ValueError):
    """A value holds a comma or a line break and cannot be written unquoted."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def split_fields(line: Column) -> Column:
    """Fields of a raw line: split at every comma after dropping trailing
    empty fields, each field trimmed."""
    raw = F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)
    return F.transform(raw, lambda f: trim_field(f))


def _judged_vertices(lines: DataFrame, column: str) -> DataFrame:
    fields = split_fields(F.col(column))
    parsed = lines.select(F.col(column).alias("_line"), fields.alias("_f")).select(
        "_line",
        F.size("_f").alias("_n"),
        F.get("_f", 0).alias("id"),
        F.get("_f", 1).alias("name"),
        F.get("_f", 2).alias("_count"),
    )
    posts = parse_int64(F.col("_count"))
    reason = (
        F.when(F.col("_n") < 3, F.lit("missing_field"))
        .when((F.col("name") != "") & posts.isNull(), F.lit("bad_count"))
    )
    return parsed.select("_line", "id", "name", posts.alias("posts"), reason.alias("_reason"))


def _judged_edges(lines: DataFrame, column: str) -> DataFrame:
    fields = split_fields(F.col(column))
    parsed = lines.select(F.col(column).alias("_line"), fields.alias("_f")).select(
        "_line",
        F.size("_f").alias("_n"),
        *[F.get("_f", i).alias(name) for i, name in enumerate(EDGE_FIELDS[:5])],
        F.get("_f", 5).alias("_count"),
    )
    weight = parse_int64(F.col("_count"))
    named = (F.col("src_name") != "") & (F.col("dst_name") != "")
    reason = F.when(F.col("_n") < 6, F.lit("missing_field")).when(named & weight.isNull(), F.lit("bad_count"))
    return parsed.select("_line", *EDGE_FIELDS[:5], weight.alias("weight"), reason.alias("_reason"))


def _apply_mode(judged: DataFrame, fields, on_error: str, what: str) -> DataFrame:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    if on_error == "drop":
        return judged.where(F.col("_reason").isNull()).select(*fields)
    failure = F.raise_error(F.concat(F.lit(f"bad {what} line ("), F.col("_reason"), F.lit("): "), F.col("_line")))
    check = F.when(F.col("_reason").isNotNull(), failure).otherwise(F.lit(True))
    return judged.where(check).select(*fields)


def read_vertex_lines(lines: DataFrame, on_error: str = "fail", column: str = "line") -> DataFrame:
    """Typed account rows ``(id, name, posts)`` from raw vertex lines.

    ``posts`` is NULL when the name is blank and the count does not parse.
    """
    return _apply_mode(_judged_vertices(lines, column), VERTEX_FIELDS, on_error, "vertex")


def read_vertex_names(lines: DataFrame, column: str = "line") -> DataFrame:
    """The ``name`` of every vertex line that has one, whatever its count."""
    return _judged_vertices(lines, column).where(F.col("name").isNotNull()).select("name")


def read_edge_lines(lines: DataFrame, on_error: str = "fail", column: str = "line") -> DataFrame:
    """Typed repost rows from raw edge lines; ``weight`` is NULL when a name
    is blank and the count does not parse."""
    return _apply_mode(_judged_edges(lines, column), EDGE_FIELDS, on_error, "edge")


def quarantine_vertex_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every bad vertex line, exactly as stored, with its reason."""
    judged = _judged_vertices(lines, column)
    return judged.where(F.col("_reason").isNotNull()).select(
        F.col("_line").alias("line"), F.col("_reason").alias("reason")
    )


def quarantine_edge_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every bad edge line, exactly as stored, with its reason."""
    judged = _judged_edges(lines, column)
    return judged.where(F.col("_reason").isNotNull()).select(
        F.col("_line").alias("line"), F.col("_reason").alias("reason")
    )


def load_with_quarantine(lines: DataFrame, kind: str, quarantine_path: str, column: str = "line") -> DataFrame:
    """Write the bad lines of ``kind`` ("vertex" or "edge") to their own
    folder and return the good lines parsed in drop mode."""
    if kind == "vertex":
        bad, good = quarantine_vertex_lines(lines, column), read_vertex_lines(lines, "drop", column)
    elif kind == "edge":
        bad, good = quarantine_edge_lines(lines, column), read_edge_lines(lines, "drop", column)
    else:
        raise ValueError(f"kind must be 'vertex' or 'edge', got {kind!r}")
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return good


# --------------------------------------------------------------------------
# Writing
# --------------------------------------------------------------------------


def _unwritable(c: Column) -> Column:
    return c.contains(",") | c.contains("\r") | c.contains("\n")


def check_writable(df: DataFrame, columns) -> None:
    """Fail, before anything is written, if a value of ``columns`` holds a
    comma, a carriage return or a newline."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(_unwritable(F.col(c).cast("string")), F.lit(False))
    offending = df.where(cond).limit(1).collect()
    if offending:
        raise UnwritableValueError(f"value cannot be written without quoting: {offending[0].asDict()!r}")


def to_lines(df: DataFrame, columns) -> DataFrame:
    """One comma-joined ``line`` per row; NULL is written as an empty field
    so that fields never shift."""
    return df.select(
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("line")
    )


def write_lines(df: DataFrame, path: str, columns=None) -> None:
    """Write rows as comma-joined lines into part files of a new folder.

    Fails if the folder exists or if a value cannot be written unquoted.
    """
    columns = list(columns or df.columns)
    check_writable(df, columns)
    to_lines(df, columns).write.mode("errorifexists").text(path)


def export_single_file(lines: DataFrame, path: str, order_by=None) -> None:
    """Deliver a ``line`` column as exactly one text file at ``path``, in
    the order of ``order_by`` when given.

    Executors sort ranges of the lines in parallel and write a part each; one
    task then copies the finished parts in order, whatever their size. Fails if
    ``path`` exists.
    """
    spark = lines.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(path)
    ordered = lines.orderBy(*order_by) if order_by else lines
    parts = f"{path}.parts-{uuid.uuid4().hex}"
    ordered.select("line").write.mode("errorifexists").text(parts)
    fs, whole = storage._fs_and_path(spark, f"{parts}/{storage.join_parts(spark, parts)}")
    _, target = storage._fs_and_path(spark, path)
    if not fs.rename(whole, target):
        raise RuntimeError(f"could not move {whole} to {path}")
    fs.delete(whole.getParent(), True)


def number_in_order(df: DataFrame, order_by, staging_path: str) -> DataFrame:
    """Add a 1-based ``line_no`` in the order of ``order_by``, computed in
    parallel: rows are range-partitioned and numbered inside their
    partition, and each partition's offset comes from a table with one row
    per partition. The partitioned rows are written to ``staging_path``
    first, so every later step sees the same partitions."""
    spark = df.sparkSession
    order = [F.col(c) for c in order_by]
    local = Window.partitionBy("_part").orderBy(*order)
    parted = (
        df.repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.row_number().over(local))
    )
    parted.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = staged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("line_no"),
        *[c for c in df.columns],
    )


# --------------------------------------------------------------------------
# Cluster lines: v,member,member,...
# --------------------------------------------------------------------------


def write_cluster_lines(clusters: DataFrame, path: str) -> None:
    """Store clusters ``(v, members)`` as lines ``v,member,member,...``."""
    check_writable(clusters.select(F.col("v").cast("string").alias("v")), ["v"])
    members = F.array_join(F.transform("members", lambda m: m.cast("string")), ",")
    bad = clusters.where(F.exists("members", lambda m: _unwritable(m.cast("string")))).limit(1).collect()
    if bad:
        raise UnwritableValueError(f"cluster member cannot be written without quoting: {bad[0].asDict()!r}")
    clusters.select(F.concat_ws(",", F.col("v").cast("string"), members).alias("line")).write.mode(
        "errorifexists"
    ).text(path)


def read_cluster_lines(lines: DataFrame, key: str = "hash32", column: str = "line") -> DataFrame:
    """Clusters ``(v, members)`` from stored lines; the first field is ``v``
    and the rest, in order, the members.

    In ``hash32`` mode every field must be an integer, or the job fails with
    the line quoted; in ``name`` mode fields are name keys.
    """
    fields = F.transform(F.split(F.col(column), ",", -1), lambda f: trim_field(f))
    rows = lines.select(F.col(column).alias("_line"), fields.alias("_f"))
    if key == "hash32":
        typed = F.transform("_f", lambda f: parse_int64(f))
        rows = rows.select("_line", typed.alias("_f"))
        bad = F.exists("_f", lambda x: x.isNull()) | (F.size("_f") < 2)
    elif key == "name":
        bad = F.size("_f") < 2
    else:
        raise ValueError(f"key must be 'name' or 'hash32', got {key!r}")
    failure = F.raise_error(F.concat(F.lit("bad cluster line: "), F.col("_line")))
    checked = rows.where(F.when(bad, failure).otherwise(F.lit(True)))
    return checked.select(F.col("_f")[0].alias("v"), F.slice("_f", 2, F.size("_f") - 1).alias("members"))
