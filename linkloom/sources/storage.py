"""Shared-storage helpers for jobs that keep state between Spark jobs.

Iterative and incremental jobs write each completed step as a table under a
state folder, so a stopped run resumes from the last completed step and a
lost executor never loses work. The folder must be on storage every node
can reach; by default it lives under the session's ``spark.checkpoint.dir``.
All file-system calls go through Hadoop's ``FileSystem``, so any scheme the
cluster supports works (HDFS, object stores, local paths in tests).
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

#: Bytes that one step of a file copy holds in memory.
COPY_BYTES = 8 * 2**20


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (its commit marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path exists and is a folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under a folder."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def file_stamps(df: DataFrame) -> dict[str, str]:
    """The files that ``df`` reads, each with its size and change time, as the
    executors see them while scanning; files without rows are left out."""
    files = df.select("_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    return {path: f"{size}/{changed}" for path, size, changed in files.distinct().collect()}


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, in any order. Row counts and sums
    of row hashes are compared, so repeated rows count."""
    if [t for _, t in a.dtypes] != [t for _, t in b.dtypes]:
        return False

    def content(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))).first()

    return content(a) == content(b)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` under ``path`` and read it back, so that several steps of a
    job share it. A table that an earlier run completed there is used again if it
    holds what ``df`` gives now, and refused otherwise: a state folder never
    answers for other data, keys or filters than those it was made from."""
    spark = df.sparkSession
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    stored = spark.read.parquet(path)
    if not same_rows(stored, df):
        raise ValueError(f"{path} holds the state of another input; use a new state folder")
    return stored


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, by which tasks on any node can open it."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def open_in_task(uri: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a qualified path and the path within it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def join_parts(spark: SparkSession, folder: str) -> str:
    """Copy the part files of ``folder`` end to end, in the order of their
    numbers, into one new file there, and return its name.

    One task copies them in small steps, so neither the driver nor the task ever
    holds a part. Every attempt writes a file of its own name.
    """
    source = qualified(spark, folder)

    def copy(_):
        fs, root = open_in_task(source)
        files = fs.get_file_info(pafs.FileSelector(root))
        parts = [f for f in files if f.base_name.startswith("part-")]
        name = f"joined-{uuid.uuid4().hex}"
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            for part in sorted(parts, key=lambda f: int(f.base_name.split("-")[1])):
                with fs.open_input_stream(part.path, compression=None) as data:
                    while piece := data.read(COPY_BYTES):
                        out.write(piece)
        yield pa.RecordBatch.from_pydict({"name": [name]})

    return spark.range(0, 1, 1, 1).mapInArrow(copy, "name string").collect()[0]["name"]


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty if it is absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing an older one."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small marker file, or None when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared state folder: set spark.checkpoint.dir or pass state_dir explicitly"
        )
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named state folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/linkloom/{purpose}-{uuid.uuid4().hex}"
