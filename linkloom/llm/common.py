"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources import storage

#: Java regular expression of the white space that separates words.
SPACE = r"[\x20\x09-\x0D]+"

#: Rows of an Arrow batch that are Python objects at a time.
ROWS_AT_ONCE = 1000

#: What an operator keeps in a worker process from one task to the next.
_WORKER_MEMORY: dict = {}


def worker_memory() -> dict:
    """What this worker process remembers between tasks of one operator."""
    return _WORKER_MEMORY


def forget() -> None:
    """Free what earlier operators left in this worker process, as Spark hands
    its workers on from job to job."""
    _WORKER_MEMORY.clear()


def columns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns of Arrow batches as Python lists of at most ``ROWS_AT_ONCE``
    rows, so that a batch of long texts is never copied whole."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield [column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it
    back: cuts the lineage, survives lost executors, and lets adaptive
    execution split skewed joins against what was an aggregate."""
    path = storage.new_state_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_for_now(df: DataFrame, purpose: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``stored``, with a function that removes the table again once all
    that was made from it is stored itself."""
    spark, path = df.sparkSession, storage.new_state_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    fs, folder = storage._fs_and_path(spark, path)
    return spark.read.parquet(path), lambda: fs.delete(folder, True)


def computed_once(column: Column) -> Column:
    """A costly column that Spark must not copy into the filters and lambdas
    above it, where it would be computed again for every use. A condition that
    depends on the row's place holds it where it stands."""
    return F.when(F.monotonically_increasing_id() >= 0, column)


def map_batches(df: DataFrame, schema: str, rows: Callable[..., Iterator[tuple]], *columns: str) -> DataFrame:
    """Apply ``rows`` to the named columns of every Arrow batch.

    ``rows`` gets one Python list per column and yields tuples of ``schema``;
    they are sent on in small batches, so memory stays bounded.
    """
    spark = df.sparkSession
    out_schema = _arrow_schema(spark, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for values in columns_of(batches):
            pending: list[tuple] = []
            for row in rows(*values):
                pending.append(row)
                if len(pending) >= 1000:
                    yield _batch(pending, out_schema)
                    pending = []
            if pending:
                yield _batch(pending, out_schema)

    return df.select(*columns).mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema
    )


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: maximal runs without U+0020 and U+0009
    to U+000D, which is how ``bytes.split`` separates. NULL has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, as unsigned integers."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer, so that sums of hashes can be hashed again."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined_windows(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Hashes of windows made of two shorter windows laid end to end."""
    return mix(head * np.uint64(0x9E3779B97F4A7C15) + tail)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every window of ``length`` consecutive words, by doubling."""
    if len(hashes) < length:
        return hashes[:0]
    if length == 1:
        return mix(hashes)
    half = length // 2
    part = window_hashes(hashes, half)
    both = joined_windows(part[: len(part) - half], part[half:])
    if length % 2 == 0:
        return both
    return joined_windows(both[: len(hashes) - length + 1], mix(hashes[length - 1 :]))


def flat_batch(schema: pa.Schema, parts: list[tuple]) -> pa.RecordBatch | None:
    """One Arrow batch from per-document columns: each part holds a value or
    an array for every column, all arrays of a part being equally long."""
    parts = [p for p in parts if len(p[-1])]
    if not parts:
        return None
    columns = []
    for i, field in enumerate(schema):
        pieces = [p[i] if isinstance(p[i], np.ndarray) else np.full(len(p[-1]), p[i], np.int64) for p in parts]
        values = np.concatenate(pieces)
        columns.append(pa.array(values.view(np.int64) if values.dtype == np.uint64 else values).cast(field.type))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def map_flat(df: DataFrame, schema: str, parts: Callable[..., Iterator[tuple]], *columns: str) -> DataFrame:
    """Like ``map_batches`` for integer tables with many rows per document:
    ``parts`` yields one tuple of columns per document, the last an array."""
    out_schema = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for values in columns_of(batches):
            pending, size = [], 0
            for part in parts(*values):
                pending.append(part)
                size += len(part[-1])
                if size >= 200_000:
                    yield flat_batch(out_schema, pending)
                    pending, size = [], 0
            if size:
                yield flat_batch(out_schema, pending)

    return df.select(*columns).mapInArrow(run, schema)
