"""Flat token-id files with 64-bit document offsets.

A token folder holds, for each part, three flat little-endian files:

* ``<part>.ids``: the token ids of its documents end to end, unsigned 16-bit
  when the vocabulary fits and unsigned 32-bit otherwise;
* ``<part>.offsets``: unsigned 64-bit token offsets, one more than documents;
* ``<part>.docs``: signed 64-bit document ids (the smallest value for NULL);

and ``index``, a Parquet table with one row per part. Parts follow ascending
``doc_id``. A prefix sum over the parts' token counts gives each part its base
in the whole corpus, so a reader can map any range of any part into memory.

Each task attempt writes files of its own name and the index lists only those
of committed tasks, so a lost executor or a repeated task never leaves a
half-written part in the corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches
from linkloom.llm.tokenize import encoder
from linkloom.sources import storage

NULL_ID = -(2**63)
INDEX_SCHEMA = "part int, name string, id_bytes int, n_docs bigint, n_tokens bigint"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text of ``docs (doc_id, text)`` into ``folder``,
    which must not exist yet.

    Each document ends with ``end_id``. A NULL text is an empty one, rows with
    a repeated ``doc_id`` follow each other in text order, and an empty table
    gives an index without rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = _qualified(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        wide = max(encode.tokenizer.get_vocab_size(), end_id + 1) > 2**16
        end = np.array([end_id], "<u4")
        fs, root = pafs.FileSystem.from_uri(target)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        offsets, doc_ids, total = [0], [], 0
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = np.concatenate([np.frombuffer(encode.encode(text), "<u4"), end])
                    out.write(ids.astype("<u4" if wide else "<u2").tobytes())
                    total += len(ids)
                    offsets.append(total)
                    doc_ids.append(NULL_ID if doc_id is None else doc_id)
        for kind, values in (("offsets", np.array(offsets, "<u8")), ("docs", np.array(doc_ids, "<i8"))):
            with fs.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(values.tobytes())
        if doc_ids:
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "name": [name],
                    "id_bytes": pa.array([4 if wide else 2], pa.int32()),
                    "n_docs": [len(doc_ids)],
                    "n_tokens": [total],
                }
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def token_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a token folder with each part's first token in the whole
    corpus as ``base``. One row per part, so the running sum is small."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.parquet(f"{folder}/index")
    return index.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over its ids as little-endian unsigned 32-bit integers. Every part is read
    by one task through memory-mapped files.
    """
    source = _qualified(spark, folder)

    def documents(names, widths, bases):
        fs, root = pafs.FileSystem.from_uri(source)
        for name, width, base in zip(names, widths, bases, strict=True):
            ids = _mapped(fs, f"{root}/{name}.ids", f"<u{width}")
            offsets = _mapped(fs, f"{root}/{name}.offsets", "<u8")
            doc_ids = _mapped(fs, f"{root}/{name}.docs", "<i8")
            for i, doc_id in enumerate(doc_ids.tolist()):
                start, end = int(offsets[i]), int(offsets[i + 1])
                crc = zlib.crc32(ids[start:end].astype("<u4").tobytes())
                yield None if doc_id == NULL_ID else doc_id, base + start, end - start, crc

    parts = token_parts(spark, folder)
    spread = parts.repartition(max(1, spark.read.parquet(f"{folder}/index").count()), "part")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(spread, schema, documents, "name", "id_bytes", "base")


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme, as Arrow's file systems expect it."""
    fs, path = storage._fs_and_path(spark, folder)
    uri = str(fs.makeQualified(path).toString())
    return "file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri


def _mapped(fs: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the file system
    allows it, read whole otherwise."""
    if isinstance(fs, pafs.LocalFileSystem):
        with pa.memory_map(path) as source:
            return np.frombuffer(source.read_buffer(), kind)
    with fs.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)
