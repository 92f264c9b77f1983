"""A table kept as one stored version per merged batch.

Incremental jobs merge batches into a stored table in a fixed order. Each
merged batch produces a new version folder ``v-<seq>-<batch>`` under the
table's folder, committed by Spark's ``_SUCCESS`` marker, so:

* the table after every batch is kept;
* merging a batch that already has a committed version changes nothing;
* after a stop, the next run finds the last committed version and goes on
  with the first batch that has none.

The folder must be on shared storage; versions are plain Parquet tables.

Writing the whole table for every batch costs more the longer the table lives. A
table whose merge is associative can therefore be given that merge as ``fold``.
A batch is then stored as a delta ``d-<seq>-<batch>`` of its own merged rows, and reading
folds the deltas since the last whole version into it. Once the deltas are as large
as that version, the next batch writes a whole one, so deltas at most double what
a read takes in and every row is rewritten only as often as the table doubles.

A table merged by key can be kept bucketed on that key. Each version is then
also an external bucketed table in the session catalog over its own folder,
and each batch is handed to the merge hash-partitioned on the key into the
same number of partitions. The stored table is read already partitioned
like the batch, so a merge shuffles only the batch, never the stored table.
The bucket count is fixed by the first version (default
``spark.sql.shuffle.partitions``) and recorded in the folder; a resumed run
registers the stored versions again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import storage

BUCKETS_MARKER = "_BUCKETS"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class VersionedTable:
    """Versions of one table under ``path``, optionally bucketed on
    ``bucket_key`` into ``buckets`` buckets, and stored as deltas if ``fold``
    merges rows into the table or, given None, with each other."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_key: str | None = None,
        buckets: int | None = None,
        fold: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket_key = bucket_key
        self.buckets = buckets
        self.fold = fold
        self._fixed_buckets: int | None = None

    def _bucket_count(self) -> int:
        if self._fixed_buckets is None:
            recorded = storage.read_text(self.spark, f"{self.path}/{BUCKETS_MARKER}")
            if recorded is None:
                recorded = str(self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions")))
                storage.write_text(self.spark, f"{self.path}/{BUCKETS_MARKER}", recorded)
            self._fixed_buckets = int(recorded)
        return self._fixed_buckets

    @staticmethod
    def _table_name(folder: str) -> str:
        return "versioned_" + hashlib.sha1(folder.encode("utf-8")).hexdigest()[:20]

    def _open(self, folder: str) -> DataFrame:
        if self.bucket_key is None:
            return self.spark.read.parquet(folder)
        name = self._table_name(folder)
        if not self.spark.catalog.tableExists(name):
            schema = self.spark.read.parquet(folder).schema
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                f"CLUSTERED BY ({self.bucket_key}) INTO {self._bucket_count()} BUCKETS "
                f"LOCATION {_sql_text(folder)}"
            )
        return self.spark.table(name)

    def _write(self, df: DataFrame, folder: str) -> None:
        if self.bucket_key is None:
            df.write.mode("overwrite").parquet(folder)
            return
        name = self._table_name(folder)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        (
            df.write.bucketBy(self._bucket_count(), self.bucket_key)
            .option("path", folder)
            .mode("overwrite")
            .format("parquet")
            .saveAsTable(name)
        )

    def _versions(self) -> list[tuple[int, str, str]]:
        found = []
        for name in storage.list_children(self.spark, self.path):
            if not name.startswith(("v-", "d-")):
                continue
            seq, batch = name[2:].split("-", 1)
            full = f"{self.path}/{name}"
            if storage.is_complete(self.spark, full):
                found.append((int(seq), batch, full))
        return sorted(found)

    def merged_batches(self) -> list[str]:
        """Ids of the batches with a committed version, in merge order."""
        return [batch for _, batch, _ in self._versions()]

    def _since_whole(self, versions: list[tuple[int, str, str]]) -> list[str]:
        """Folders of the last whole version and of the deltas after it."""
        folders = [folder for _, _, folder in versions]
        whole = max(i for i, folder in enumerate(folders) if folder.startswith(f"{self.path}/v-"))
        return folders[whole:]

    def _read(self, versions: list[tuple[int, str, str]]) -> DataFrame | None:
        if not versions:
            return None
        whole, *deltas = map(self._open, self._since_whole(versions))
        if not deltas:
            return whole
        if self.fold is None:
            raise ValueError(f"{self.path} holds deltas; open it with the merge that they were written with")
        if self.bucket_key is not None:
            # Spark lines up the buckets of united tables only if one of them arrives as rows, not as columnar batches.
            deltas[0] = self.fold(None, deltas[0])
        return self.fold(whole, reduce(DataFrame.unionByName, deltas))

    def rows(self) -> DataFrame | None:
        """All rows that ``current`` merges, as they are stored, or None before the first batch."""
        versions = self._versions()
        return reduce(DataFrame.unionByName, map(self._open, self._since_whole(versions))) if versions else None

    def current(self) -> DataFrame | None:
        """The table after the last merged batch, or None before the first."""
        return self._read(self._versions())

    def after(self, batch_id: str) -> DataFrame:
        """The table as it was after a merged batch."""
        versions = self._versions()
        last = [batch for _, batch, _ in versions].index(batch_id)
        return self._read(versions[: last + 1])

    def _takes_delta(self, versions: list[tuple[int, str, str]]) -> bool:
        if self.fold is None or not versions:
            return False
        whole, *deltas = (storage.folder_size(self.spark, folder) for folder in self._since_whole(versions))
        return sum(deltas) < whole

    def merge(self, batch_id: str, batch: Callable[[], DataFrame], combine: Callable | None = None) -> DataFrame:
        """Merge one batch unless it is already merged; return the table.

        ``combine(current_or_None, batch_df)`` returns the new table (default
        ``fold``). For a bucketed table ``batch_df`` is hash-partitioned on the bucket
        key into the bucket count.
        """
        if "-" in batch_id or "/" in batch_id:
            raise ValueError(f"batch id must not contain '-' or '/': {batch_id!r}")
        versions = self._versions()
        if any(b == batch_id for _, b, _ in versions):
            return self.current()
        seq = versions[-1][0] + 1 if versions else 0
        rows = batch()
        if self.bucket_key is not None:
            rows = rows.repartition(self._bucket_count(), self.bucket_key)
        if combine is None and self._takes_delta(versions):
            self._write(self.fold(None, rows), f"{self.path}/d-{seq:05d}-{batch_id}")
        else:
            self._write((combine or self.fold)(self._read(versions), rows), f"{self.path}/v-{seq:05d}-{batch_id}")
        return self.current()
