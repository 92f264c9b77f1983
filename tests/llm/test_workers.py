"""What document operators hold in the memory of a worker process."""

from __future__ import annotations

import pyarrow as pa

from linkloom.llm import common


def test_a_large_batch_is_copied_piece_by_piece():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2500), "text": [None] + ["made up"] * 2499})
    pieces = list(common.columns_of(iter([batch])))
    assert [len(ids) for ids, _ in pieces] == [1000, 1000, 500]
    assert [i for ids, _ in pieces for i in ids] == list(range(2500))
    assert pieces[0][1][:2] == [None, "made up"]


def test_a_worker_forgets_what_earlier_operators_left(spark):
    docs = spark.range(1).coalesce(1)

    def leave(batches):
        common.worker_memory()["encoder"] = "left behind"
        yield from batches

    def remembered(ids):
        for _ in ids:
            yield (len(common.worker_memory()),)

    both = common.map_batches(docs.mapInArrow(leave, "id bigint"), "n int", remembered, "id")
    assert docs.mapInArrow(leave, "id bigint").count() == 1
    assert [r["n"] for r in common.map_batches(docs, "n int", remembered, "id").collect()] == [0]
    assert [r["n"] for r in both.collect()] == [0]
