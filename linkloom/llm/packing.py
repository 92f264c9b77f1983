"""Packing of documents into fixed token windows by multiway differencing.

Whole windows are cut from long documents first. What is left of every
document is shared out by the Karmarkar-Karp differencing method: every piece
starts as a partial partition of its own, and the two partial partitions with
the largest spread are merged again and again, the fullest windows of one laid
on the emptiest of the other, until one near-equal partition is left. When its
fullest window exceeds the capacity, the pieces are shared over one window
more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from linkloom.llm.tokenize import encoder

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Share the pieces with these sizes over ``windows`` by Karmarkar-Karp
    differencing. Returns the piece numbers of each window."""
    left, right = list(range(len(sizes))), [-1] * len(sizes)
    heap: list[tuple] = [(-size, i, None, None) for i, size in enumerate(sizes)]
    heapq.heapify(heap)

    def opened(entry: tuple) -> tuple[np.ndarray, np.ndarray]:
        if entry[2] is not None:
            return entry[2], entry[3]
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], nodes[0] = -entry[0], entry[1]
        return sums, nodes

    while len(heap) > 1:
        first = heapq.heappop(heap)
        (sums, nodes), (more, others) = opened(first), opened(heap[0])
        more, others = more[::-1], others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        merged = np.maximum(nodes, others)
        merged[both] = np.arange(len(left), len(left) + len(both))
        left.extend(nodes[both].tolist())
        right.extend(others[both].tolist())
        sums = sums + more
        order = np.argsort(-sums, kind="stable")
        sums, merged = sums[order], merged[order]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), first[1], sums, merged))

    out: list[list[int]] = []
    for node in opened(heap[0])[1].tolist() if heap else []:
        pieces, open_nodes = [], [node] if node >= 0 else []
        while open_nodes:
            n = open_nodes.pop()
            if right[n] < 0:
                pieces.append(n)
            else:
                open_nodes += (left[n], right[n])
        out.append(sorted(pieces))
    return out


def near_equal_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows, found by differencing, that all hold
    ``capacity`` at most."""
    windows = -(-sum(sizes) // capacity)
    while True:
        shared = difference(sizes, windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in shared):
            return [w for w in shared if w]
        windows += 1


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, group_windows: int = 512
) -> DataFrame:
    """Pack every whole text of ``docs (doc_id, text)`` into sequences of at
    most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens`` (with the end id), ``sequence_id``,
    ``offset`` in the sequence and the piece's ``ids`` as little-endian
    unsigned 32-bit integers.

    Tasks pack what they read, without a shuffle, in groups of about
    ``group_windows`` sequences, which bounds their memory. A NULL or empty
    text is a document of its end id alone, repeated rows are packed each for
    itself, a NULL ``doc_id`` is kept, other columns are ignored, and an empty
    table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        end = np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 32
        rest: list[tuple] = []
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text) + end
                tokens = len(ids) // 4
                whole = tokens - tokens % capacity
                cut = [(doc_id, s, capacity, tokens, ids[4 * s : 4 * (s + capacity)]) for s in range(0, whole, capacity)]
                if cut:
                    yield _sequences([[piece] for piece in cut], next_id)
                    next_id += len(cut)
                if tokens > whole:
                    rest.append((doc_id, whole, tokens - whole, tokens, ids[4 * whole :]))
                    waiting += tokens - whole
                if waiting >= group_windows * capacity:
                    packed = _packed(rest, capacity)
                    yield _sequences(packed, next_id)
                    next_id += len(packed)
                    rest, waiting = [], 0
        if rest:
            yield _sequences(_packed(rest, capacity), next_id)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _filler(pieces: list[tuple]) -> list[tuple]:
    """The pieces, with about one token in thirty cut into ever smaller ones.
    Differencing ends on those, and so the windows come out nearly equal."""
    pieces = sorted(pieces, key=lambda p: -p[2])
    wanted = sum(p[2] for p in pieces) // 30
    small: list[tuple] = []
    while pieces and wanted > 0:
        doc_id, start, length, tokens, ids = pieces.pop(len(pieces) // 2)
        wanted -= length
        while length > 0:
            n = length if length <= 16 else -(-length // 4)
            small.append((doc_id, start, n, tokens, ids[: 4 * n]))
            start, length, ids = start + n, length - n, ids[4 * n :]
    return pieces + small


def _packed(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    pieces = _filler(pieces)
    return [[pieces[i] for i in w] for w in near_equal_windows([p[2] for p in pieces], capacity)]


def _sequences(sequences: list[list[tuple]], first_id: int) -> pa.RecordBatch:
    rows = []
    for number, pieces in enumerate(sequences):
        offset = 0
        for doc_id, start, length, tokens, ids in pieces:
            rows.append((doc_id, start, length, tokens, first_id + number, offset, ids))
            offset += length
    names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    columns = list(zip(*rows, strict=True))
    arrays = [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, names=[*names, "ids"])
