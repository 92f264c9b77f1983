"""Ranked lexical search with pair-bound MaxScore.

``build_index`` turns documents into blocks of inverted lists, one row per block,
so the index is an ordinary table that any number of searches read. ``search`` ranks
every document for each item of a query table and returns the best ``k``.

A block is searched item by item. Each term has a list of documents with the
score that it adds there (its impact). MaxScore leaves out the lists whose greatest
impacts together cannot lift a document into the best ``k``: documents that occur only
there are never looked at. Independent maxima overstate what two terms add,
because few documents hold both at their best. So for pairs of an item's terms the
lists are intersected once per block and the greatest joint impact is stored; a pair
then counts with that, or with either term alone, whichever is more. The same bounds
end the lookups for a document as soon as it cannot reach the best ``k`` any more.

Scores are whole numbers (see ``_weight`` and ``_impacts``), so results are equal on
every cluster. Items are searched in blocks of ``item_block`` rows; only one such block,
never the documents, is sent to the tasks at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, stored

#: ASCII characters that are neither letters nor digits separate terms; A to Z become lower case.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)

#: Bounds of an index block: documents, and pairs of a document and a term.
BLOCK_DOCS = 8192
BLOCK_POSTINGS = 2_000_000

INDEX_SCHEMA = "terms array<bigint>, df array<int>, rows binary, counts binary, doc_ids array<bigint>, lengths array<bigint>"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split() if text else []


def _term_id(term: bytes) -> int:
    return xxhash.xxh3_64_intdigest(term) - (1 << 63)


def build_index(docs: DataFrame) -> DataFrame:
    """Index ``docs (doc_id, text)``: a stored table of inverted blocks.

    Documents without terms are left out, as are rows without a ``doc_id``. Rows
    that share a ``doc_id`` are documents of their own. Other columns are ignored.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block.add(doc_id, terms_of(text))
                if len(block.doc_ids) >= BLOCK_DOCS or block.postings >= BLOCK_POSTINGS:
                    yield block.inverted()
                    block = _Block()
        if block.doc_ids:
            yield block.inverted()

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    return stored(rows.mapInArrow(blocks, INDEX_SCHEMA), "search-index")


class _Block:
    """Documents on their way into one block of the index."""

    def __init__(self) -> None:
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.ids: dict[bytes, int] = {}
        self.terms: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.postings = 0

    def add(self, doc_id: int, terms: list[bytes]) -> None:
        if not terms:
            return
        ids = self.ids
        numbers = np.fromiter((ids.setdefault(t, len(ids)) for t in terms), np.int32, len(terms))
        distinct, counts = np.unique(numbers, return_counts=True)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(terms))
        self.terms.append(distinct)
        self.counts.append(counts.astype(np.int32))
        self.postings += len(distinct)

    def inverted(self) -> pa.RecordBatch:
        """The block as one row: sorted terms, how many documents hold each, and
        their rows and counts one list after the other."""
        hashes = np.fromiter(map(_term_id, self.ids), np.int64, len(self.ids))
        by_hash = np.argsort(hashes)
        place = np.empty(len(by_hash), np.int32)
        place[by_hash] = np.arange(len(by_hash), dtype=np.int32)
        terms = place[np.concatenate(self.terms)]
        rows = np.repeat(np.arange(len(self.terms), dtype=np.int32), [len(t) for t in self.terms])
        order = np.argsort(terms, kind="stable")
        values = (
            hashes[by_hash],
            np.bincount(terms, minlength=len(hashes)).astype(np.int32),
            rows[order].tobytes(),
            np.concatenate(self.counts)[order].tobytes(),
            np.array(self.doc_ids, np.int64),
            np.array(self.lengths, np.int64),
        )
        types = (pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        names = ("terms", "df", "rows", "counts", "doc_ids", "lengths")
        return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(values, types, strict=True)], names=names)


def _weight(n_docs: int) -> Column:
    """The weight of a term that ``df`` of ``n_docs`` documents hold."""
    return F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("bigint")


def _impacts(counts: np.ndarray, norms: np.ndarray, weight: int) -> np.ndarray:
    """What a term adds to the scores of documents that hold it ``counts`` times."""
    counts = counts.astype(np.int64)
    return weight * (1_000_000_000 * counts // (1000 * counts + 12 * norms))


class _Lists:
    """The inverted lists of one block with their impacts and bounds."""

    def __init__(self, row: dict, weights: dict[int, int], n_docs: int, n_terms: int) -> None:
        terms, df, self.doc_ids, lengths = (row[c].values.to_numpy() for c in ("terms", "df", "doc_ids", "lengths"))
        rows, counts = (np.frombuffer(row[c].as_buffer(), np.int32) for c in ("rows", "counts"))
        norms = 75 + 25 * lengths * n_docs // n_terms
        ends = np.cumsum(df)
        wanted = np.fromiter(weights, np.int64, len(weights))
        places = np.searchsorted(terms, wanted)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.most: dict[int, int] = {}
        for term, place in zip(wanted.tolist(), places.tolist(), strict=True):
            if place < len(terms) and terms[place] == term:
                span = slice(ends[place - 1] if place else 0, ends[place])
                held_by = rows[span]
                impacts = _impacts(counts[span], norms[held_by], weights[term])
                self.lists[term] = held_by, impacts
                self.most[term] = int(impacts.max())
        self.joint: dict[tuple[int, int, int, int], int] = {}

    def pair_bound(self, a: int, b: int, times_a: int, times_b: int) -> int:
        """The most that two terms add together to one document."""
        key = (a, b, times_a, times_b)
        if key not in self.joint:
            (rows_a, impacts_a), (rows_b, impacts_b) = self.lists[a], self.lists[b]
            _, at_a, at_b = np.intersect1d(rows_a, rows_b, assume_unique=True, return_indices=True)
            both = times_a * impacts_a[at_a] + times_b * impacts_b[at_b]
            self.joint[key] = max(times_a * self.most[a], times_b * self.most[b], int(both.max()) if len(both) else 0)
        return self.joint[key]


def _search_block(lists: _Lists, terms: dict[int, int], floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of all documents of a block that reach ``floor``.

    ``terms`` holds the item's terms with their repeats."""
    by_bound = sorted((t for t in terms if lists.most.get(t)), key=lambda t: (terms[t] * lists.most[t], t))
    # bounds[i]: the most that the first i terms add together, neighbours counted as pairs.
    bounds = [0]
    for i, term in enumerate(by_bound):
        bound = bounds[i] + terms[term] * lists.most[term]
        if bound >= floor and i:
            before = by_bound[i - 1]
            bound = bounds[i - 1] + lists.pair_bound(before, term, terms[before], terms[term])
        if bound >= floor:
            break
        bounds.append(bound)
    skipped = len(bounds) - 1
    scores = np.zeros(len(lists.doc_ids), np.int64)
    for term in by_bound[skipped:]:
        rows, impacts = lists.lists[term]
        scores[rows] += terms[term] * impacts
    found = np.flatnonzero(scores)
    for i in range(skipped, 0, -1):
        found = found[scores[found] + bounds[i] >= floor]
        if not len(found):
            break
        rows, impacts = lists.lists[by_bound[i - 1]]
        at = np.minimum(np.searchsorted(rows, found), len(rows) - 1)
        scores[found] += np.where(rows[at] == found, terms[by_bound[i - 1]] * impacts[at], 0)
    found = found[scores[found] >= floor]
    return found, scores[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _item_terms(items: DataFrame) -> DataFrame:
    """Rows ``(item_id, term, times)`` of an item table."""

    def counted(item_ids, texts):
        for item_id, text in zip(item_ids, texts, strict=True):
            times: dict[int, int] = defaultdict(int)
            for term in terms_of(text):
                times[_term_id(term)] += 1
            yield from ((item_id, term, n) for term, n in times.items())

    known = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    return map_batches(known, "item_id bigint, term bigint, times bigint", counted, "item_id", "text")


def search(index: DataFrame, items: DataFrame, k: int = 20, item_block: int = 2000) -> DataFrame:
    """The ``k`` best documents of ``index`` for each of ``items (item_id, text)``.

    Rows ``(item_id, rank, doc_id, score)`` for scores above 0, equal scores by
    ascending ``doc_id``. Items with a NULL or empty text find nothing; rows that
    share an ``item_id`` are one item with the terms of all. An empty index or item table
    gives no rows.
    """
    spark = index.sparkSession
    size = index.select(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)))
    n_docs, n_terms = (int(x or 0) for x in size.first())
    terms = stored(_item_terms(items).groupBy("item_id", "term").agg(F.sum("times").alias("times")), "search-items")
    in_blocks = index.select(F.explode(F.arrays_zip("terms", "df")).alias("t")).select("t.terms", "t.df")
    df = (
        in_blocks.join(terms.select(F.col("term").alias("terms")).distinct(), "terms")
        .groupBy("terms")
        .agg(F.sum("df").alias("df"))
        .select(F.col("terms").alias("term"), _weight(n_docs).alias("weight"))
    )
    weighted = stored(
        terms.join(df, "term")
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("term", "times", "weight")).alias("terms")),
        "search-weights",
    )
    results = []
    rows = weighted.toLocalIterator()
    while block := list(islice(rows, item_block)):
        results.append(stored(_search_items(index, block, n_docs, n_terms, k), "search-results"))
    if not results:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, results)


def _search_items(index: DataFrame, items: list, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Search one block of items: the best ``k`` of every task, then of all."""
    queries = {item["item_id"]: {t["term"]: t["times"] for t in item["terms"]} for item in items}
    weights = {t["term"]: t["weight"] for item in items for t in item["terms"]}
    nothing = np.zeros(0, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = dict.fromkeys(queries, (nothing, nothing))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lists = _Lists(row, weights, n_docs, n_terms)
                for item_id, terms in queries.items():
                    ids, scores = best[item_id]
                    floor = int(scores[-1]) if len(scores) == k else 1
                    rows, found = _search_block(lists, terms, floor)
                    if len(rows):
                        best[item_id] = _best(
                            np.concatenate([ids, lists.doc_ids[rows]]), np.concatenate([scores, found]), k
                        )
        for item_id, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_pydict({"item_id": np.full(len(ids), item_id), "doc_id": ids, "score": scores})

    found = index.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")
    ranking = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score"
    )
