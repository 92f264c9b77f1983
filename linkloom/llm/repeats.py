"""Removal of word windows that repeat across the corpus, by doubling.

A window can only repeat if its halves do. So windows of half the length are
looked at first, and only where one of them repeats are windows of twice that
length formed and compared. The half-length level needs few windows: of every
full window, the half-length one with the smallest hash stands for it, and
equal windows have equal representatives.

Both levels are keyed aggregations with map-side combining, so a passage that
millions of documents share costs one row per task. Documents learn what is
unique and what comes first; no repeated window is ever joined to its copies.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, map_flat, window_hashes, word_hashes, words_of


def _representatives(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the half-length windows, and for every full window the
    position of the one that stands for it."""
    half = window_hashes(hashes, length // 2)
    n = len(hashes) - length + 1
    if n <= 0:
        return half, np.zeros(0, np.int64)
    inside = np.lib.stride_tricks.sliding_window_view(half, length - length // 2 + 1)
    return half, inside.argmin(axis=1) + np.arange(n)


def _candidates(words: list[bytes], length: int, unique) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and starts of full windows whose representative repeats."""
    hashes = word_hashes(words)
    _, chosen = _representatives(hashes, length)
    single = np.zeros(len(hashes) + 1, bool)
    if unique is not None:
        single[np.asarray(unique, np.int64)] = True
    return hashes, np.flatnonzero(~single[chosen])


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove from ``docs (doc_id, text)`` every word covered by a window of
    ``length`` consecutive words that also starts earlier: in a document with a
    smaller ``doc_id``, or before it in the same one.

    One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the remaining words joined by single spaces. Words are runs without ASCII
    white space. A NULL text has none. Rows that share a ``doc_id`` count as
    copies of one document, rows without one as a document before all others.
    Other columns are ignored.
    """
    lowest = F.lit(-(2**63)).cast("bigint")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), lowest).alias("doc_id"), "text")

    def halves(doc_ids, rows):
        for doc_id, text in zip(doc_ids, rows, strict=True):
            words = words_of(text)
            if len(words) >= length:
                hashes, chosen = _representatives(word_hashes(words), length)
                at = np.unique(chosen)
                yield doc_id, at, hashes[at]

    level = map_flat(texts, "doc_id bigint, at int, hash bigint", halves, "doc_id", "text")
    unique = (
        level.groupBy("hash")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("at").alias("at"))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("unique"))
    )
    marked = texts.join(unique.hint("shuffle_hash"), "doc_id", "left")

    def doubled(doc_ids, rows, uniques):
        for doc_id, text, alone in zip(doc_ids, rows, uniques, strict=True):
            words = words_of(text)
            if len(words) >= length:
                hashes, at = _candidates(words, length, alone)
                yield doc_id, at, window_hashes(hashes, length)[at] if len(at) else hashes[:0]

    windows = map_flat(marked, "doc_id bigint, at int, hash bigint", doubled, "doc_id", "text", "unique")
    firsts = (
        windows.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "at")).alias("first"))
        .groupBy("first.doc_id")
        .agg(F.collect_list("first.at").alias("firsts"))
    )

    def kept(doc_ids, rows, uniques, firsts_of):
        for doc_id, text, alone, first in zip(doc_ids, rows, uniques, firsts_of, strict=True):
            words = words_of(text)
            n_words = len(words)
            if n_words >= length:
                _, at = _candidates(words, length, alone)
                if first is not None:
                    at = np.setdiff1d(at, np.asarray(first, np.int64), assume_unique=True)
                if len(at):
                    change = np.bincount(at, minlength=n_words + 1) - np.bincount(at + length, minlength=n_words + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:n_words] == 0).tolist()]
            text = b" ".join(words).decode("utf-8", "surrogatepass")
            yield None if doc_id == -(2**63) else doc_id, n_words, n_words - len(words), text

    return map_batches(
        marked.join(firsts.hint("shuffle_hash"), "doc_id", "left"),
        "doc_id bigint, n_words bigint, n_removed bigint, kept string",
        kept,
        "doc_id",
        "text",
        "unique",
        "firsts",
    )
