"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over consecutive words: the words at its positions are
hashed together and the others are ignored, so a copied passage still meets its
benchmark item when some of its words were replaced. Every position of every
document is probed against the hashed items, and each hit is verified by
comparing the words of the whole aligned overlap.

The benchmark is the small side. It is split into blocks of bounded size, each
of which is broadcast, so documents are neither shuffled nor cut whatever the
size of the benchmark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import computed_once

#: Word offsets that each seed compares. Together they find every passage with
#: 12 equal words or more, four in five of the passage.
SEEDS = (
    (0, 1, 2, 4, 9, 10, 11),
    (0, 1, 2, 5, 6, 8, 9),
    (0, 1, 3, 5, 6, 7, 8),
    (0, 1, 2, 4, 5, 6),
    (0, 1, 2, 4, 5, 7),
)

#: Seed hashes of benchmark items that one broadcast may hold.
BLOCK_ROWS = 500_000


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    spaced = F.btrim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return computed_once(F.split(spaced, " ", -1))


def _seeded(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per seed and word position of ``words``: ``at`` and ``hash``."""
    span = min(seed[-1] for seed in SEEDS)
    starts = rows.where(F.size("words") > span).select(
        *keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - span - 1)).alias("at")
    )
    hashes = F.array(
        *(
            F.when(
                F.size("words") > F.col("at") + seed[-1],
                F.xxhash64(F.lit(n), *(F.get("words", F.col("at") + i) for i in seed)),
            )
            for n, seed in enumerate(SEEDS)
        )
    )
    return starts.select(*keep, "words", "at", F.explode(hashes).alias("hash")).where("hash IS NOT NULL")


def _equal_places(a: Column, b: Column) -> Column:
    """Places at which two aligned word lists agree."""
    places = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.filter(F.transform(places, lambda same, i: F.when(same, i)), lambda i: i.isNotNull())


def _best_passage(equal: Column) -> Column:
    """The passage with the most equal words among those in which four words in
    five or more agree, given the places of all equal words: its ``matched``,
    its ``length`` and the negative of its first place, ``before``.

    Equal words number k and m, at the places p and q, bound such a passage if
    5k - 4p <= 5m - 4q + 1. With all starts and ends sorted by these values, the
    best start for an end is the earliest one before it.
    """

    def bounds(is_end: bool) -> Column:
        return F.transform(
            equal,
            lambda at, nth: F.struct(
                (5 * nth - 4 * at + int(is_end)).alias("key"), F.lit(is_end).alias("is_end"), nth.alias("nth"), at.alias("at")
            ),
        )

    def passage(matched: Column, length: Column, before: Column) -> Column:
        return F.struct(matched.alias("matched"), length.alias("length"), before.alias("before"))

    def step(s: Column, bound: Column) -> Column:
        start = F.struct(bound["nth"].alias("nth"), bound["at"].alias("at"))
        first = s["first"]
        found = passage(bound["nth"] - first["nth"] + 1, bound["at"] - first["at"] + 1, -first["at"])
        return F.struct(
            F.when(bound["is_end"], first).otherwise(F.least(first, start)).alias("first"),
            F.when(bound["is_end"], F.greatest(s["best"], found)).otherwise(s["best"]).alias("best"),
        )

    last = F.lit(2**31 - 1)
    zero = F.struct(
        F.struct(last.alias("nth"), last.alias("at")).alias("first"), passage(F.lit(0), F.lit(0), F.lit(0)).alias("best")
    )
    return F.aggregate(F.sort_array(F.concat(bounds(False), bounds(True))), zero, step, lambda s: s["best"])


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """Overlaps of ``docs (doc_id, text)`` with ``benchmark (item_id, text)``.

    One row per document and item that share a passage with at least
    ``min_words`` equal words, four in five of the passage or more:
    ``doc_id``, ``item_id``, ``matched`` and ``length`` of the longest such
    passage, by equal words, and its ``position`` in the document's words. Clean documents give
    no row.

    Words are lower-cased runs of letters and digits. Items with equal words
    are reported under their smallest ``item_id``; items and texts that are
    NULL or shorter than ``min_words`` match nothing. Repeated document rows
    give one row. Other columns are ignored.
    """
    items = (
        benchmark.select("item_id", _words("text").alias("words"))
        .where(F.size("words") >= min_words)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    n_hashes = items.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0] * len(SEEDS)
    blocks = max(1, -(-n_hashes // BLOCK_ROWS))
    probes = _seeded(docs.select("doc_id", _words("text").alias("words")), "doc_id")
    found = [
        _hits(probes, items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block), min_words)
        for block in range(blocks)
    ]
    best = F.max(F.struct("o.matched", "o.length", (F.col("o.before") - F.col("position")).alias("before"))).alias("best")
    return (
        reduce(DataFrame.unionByName, found)
        .where(F.col("o.matched") >= min_words)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.matched", "best.length", (-F.col("best.before")).alias("position"))
    )


def _hits(probes: DataFrame, items: DataFrame, min_words: int) -> DataFrame:
    """Probes that meet an item of one block, with the best passage of
    their aligned overlap. Seeds that hit the same alignment are merged
    before it is verified."""
    seeds = _seeded(items.withColumnRenamed("item_id", "item"), "item").select(
        "hash", F.col("item").alias("item_id"), F.col("at").alias("item_at"), F.col("words").alias("item_words")
    )
    met = probes.join(F.broadcast(seeds), "hash")
    shift = F.col("at") - F.col("item_at")
    start, skipped = F.greatest(shift, F.lit(0)), F.greatest(-shift, F.lit(0))
    n = F.least(F.size("words") - start, F.size("item_words") - skipped)
    aligned = met.select(
        "doc_id",
        "item_id",
        shift.alias("shift"),
        F.slice("words", start + 1, n).alias("here"),
        F.slice("item_words", skipped + 1, n).alias("there"),
    )
    aligned = aligned.groupBy("doc_id", "item_id", "shift").agg(
        F.first("here").alias("here"), F.first("there").alias("there")
    )
    equal = computed_once(_equal_places(F.col("here"), F.col("there")))
    position = F.greatest("shift", F.lit(0)).alias("position")
    enough = aligned.select("doc_id", "item_id", position, equal.alias("equal")).where(F.size("equal") >= min_words)
    return enough.select("doc_id", "item_id", "position", computed_once(_best_passage(F.col("equal"))).alias("o"))
