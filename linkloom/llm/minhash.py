"""Near duplicates by MinHash signatures and a multi-index Hamming join.

A document is a set of word shingles. Its signature holds ``CHUNKS * CHUNK``
MinHash values of ``BITS`` bits; two signatures differ in about as large a share of
their values as the sets differ in shingles. To find all signatures that differ in
few values without comparing all pairs, each signature is split into ``CHUNKS`` chunks. By the
pigeonhole principle, two signatures with at most ``2 * CHUNKS - 1`` different values
have a chunk with at most one. So each chunk is filed once for every value
that may be the wrong one, under the others, and similar signatures are certain to meet
under one of these keys. Every pair that meets is confirmed on the whole
shingle sets, so links are exact. Two documents at a similarity of 0.8 meet with a
probability above 0.999998; more similar ones are surer still.

Copies would meet under every key, in groups of any size. Equal sets are one
set, therefore, and a key's documents are first compared with a single pivot, drawn
anew in each of ``PIVOT_ROUNDS`` rounds. Only documents that this leaves in
different groups are compared with each other, each pair under the least of its
common keys. No link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, mix, stored
from linkloom.llm.jaccard import shingle_set
from linkloom.operators.graph import connected_components

CHUNKS = 10
CHUNK = 5
BITS = 16
PIVOT_ROUNDS = 2
#: Words of 64 bits in a parity sketch.
PARITY = 8

_FACTORS = np.random.default_rng(2).integers(0, 1 << 63, CHUNKS * CHUNK, np.uint64) * np.uint64(2) + np.uint64(1)
#: Column ``j`` packs the values of a chunk, all but the ``j``-th, side by side.
_PACKED = np.array(
    [[0 if p == j else 1 << BITS * (p - (p > j)) for j in range(CHUNK)] for p in range(CHUNK)], np.uint64
)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of 64-bit shingle hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[start : start + 4096, None] * _FACTORS).min(axis=0))
    return mix(least) & np.uint64((1 << BITS) - 1)


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """Keys of a signature: one for each value that a partner may lack."""
    keys = values.reshape(CHUNKS, CHUNK) @ _PACKED
    return mix(keys.ravel() + _FACTORS)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 hash classes, whether the set has an odd number of its
    shingles. Sketches differ in no more bits than the sets do in shingles."""
    odd = np.bincount((shingles & np.uint64(64 * PARITY - 1)).view(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", (F.size("sa") + F.size("sb")).alias("sum"), common.alias("common"))
    return both.where(100 * F.col("common") >= percent * (F.col("sum") - F.col("common"))).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(edges).select(F.col("v").alias("doc_id"), "component")


def _links(filed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that connect all similar sets filed under a common key."""
    links = None
    filed = filed.withColumn("component", F.col("doc_id"))
    for round_ in range(PIVOT_ROUNDS):
        drawn = F.struct(F.xxhash64("doc_id", F.lit(round_)), "doc_id", "component")
        pivots = (
            filed.groupBy("key")
            .agg(F.min(drawn).alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high")
            .select("key", F.col("pivot.doc_id").alias("pivot"), F.col("pivot.component").alias("pivot_component"))
        )
        pivots = stored(pivots, "minhash-pivots")
        met = filed.join(pivots, "key").where(F.col("component") != F.col("pivot_component"))
        pairs = met.select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()
        found = stored(_confirmed(pairs, sets, percent), "minhash-links")
        links = found if links is None else links.unionByName(found)
        still = filed.join(pivots.select("key"), "key", "left_semi").drop("component")
        filed = stored(
            still.join(_components(links), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")),
            "minhash-filed",
        )

    mixed = filed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = filed.join(mixed.select("key"), "key", "left_semi").groupBy("doc_id", "component")
    rest = rest.agg(F.collect_set("key").alias("keys")).join(sets.drop("shingles"), "doc_id")
    rest = stored(rest.withColumn("key", F.explode("keys")), "minhash-rest")
    a, b = rest.alias("a"), rest.alias("b")
    both = F.col("a.size") + F.col("b.size")
    apart = sum(
        (F.bit_count(F.get("a.parity", F.lit(i)).bitwiseXOR(F.get("b.parity", F.lit(i)))) for i in range(PARITY)), F.lit(0)
    )
    pairs = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.doc_id") < F.col("b.doc_id"))
        & (F.col("a.component") != F.col("b.component"))
        & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
        & ((100 + percent) * apart <= (100 - percent) * both)
        & (F.col("a.key") == F.array_min(F.array_intersect("a.keys", "b.keys"))),
    )
    pairs = pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    return links.unionByName(_confirmed(pairs, sets, percent))


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """Group ``docs (doc_id, text)`` by links between near duplicates.

    Two documents link when ``100 * common >= percent * union`` over their sets of
    ``words``-word shingles, A to Z in lower case; a shorter text is one shingle. One row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable by links, itself included) and ``kept``, true for that document.
    ``percent`` must be 80 or more, which the signatures are laid out for.

    NULL and empty texts have no shingles and link with nothing. Rows without a
    ``doc_id`` link with nothing, have no component and are kept. Rows that share a ``doc_id``
    are linked. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def signed(doc_ids, rows):
        for doc_id, text in zip(doc_ids, rows, strict=True):
            shingles = shingle_set(text, words)
            if doc_id is None or not len(shingles):
                yield doc_id, len(shingles), None, None
                continue
            keys = chunk_keys(signature(shingles)).view(np.int64)
            yield doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys

    schema = "doc_id bigint, size int, same binary, keys array<bigint>"
    signed_docs = stored(map_batches(texts, schema, signed, "doc_id", "text"), "minhash-signatures")

    equal = stored(
        signed_docs.where("same IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")),
        "minhash-equal",
    )
    copies = signed_docs.select("doc_id", "same").join(equal.where("n > 1"), "same")
    copies = stored(copies.where("doc_id != first"), "minhash-copies")
    distinct = signed_docs.where("same IS NOT NULL").join(copies, ["doc_id", "same"], "left_anti")

    keys = distinct.select("doc_id", F.explode("keys").alias("key"))
    met = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    filed = stored(keys.join(met.select("key").hint("rebalance"), "key", "left_semi"), "minhash-met")

    def sets_of(doc_ids, rows):
        for doc_id, text in zip(doc_ids, rows, strict=True):
            shingles = shingle_set(text, words)
            yield doc_id, len(shingles), shingles.view(np.int64), parity_sketch(shingles)

    found = texts.join(filed.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stored(
        map_batches(found, "doc_id bigint, size int, shingles array<bigint>, parity array<bigint>", sets_of, "doc_id", "text"),
        "minhash-sets",
    )
    links = _links(filed, sets, percent).unionByName(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    labels = _components(stored(links, "minhash-all-links"))
    component = F.coalesce("component", "doc_id")
    return signed_docs.join(labels, "doc_id", "left").select(
        "doc_id",
        F.col("size").cast("bigint").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
