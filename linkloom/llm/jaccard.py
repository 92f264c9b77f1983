"""N-gram Jaccard join as a size-aware heavy-light join.

Documents are sets of word shingles; two link when their sets are similar
enough. Small sets enumerate their subsets of the sizes that a similar partner
must share, and meet on an equal subset. Large sets scan inverted lists of
their rarest shingles, as many as a similar partner cannot all lack. Which sets
are small is decided by cost: enumeration may make no more rows than the lists
would.

Three things keep the join linear where copies abound. Sets whose shingles
nobody shares are ruled out first by counts alone. Equal sets are one set. And
within a list every set is first compared with the list's smallest and largest
document; only sets that this leaves in different components are compared with
each other. No link between different components is lost.
"""

from __future__ import annotations

from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, map_flat, stored, stored_for_now, window_hashes, word_hashes, words_of
from linkloom.operators.graph import connected_components

#: Share of all shingles that is counted to rule sets out.
COUNTED = 0.3
#: No set above this size enumerates subsets, whatever its lists cost.
MAX_SMALL = 19
#: Words of 64 bits in a sketch.
SKETCH = 8


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles of a text with A
    to Z in lower case; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes([w.lower() for w in words_of(text)])
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def _sketch(shingles: np.ndarray) -> list[int]:
    """A bit for each of 512 hash classes: whether the set has an odd number of
    its shingles. Two sketches differ in no more bits than the sets do in
    shingles, which rules pairs out exactly."""
    odd = np.bincount(shingles & (64 * SKETCH - 1), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _spare(size: Column | int, percent: int):
    """Shingles that a set can have alone and still be similar to another."""
    if isinstance(size, int):
        return size * (100 - percent) // 100
    return F.floor(size * (100 - percent) / 100).cast("int")


def _isolated(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Documents with more counted shingles that occur only once in the corpus
    than they can spare. Every document's counted shingles take part, as each
    may be the partner that shares another's. Ids of several rows are left out:
    what their rows have alone adds up. Aggregations with map-side combining."""
    limit = np.uint64(int(COUNTED * 2**64))

    def counted(doc_ids, texts):
        for doc_id, text in zip(doc_ids, texts, strict=True):
            shingles = shingle_set(text, words)
            yield doc_id, len(shingles), shingles[: np.searchsorted(shingles, limit)]

    rows = map_flat(docs, "doc_id bigint, size int, hash bigint", counted, "doc_id", "text")
    several = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    return (
        rows.groupBy("hash")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("size").alias("size"))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("alone"), F.min("size").alias("size"))
        .where(F.col("alone") > _spare(F.col("size"), percent))
        .join(several, "doc_id", "left_anti")
        .select("doc_id", F.lit(True).alias("isolated"))
    )


def _subset_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Keys of every subset that small sets can share with a similar one: the
    exclusive or of its hashes, with the shingles left out removed again."""
    whole = sets.withColumn(
        "all", F.aggregate("shingles", F.lit(0).cast("bigint"), lambda a, x: a.bitwiseXOR(x))
    )
    one = F.transform("shingles", lambda x: F.col("all").bitwiseXOR(x))
    two = F.flatten(
        F.transform(
            "shingles",
            lambda x, i: F.transform(
                F.slice("shingles", i + 2, F.size("shingles")), lambda y: F.col("all").bitwiseXOR(x).bitwiseXOR(y)
            ),
        )
    )
    spare, nothing = _spare(F.col("size"), percent), F.array().cast("array<bigint>")
    keys = F.concat(
        F.array("all"), F.when(spare >= 1, one).otherwise(nothing), F.when(spare >= 2, two).otherwise(nothing)
    )
    return whole.select("doc_id", "size", F.explode(keys).alias("key"), F.lit(True).alias("subset"))


def _small_size(prefixes: DataFrame, percent: int) -> int:
    """The largest size up to which enumerating subsets costs no more rows than
    scanning the inverted lists of sets of that size."""
    scans = {
        r["size"]: r["scan"]
        for r in prefixes.where(F.col("size") <= MAX_SMALL).groupBy("size").agg(F.avg("scan").alias("scan")).collect()
    }
    boundary = 0
    for size in range(1, MAX_SMALL + 1):
        spare = _spare(size, percent)
        if spare > 2 or (size in scans and sum(comb(size, k) for k in range(spare + 1)) > scans[size]):
            break
        boundary = size
    return boundary


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""
    side = sets.select("doc_id", "size", "shingles")
    a = side.select(F.col("doc_id").alias("a"), F.col("size").alias("na"), F.col("shingles").alias("sa"))
    b = side.select(F.col("doc_id").alias("b"), F.col("size").alias("nb"), F.col("shingles").alias("sb"))
    both = pairs.join(a, "a").join(b, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
    return both.where(100 * F.col("common") >= percent * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Group ``docs (doc_id, text)`` by links between similar shingle sets.

    Two documents link when ``100 * common >= percent * union`` over their sets
    of ``words``-word shingles. One row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links, itself included. ``percent`` must be 80 or more.

    NULL and empty texts have no shingles and link with nothing. Rows without a
    ``doc_id`` link with nothing and have no component; rows that share one are
    linked. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = texts.where("doc_id IS NOT NULL")

    def sets_of(doc_ids, rows, isolated):
        for doc_id, text, alone in zip(doc_ids, rows, isolated, strict=True):
            shingles = shingle_set(text, words).view(np.int64)
            linked = len(shingles) and doc_id is not None and not alone
            yield doc_id, len(shingles), shingles.tolist() if linked else None, _sketch(shingles) if linked else None

    marked = texts.join(_isolated(known, words, percent).hint("shuffle_hash"), "doc_id", "left")
    schema = "doc_id bigint, size int, shingles array<bigint>, sketch array<bigint>"
    every = map_batches(marked, schema, sets_of, "doc_id", "text", "isolated")
    every, remove = stored_for_now(every.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    sizes = stored(every.select("doc_id", "size"), "shingle-sizes")

    # Rows with an equal set are found by digest and stored, so that Spark knows how
    # few they are and need not shuffle the sets to leave them out.
    linked = every.where("shingles IS NOT NULL")
    digest = F.sha2(F.to_binary(F.array_join("shingles", ","), F.lit("utf-8")), 256)
    keyed = stored(linked.select("row", "doc_id", digest.alias("same")), "shingle-digests")
    first = keyed.groupBy("same").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("n"))
    copies = keyed.join(stored(first.where("n > 1").drop("n"), "shingle-equal"), "same").where("row != first.row")
    copies = stored(copies.select("row", F.col("first.doc_id").alias("src"), F.col("doc_id").alias("dst")), "shingle-copies")
    sets = stored(
        linked.join(copies.select("row"), "row", "left_anti").select("doc_id", "size", "shingles", "sketch"), "shingle-distinct"
    )
    remove()
    equal_links = copies.where("src != dst").select("src", "dst")

    links = _links(sets, percent)
    edges = equal_links.unionByName(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    labels = connected_components(stored(edges, "shingle-links")).select(F.col("v").alias("doc_id"), "component")
    return sizes.join(labels, "doc_id", "left").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between different sets that connect all similar ones."""
    each = sets.select("doc_id", "size", F.explode("shingles").alias("key"))
    shared = stored(each.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shingle-counts")
    rarest = F.sort_array(F.collect_list(F.struct("n", "key")))
    ranked = each.join(shared, "key").groupBy("doc_id", "size").agg(rarest.alias("shared"))
    alone = F.col("size") - F.size("shared")
    length = _spare(F.col("size"), percent) + 1 - alone
    prefixes = stored(
        ranked.where(length > 0)
        .select("doc_id", "size", F.size("shared").alias("n_shared"), F.slice("shared", F.lit(1), length).alias("prefix"))
        .select(
            "doc_id",
            "size",
            "n_shared",
            F.aggregate("prefix", F.lit(0).cast("bigint"), lambda a, x: a + x["n"]).alias("scan"),
            F.transform("prefix", lambda x: x["key"]).alias("prefix"),
        ),
        "shingle-prefixes",
    )
    small = _small_size(prefixes, percent)

    near_large = F.col("size") * 100 >= percent * (small + 1)
    lists = prefixes.where(near_large).select("doc_id", "size", F.explode("prefix").alias("key"), F.lit(False).alias("subset"))
    keys = stored(lists.unionByName(_subset_keys(sets.where(F.col("size") <= small), percent)), "shingle-keys")

    ends = keys.groupBy("key", "subset").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    ends = stored(ends.where("low < high"), "shingle-ends")
    met = keys.join(ends, ["key", "subset"]).select("doc_id", F.explode(F.array("low", "high")).alias("end"))
    stars = met.where("doc_id != end").select(F.least("doc_id", "end").alias("a"), F.greatest("doc_id", "end").alias("b")).distinct()
    near = stored(_verified(stars, sets, percent), "shingle-stars")
    group = connected_components(near.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    grouped = stored(
        keys.join(ends.select("key", "subset"), ["key", "subset"], "left_semi")
        .join(group.select(F.col("v").alias("doc_id"), "component"), "doc_id", "left")
        .join(prefixes.select("doc_id", "prefix", "n_shared"), "doc_id", "left")
        .join(sets.select("doc_id", "sketch"), "doc_id")
        .withColumn("component", F.coalesce("component", "doc_id")),
        "shingle-groups",
    )
    a, b = grouped.alias("a"), grouped.alias("b")
    first_met = F.col("a.subset") | (F.get(F.array_intersect("a.prefix", "b.prefix"), F.lit(0)) == F.col("a.key"))
    both = F.col("a.size") + F.col("b.size")
    common = F.least("a.n_shared", "b.n_shared")
    enough = F.col("a.subset") | ((100 + percent) * common >= percent * both)
    apart = sum(
        (F.bit_count(F.get("a.sketch", F.lit(i)).bitwiseXOR(F.get("b.sketch", F.lit(i)))) for i in range(SKETCH)), F.lit(0)
    )
    rest = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.subset") == F.col("b.subset"))
        & (F.col("a.doc_id") < F.col("b.doc_id"))
        & (F.col("a.component") != F.col("b.component"))
        & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
        & enough
        & ((100 + percent) * apart <= (100 - percent) * both)
        & first_met,
    )
    pairs = rest.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    return near.unionByName(_verified(pairs, sets, percent))
