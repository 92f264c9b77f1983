"""Near duplicates against comparing all pairs of documents. Texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from linkloom.llm import minhash

SCHEMA = "doc_id bigint, text string, key string, component bigint"


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()


def all_pairs(rows):
    """Size and smallest reachable id of every document, comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (a, sa) in enumerate(sets):
        for b, sb in sets[:n]:
            if sa and 100 * len(sa & sb) >= 80 * len(sa | sb):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets)


def grouped(spark, rows):
    docs = spark.createDataFrame([(*r, "k", 5) for r in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, minhash.near_duplicates(docs).collect()))


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(0, 900, 3):
        base = [f"v{rng.randrange(10**5)}" for _ in range(rng.choice([3, 6, 30, 60, 120, 300]))]
        for j in range(3):
            changes = rng.randrange(1 + len(base) // 25) if j else 0
            rows.append((i + j, rng.choice([" ", "\n "]).join(edited(rng, base, changes)).upper()))
    rows += [(5000, None), (5001, ""), (5002, " \t"), (5003, "a " * 50_000), (5004, "A " * 90_000)]
    assert grouped(spark, rows) == all_pairs(rows)


def test_large_group_of_loose_copies_and_a_shared_passage(spark):
    rng = random.Random(5)
    base = [f"b{i}" for i in range(100)]
    passage = [f"p{i}" for i in range(60)]
    rows = [(i, " ".join(edited(rng, base, rng.randrange(6)))) for i in range(300)]
    rows += [(i, " ".join(passage + [f"q{rng.randrange(10**6)}" for _ in range(40)])) for i in range(300, 500)]
    rows += [(i, " ".join(base)) for i in range(500, 700)]
    assert grouped(spark, rows) == all_pairs(rows)


def test_rows_with_a_missing_or_repeated_id(spark):
    one, two = "a b c d e f g", "h i j k l m n"
    rows = [(None, one), (3, one), (3, two), (2, two), (7, one), (7, one), (9, "z")]
    docs = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)
    got = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted(
        [(None, 4, None, True), (3, 4, 2, False), (3, 4, 2, False), (2, 4, 2, True), (7, 4, 2, False), (7, 4, 2, False), (9, 1, 9, True)],
        key=str,
    )
    assert minhash.near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("changes", [1, 10, 19])
def test_signatures_within_the_distance_always_share_a_key(changes):
    rng = np.random.default_rng(changes)
    for _ in range(300):
        one = rng.integers(0, 1 << 16, minhash.CHUNKS * minhash.CHUNK, np.uint64)
        two = one.copy()
        two[rng.choice(len(one), changes, replace=False)] ^= np.uint64(1)
        assert np.intersect1d(minhash.chunk_keys(one), minhash.chunk_keys(two)).size
