"""Ranked search against a plain ranking of every document. Texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from linkloom.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, k):
    terms = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    terms = [(i, c) for i, c in terms if c and i is not None]
    n_docs, n_terms = len(terms), sum(sum(c.values()) for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for item_id, text in items:
        query = Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for doc_id, c in terms:
            norm = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(
                n * weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * norm)) for t, n in query.items() if t in c
            )
            if score:
                scores.append((-score, doc_id))
        rows += [(item_id, r, doc_id, -s) for r, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_docs", [7, 8192])
def test_search_equals_ranking_every_document(spark, monkeypatch, block_docs):
    monkeypatch.setattr(search, "BLOCK_DOCS", block_docs)
    rng = random.Random(8)
    words = ["the", "Of", "été", "x1", "naïve", "日本"] + [f"w{i}" for i in range(60)]

    def text(n):
        return "".join(rng.choice(words[: rng.choice([6, 66])]) + rng.choice([" ", "-", ". ", "_\n"]) for _ in range(n))

    docs = [(i, text(rng.randrange(30))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "the"), (2003, text(30_000))]
    items = [(i, text(rng.randrange(1, 25))) for i in range(25)] + [(90, None), (91, ""), (92, "unseen"), (93, docs[7][1])]
    docs_df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, terms int").repartition(3)
    items_df = spark.createDataFrame([(*i, 1.5) for i in items], "item_id bigint, text string, df double")
    index = search.build_index(docs_df)
    for item_block in (10, 2000):
        found = search.search(index, items_df, 20, item_block)
        assert sorted(map(tuple, found.collect())) == ranked(docs, items, 20)


def test_pair_bounds_hold_and_are_no_looser_than_single_bounds(spark):
    docs = [(i, " ".join(["a"] * (i % 5) + ["b"] * (4 - i % 5) + ["c"] * (i % 3))) for i in range(60)]
    row = search.build_index(spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)).toArrow().to_batches()[0]
    a, b = (search._term_id(t) for t in (b"a", b"b"))
    lists = search._Lists({n: row.column(n)[0] for n in row.schema.names}, {a: 500, b: 700}, 60, 300)
    bound = lists.pair_bound(a, b, 1, 2)
    joint = [
        sum(times * dict(zip(*(x.tolist() for x in lists.lists[t]), strict=True)).get(r, 0) for t, times in ((a, 1), (b, 2)))
        for r in range(60)
    ]
    assert max(joint) <= bound < lists.most[a] + 2 * lists.most[b]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    full = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert search.search(search.build_index(docs), items).collect() == []
    assert search.search(search.build_index(full), items.limit(0)).collect() == []
