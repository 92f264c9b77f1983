"""Identity resolution against a union-find over random records. All names
and ids are made up for the tests."""

from __future__ import annotations

import random

from linkloom.operators import resolution
from tests.helpers import rows


def test_identities_equal_union_find(spark):
    rng = random.Random(9)
    records = [
        (f"n{rng.randrange(150)}", rng.choice([None, "77", *(str(rng.randrange(1, 400)) for _ in range(12))]))
        for _ in range(300)
    ]
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for key, id_ in records:
        a, b = find(("name", key)), find(("id", id_) if id_ else ("name", key))
        # Names win over ids, then the smallest: the root is the account's label.
        low, high = sorted((a, b), key=lambda v: (v[0] == "id", v[1]))
        root[high] = low
    got = resolution.resolve_identities(spark.createDataFrame(records, "key string, id string").repartition(5))
    assert {((r.kind, r.value), r.account) for r in got.collect()} == {(v, find(v)[1]) for v in root}


def test_records_and_masters_by_hand(spark):
    accounts = spark.createDataFrame(
        [("7 ", "Ann Lee", 5), ("8", "annlee", None), ("8", "Bo", 2), ("000", "Cy", 1), ("x9", "Dee", 4), ("5", " \t", 9)],
        "id string, name string, posts bigint",
    )
    reposts = spark.createDataFrame(
        [("e", "7", "ANN LEE", "0", "Cy", 1, None), ("e", "7", "Ann Lee", None, "Dee", 1, None)],
        "edge_key string, src_id string, src_name string, dst_id string, dst_name string, weight bigint, crawled_at timestamp",
    )
    records = resolution.account_records(accounts, reposts)
    identities = resolution.resolve_identities(records).cache()
    assert set(rows(identities)) == {
        ("name", "annlee", "annlee"),
        ("name", "bo", "annlee"),
        ("id", "7", "annlee"),
        ("id", "8", "annlee"),
        ("name", "cy", "cy"),
        ("name", "dee", "dee"),
    }
    assert set(rows(resolution.master_records(records, identities))) == {
        ("annlee", "7", "Ann Lee", 2, 2, 7, None, None),
        ("cy", "0", "Cy", 0, 1, 1, None, None),
        ("dee", "0", "Dee", 0, 1, 4, None, None),
    }
