"""Conversation repair against exhaustive search. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from linkloom.llm import dialogue

LEGAL = re.compile(r"(s?(ua)+)?")


def exhaustive(turns):
    """The best edits found by trying every choice for every turn with up to
    two inserted turns in front of each and at the end."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    choices = []
    for initial, fault in turns:
        options = [("D", 3, "")]
        if fault not in (dialogue.BLANK, dialogue.DUPLICATE):
            extra = int(fault == dialogue.TRUNCATED)
            options += [("K", extra, initial), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        choices.append([("I" * len(i) + o[0], 2 * len(i) + o[1], i + o[2]) for i in inserts for o in options])
    choices.append([("I" * len(i), 2 * len(i), i) for i in inserts])
    for picked in product(*choices):
        if LEGAL.fullmatch("".join(p[2] for p in picked)):
            found = sum(p[1] for p in picked), "".join(p[0] for p in picked)
            best = min(best, found) if best else found
    return best


def test_cheapest_edits_equal_exhaustive_search():
    rng = random.Random(5)
    for _ in range(60):
        turns = [(rng.choice("suat"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(4))]
        assert dialogue.cheapest_edits(turns) == exhaustive(turns), turns


def test_long_conversation_takes_linear_work():
    rng = random.Random(6)
    turns = [(rng.choice("uas"), rng.choice([0, 0, 3, 1])) for _ in range(50_000)]
    cost, audit = dialogue.cheapest_edits(turns)
    assert cost == dialogue.suffix_bounds(turns)[0][dialogue.START]
    assert len(audit.replace("I", "")) == len(turns)


SCHEMA = "conv_id bigint, turn bigint, role string, text string, position int, gaps string"


def repaired(spark, rows):
    turns, report = dialogue.repair(spark.createDataFrame([(*r, 9, "x") for r in rows], SCHEMA))
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id or 0, r.position)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    hashes = {r.conv_id: r.sha256 for r in dialogue.digests(turns).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
    return texts, {r.conv_id: tuple(r)[1:] for r in report.collect()}


def test_faults_edits_and_texts(spark):
    long = "ä b " * 100_000 + "."
    texts, report = repaired(
        spark,
        [
            (1, 0, "system", "Be kind."),
            (1, 1, "user", "Hi?"),
            (1, 1, "user", "Hi?"),
            (1, 4, "assistant", long),
            (2, 0, "assistant", "Cut of"),
            (2, 1, "user", " \t\n"),
            (3, None, None, "Who?"),
            (5, 2, "user", "Why?"),
            (3, 7, "assistant", "Me. \n"),
            (4, 3, "user", None),
            (None, 0, "user", "A."),
            (None, 1, "assistant", "B!"),
        ],
    )
    assert texts == {
        1: ["system:Be kind.", "user:Hi?", f"assistant:{long}"],
        3: ["user:Who?", "assistant:Me. \n"],
        5: ["user:Why?", "assistant:"],
        None: ["user:A.", "assistant:B!"],
    }
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert report == {
        1: (2, 0, 1, 0, 1, 3, "KKDK"),
        2: (0, 1, 0, 1, 0, 6, "DD"),
        3: (0, 0, 0, 0, 1, 2, "RK"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        5: (0, 0, 0, 0, 0, 2, "KI"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_empty_table(spark):
    assert repaired(spark, []) == ({}, {})
