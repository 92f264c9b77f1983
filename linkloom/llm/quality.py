"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy is a mask: applying another version,
or asking what a rule alone costs, takes bit operations on the ledger and
never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import SPACE, computed_once

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Rule name to the condition under which a document fails it. A rule's
#: position is its bit.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "shouting": "10 * n_upper > 3 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

#: Policy version to the rules that reject a document under it.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def _without(text: str, characters: str) -> Column:
    return F.translate(F.col(text), characters, "")


def measurements(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id`` and the measurements of every whole text.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the
    words inside three-word windows that occur at least twice in the text;
    only texts with such a window pay for locating them. A NULL text measures
    as an empty one: zero everywhere. Columns named in ``keep`` are carried.
    """
    texts = docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text"))
    spaced = F.btrim("text", F.lit(SPACES))
    split = texts.select(
        "doc_id",
        *keep,
        F.length(_without("text", SPACES)).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(_without("text", SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]", ""))).cast("bigint").alias("n_upper"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
        F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, SPACE)).alias("words"),
    )
    three = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
        ),
    )
    windows = split.select(
        "doc_id",
        *keep,
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_upper",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        three.alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = windows.withColumn(
        "windows",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    again = F.filter(
        "windows",
        lambda w, i: F.coalesce(w["h"] == F.get("windows", i - 1)["h"], F.lit(False))
        | F.coalesce(w["h"] == F.get("windows", i + 1)["h"], F.lit(False)),
    )
    starts = by_hash.withColumn("windows", F.sort_array(F.transform(again, lambda w: w["i"])))
    covered = F.aggregate(
        "windows",
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return starts.withColumn("n_repeat_words", computed_once(F.coalesce(covered, F.lit(0)).cast("bigint"))).drop("windows")


def ledger(docs: DataFrame, *keep: str) -> DataFrame:
    """The rule ledger of ``docs (doc_id, text)``: measurements and
    ``failed``, a bigint with one bit per failed rule of ``RULES``.

    One row per input row; no shuffle. Columns named in ``keep`` are carried,
    others are ignored.
    """
    failed = F.lit(0).cast("bigint")
    for bit, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint"))
    return measurements(docs, *keep).withColumn("failed", failed)


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def passes(version: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version)).cast("bigint")) == 0


def ablations(rows: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy costs: ``(rule, n_failed, n_only)``, the
    documents that fail it and those that would be kept without it.

    Rows are counted per bit pattern first, so only a few counts are shuffled.
    """
    mask = policy_mask(version)
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("bigint")).alias("bits")).count()
    rules = F.explode(
        F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit")) for r in POLICIES[version]))
    )
    each = patterns.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )
