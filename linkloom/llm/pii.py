"""Personal data by fixed patterns and a skip-chain conditional random field.

Patterns find well-formed addresses and numbers. The field then decides about
looser candidates: numbers without a country code, card numbers with a wrong
digit, and spelled-out addresses. Neighbouring mentions share a chain
potential. Mentions of the same number or address, or of numbers that differ in
one digit, share a skip potential however far apart they stand, so what one
place makes certain carries over to the others.
Loopy message passing runs over each document on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkloom.llm.common import map_batches

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Candidates that only the field can accept.
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){8,18}(?![\w-])")
_AT = re.compile(r" ?[\[({]at[\])}] ?", re.IGNORECASE)
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[\[({]dot[\])}] ?)[A-Za-z0-9-]+)+", re.IGNORECASE)

#: Words that announce a kind when they stand shortly before a candidate.
CUES = {
    "email": ("mail", "e-mail", "email", "contact", "write"),
    "card": ("card", "visa", "mastercard", "amex", "credit"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "fax", "cell"),
}
_CUE = {word: KINDS.index(kind) for kind, words in CUES.items() for word in words}

#: Log potentials of the field.
CERTAIN = 20.0
BACKGROUND = 3.0
SHAPE = 1.0
CUE = 3.5
CHAIN = 0.3
SKIP = 4.0
SIMILAR = 3.0
ROUNDS = 12


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _spelled_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with a spelled-out at sign, such as ``name (at) site (dot) org``."""
    end = 0
    for at in _AT.finditer(text):
        start = at.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        while text[start] == ".":
            start += 1
        domain = _SPELLED_DOMAIN.match(text, at.end()) if start < at.start() else None
        if domain:
            end = domain.end()
            yield start, end


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Pattern matches as ``(start, kind, end)``, in code points."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _identity(kind: int, mention: str) -> str:
    """What two mentions of the same thing have in common."""
    if kind == 0:
        plain = re.sub(r" ?[\[({]at[\])}] ?", "@", mention.lower())
        return re.sub(r" ?[\[({]dot[\])}] ?", ".", plain)
    return "".join(_DIGIT.findall(mention))[-9:] if kind != 1 else mention


def _one_digit_off(digits: str) -> list[str]:
    """Patterns that two numbers share if they differ in one digit at most."""
    return [f"{digits[:i]}?{digits[i + 1 :]}" for i in range(len(digits))]


def added_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that the field labels as personal data."""
    candidates = []
    if _DIGIT.search(text):
        candidates += [(m.start(), m.end(), (2, 3)) for m in _NUMBER.finditer(text)]
    candidates += [(start, end, (0,)) for start, end in _spelled_emails(text)]
    free, taken, reach = [], 0, -1
    for start, end, kinds in sorted(candidates):
        while taken < len(base) and base[taken][0] < end:
            reach = max(reach, base[taken][2])
            taken += 1
        if start >= reach:
            free.append((start, end, kinds))
            reach = max(reach, end)
    if not free:
        return []

    mentions = [(s, e, (k,), True) for s, k, e in base] + [(s, e, ks, False) for s, e, ks in free]
    mentions.sort()
    unary = np.zeros((len(mentions), NONE + 1))
    edges, weights, first = [], [], {}
    for i, (start, end, kinds, certain) in enumerate(mentions):
        unary[i] = -CERTAIN
        if certain:
            unary[i, kinds[0]] = CERTAIN
        else:
            unary[i, NONE] = BACKGROUND
            n_digits = len(_DIGIT.findall(text[start:end]))
            cues = {_CUE.get(w.strip(".:,;()").lower()) for w in text[max(0, start - 40) : start].split()[-3:]}
            for kind in kinds:
                if kind == 0 or (kind == 2 and n_digits >= 12) or (kind == 3 and n_digits <= 15):
                    unary[i, kind] = SHAPE + CUE * (kind in cues) + CUE * (kind == 0)
        if i:
            edges.append((i - 1, i))
            weights.append(CHAIN)
        name = _identity(kinds[0], text[start:end])
        linked = {i, first.setdefault(name, i)}
        if first[name] != i:
            edges.append((first[name], i))
            weights.append(SKIP)
        for near in _one_digit_off(name) if kinds[0] > 1 else ():
            if first.setdefault(near, i) not in linked:
                linked.add(first[near])
                edges.append((first[near], i))
                weights.append(SIMILAR)
    labels = _most_likely(unary, edges, weights)
    return [(s, int(k), e) for (s, e, _, certain), k in zip(mentions, labels, strict=True) if not certain and k != NONE]


def _most_likely(unary: np.ndarray, edges: list, weights: list) -> np.ndarray:
    """Labels with the largest marginals under sum-product message passing.
    A potential rewards equal labels other than none at both ends."""
    if not edges:
        return unary.argmax(axis=1)
    ends = np.array(edges)
    source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    gain = np.expm1(np.concatenate([weights, weights]))[:, None] * (np.arange(NONE + 1) != NONE)
    messages = np.zeros((len(source), NONE + 1))
    for _ in range(ROUNDS):
        beliefs = unary.copy()
        np.add.at(beliefs, target, messages)
        out = beliefs[source] - messages[back]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        sent = np.log(out.sum(axis=1, keepdims=True) + gain * out)
        messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
    beliefs = unary.copy()
    np.add.at(beliefs, target, messages)
    return beliefs.argmax(axis=1)


SPAN = "array<struct<start: bigint, kind: string, end: bigint>>"


def find(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs (doc_id, text)``.

    One row per input row: ``doc_id``, ``base`` (pattern matches) and ``spans``
    (those and what the field adds), each a list of start, kind and end in code
    points, ordered by start and kind. NULL and empty texts have none. Other
    columns are ignored.
    """

    def rows(doc_ids, texts):
        for doc_id, text in zip(doc_ids, texts, strict=True):
            base = base_spans(text) if text else []
            spans = sorted(base + added_spans(text, base)) if text else []
            yield doc_id, _named(base), _named(spans)

    return map_batches(docs, f"doc_id bigint, base {SPAN}, spans {SPAN}", rows, "doc_id", "text")


def _named(spans: list[tuple[int, int, int]]) -> list[dict]:
    return [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans]


def masked(text: str | None) -> str | None:
    """The text with every span replaced by its kind in square brackets."""
    if not text:
        return text
    base = base_spans(text)
    out, end = [], 0
    for start, kind, stop in sorted(base + added_spans(text, base)):
        if stop > end:
            if start >= end:
                out += (text[end:start], f"[{KINDS[kind].upper()}]")
            end = stop
    return "".join(out) + text[end:]


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data of ``text`` masked; all columns stay."""

    @F.arrow_udf(StringType())
    def masked_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(masked, texts.to_pylist()), pa.string())

    return docs.withColumn("text", masked_texts("text"))
