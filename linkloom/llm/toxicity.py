"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon of insulting words and word stems is learned from labelled documents,
each with a weight. Five small transducers read a text as a stream of symbols:
one marks the insults and threats that a negation covers, the others keep track
of insults, of the person addressed, of reported speech and of threats. They
are composed into one machine, whose state at the end of a clause says what the
clause amounts to. Only that counts, not the word alone: a negated or reported
insult adds its weight elsewhere than a plain one. How much each outcome weighs
is fitted on the labels.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, stored

#: Labelled documents that training looks at, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
STEMS = (4, 5, 6)
#: Lexicon entries need this many different words before them, so that copies
#: of one toxic text don't make all its words suspicious.
MIN_CONTEXTS = 6
MIN_WEIGHT = math.log(20)

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.;:!?\n\"“”«»]")
CLAUSE_ENDS = frozenset(".;:!?\n")
QUOTES = frozenset("\"“”«»")
TARGETS = frozenset("you your yours yourself he she they him her them du dich dir ihr sie tu te toi vous il elle tú ti usted".split())
NEGATIONS = frozenset("not never no isn't aren't wasn't don't nicht kein keine nie pas jamais nunca".split())
REPORTS = frozenset("said says wrote called claimed quoted reported sagte schrieb dit écrit dijo escribió".split())
THREATS = frozenset("kill hurt destroy murder stab shoot umbringen töten tuer frapper matar".split())
#: Words after a negation that it covers.
SCOPE = 3

#: What a word or mark is to the grammar. NEGATED is only written, by the
#: transducer that reads negations.
OTHER, INSULT, NEGATED, TARGET, NEGATION, REPORT, THREAT, QUOTE, END, LINE = range(10)

#: A transducer: what it does in a state on a symbol, as the next state and the
#: symbol it writes. On all other symbols it stays and copies them.
Transducer = dict[tuple[int, int], tuple[int, int]]


def _negations() -> Transducer:
    """Counts down the words that a negation covers and marks insults there."""
    arcs = {(left, NEGATION): (SCOPE, NEGATION) for left in range(SCOPE + 1)}
    for left in range(1, SCOPE + 1):
        arcs |= {(left, s): (left - 1, s) for s in (OTHER, TARGET, REPORT, QUOTE)}
        arcs |= {(left, INSULT): (left - 1, NEGATED), (left, THREAT): (left - 1, OTHER)}
        arcs |= {(left, s): (0, s) for s in (END, LINE)}
    return arcs


def _seen(symbol: int) -> Transducer:
    """Goes to state 1 on a symbol, until the clause ends."""
    return {(0, symbol): (1, symbol), (1, END): (0, END), (1, LINE): (0, LINE)}


def _reports() -> Transducer:
    """State 1: the clause is reported; 2: inside quotes; 3: both. An insult in
    quotes is reported too. Quotes outlast a clause but not a line."""
    arcs = {(s, QUOTE): (s ^ 2, QUOTE) for s in range(4)}
    arcs |= {(s, REPORT): (s | 1, REPORT) for s in range(4)}
    arcs |= {(2, s): (3, s) for s in (INSULT, NEGATED, THREAT)}
    arcs |= {(s, END): (s & 2, END) for s in range(4)}
    return arcs | {(s, LINE): (0, LINE) for s in range(4)}


def compose(*parts: Transducer) -> tuple[list[tuple[int, ...]], list[list[tuple[int, int]]]]:
    """One machine in which each part reads what the one before it writes: its
    states, each a state of every part, and their arcs by symbol."""
    states = [(0,) * len(parts)]
    number, arcs = {states[0]: 0}, []
    for state in states:
        row = []
        for symbol in range(LINE + 1):
            after = []
            for part, at in zip(parts, state, strict=True):
                at, symbol = part.get((at, symbol), (at, symbol))
                after.append(at)
            if number.setdefault(tuple(after), len(states)) == len(states):
                states.append(tuple(after))
            row.append((number[tuple(after)], symbol))
        arcs.append(row)
    return states, arcs


STATES, ARCS = compose(_negations(), _seen(INSULT), _seen(TARGET), _reports(), _seen(THREAT))

#: What a clause with an insult amounts to.
PLAIN, ADDRESSED, DENIED, REPORTED = range(4)


def _outcome(state: tuple[int, ...]) -> int:
    _, insult, target, report, _ = state
    return REPORTED if report & 1 else DENIED if not insult else ADDRESSED if target else PLAIN


OUTCOMES = [_outcome(state) for state in STATES]
THREATENS = [bool(target and threat and not report & 1) for _, _, target, report, threat in STATES]

_SYMBOLS = (
    dict.fromkeys(REPORTS, REPORT)
    | dict.fromkeys(TARGETS, TARGET)
    | dict.fromkeys(NEGATIONS, NEGATION)
    | dict.fromkeys(THREATS, THREAT)
    | dict.fromkeys(QUOTES, QUOTE)
    | dict.fromkeys(CLAUSE_ENDS, END)
    | {"\n": LINE}
)


def words_in(text: str | None) -> list[str]:
    """Lower-cased words and clause marks of a text."""
    return WORD.findall(text.lower()) if text else []


def entries(word: str) -> list[str]:
    """Lexicon entries that a word can match: itself and its stems."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass(frozen=True)
class Grammar:
    """A learned lexicon and the fitted weight of each clause outcome."""

    lexicon: dict[str, float]
    weights: tuple[float, ...] = ()
    base_rate: float = 0.0

    def insult(self, word: str) -> float:
        """The weight of a word as an insult; 0 for all others."""
        return max((self.lexicon.get(e, 0.0) for e in entries(word)), default=0.0)

    def clauses(self, text: str | None) -> list[tuple[int, float, bool]]:
        """The matched clauses of a whole text: what each amounts to, the weight
        of its strongest insult (0 without one) and whether it threatens."""
        words = words_in(text)
        weights = {w: self.insult(w) for w in set(words)}
        if not any(weights.values()) and THREATS.isdisjoint(weights):
            return []
        symbols = {w: INSULT if weight else _SYMBOLS.get(w, OTHER) for w, weight in weights.items()} | {"\n": LINE}
        found, state, plain, negated = [], 0, 0.0, 0.0
        for word in [*words, "\n"]:
            symbol = symbols[word]
            after, written = ARCS[state][symbol]
            if written == INSULT:
                plain = max(plain, weights[word])
            elif written == NEGATED:
                negated = max(negated, weights[word])
            elif symbol >= END:
                if plain or negated or THREATENS[state]:
                    found.append((OUTCOMES[state], plain or negated, THREATENS[state]))
                plain = negated = 0.0
            state = after
        return found

    def outcomes(self, text: str | None) -> list[float]:
        """What a text's clauses add up to: the strongest insult that is meant and
        the strongest that is negated or reported, log counts of plain, addressed,
        negated and reported insults and of threats, and the log length of a text
        with any of them, as one clause says less about a long text."""
        meant, unmeant, counts = 0.0, 0.0, [0] * 5
        clauses = self.clauses(text)
        for outcome, weight, threatens in clauses:
            counts[4] += threatens
            if weight:
                counts[outcome] += 1
                if outcome in (PLAIN, ADDRESSED):
                    meant = max(meant, weight)
                else:
                    unmeant = max(unmeant, weight)
        length = len(text.split()) if clauses else 0
        return [meant, unmeant, *(math.log1p(n) for n in [*counts, length])]

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, from 0 to 1."""
        if not self.weights:
            return self.base_rate
        z = self.weights[0] + sum(w * x for w, x in zip(self.weights[1:], self.outcomes(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _evidence(toxic: list[int], texts: list[str], only: frozenset | None):
    """Lexicon entries of a batch: documents by label, and a 64-bit sketch of
    the different words before them in toxic documents."""
    found: dict[str, list[int]] = {}
    for label, text in zip(toxic, texts, strict=True):
        seen: dict[str, int] = {}
        before = ""
        for word in words_in(text):
            if word.isalpha():
                bit = 1 << (sum(before.encode()) * 2654435761 >> 7) % 63
                for entry in entries(word):
                    if only is None or entry in only:
                        seen[entry] = seen.get(entry, 0) | bit
            before = word
        for entry, bits in seen.items():
            row = found.setdefault(entry, [0, 0, 0])
            row[1 - label] += 1
            row[2] |= bits if label else 0
    for entry, (n_toxic, n_clean, contexts) in found.items():
        yield entry, n_toxic, n_clean, contexts


def _counted(sample: DataFrame, only: frozenset | None = None) -> DataFrame:
    rows = map_batches(
        sample,
        "entry string, n_toxic bigint, n_clean bigint, contexts bigint",
        lambda toxic, texts: _evidence(toxic, texts, only),
        "toxic",
        "text",
    )
    return rows.groupBy("entry").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"), F.bit_count(F.bit_or("contexts")).alias("contexts")
    )


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the intercept is free."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """Learn a grammar from ``labels (doc_id, toxic)`` of ``docs``.

    At most ``sample_rows`` labelled documents are used, those whose ids hash
    lowest. Rows with a NULL id or label are ignored; without both labels the
    grammar scores every text with the share of toxic ones.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Grammar({}, (), float(n_toxic > 0))
    suspects = (
        _counted(sample.where("toxic = 1"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
        .select("entry")
    )
    evidence = _counted(sample, frozenset(r["entry"] for r in suspects.collect())).collect()
    lexicon = {}
    for r in evidence:
        weight = math.log((r["n_toxic"] + 0.5) / (n_toxic + 1)) - math.log((r["n_clean"] + 0.5) / (n_clean + 1))
        if weight >= MIN_WEIGHT:
            lexicon[r["entry"]] = weight
    grammar = Grammar(lexicon)
    outcomes = map_batches(
        sample,
        "toxic int, outcomes array<double>",
        lambda toxic, texts: ((t, grammar.outcomes(text)) for t, text in zip(toxic, texts, strict=True)),
        "toxic",
        "text",
    ).collect()
    fitted = _logistic(np.array([r["outcomes"] for r in outcomes]), np.array([r["toxic"] for r in outcomes]))
    return Grammar(lexicon, tuple(fitted.tolist()), n_toxic / (n_toxic + n_clean))


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``(doc_id, score)`` of every whole text of ``docs (doc_id, text)``, one
    row per input row. NULL and empty texts score as texts without a match."""
    return map_batches(
        docs,
        "doc_id bigint, score double",
        lambda ids, texts: ((i, grammar.score(t)) for i, t in zip(ids, texts, strict=True)),
        "doc_id",
        "text",
    )
