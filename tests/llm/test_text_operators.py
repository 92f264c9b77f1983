"""Document operators against brute force and exact round trips.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import collections
import gzip
import hashlib
import itertools
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkloom.llm import decontaminate, jaccard, packing, pii, quality, repeats, sharding, token_files, toxicity, warc
from linkloom.llm.tokenize import ChunkEncoder

DOCS = "doc_id bigint, text string, hash string, component string"
SPACES = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts(seed: int = 1, n: int = 60) -> list[tuple]:
    """Made-up documents with copies, near copies, shared passages and odd
    rows, and two columns whose names the operators also use."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    rows = []
    for i in range(n):
        w = rng.choices(vocabulary, k=rng.choice((1, 3, 8, 13, 40, 90, 200)))
        if i % 4 == 1:
            w[len(w) // 2 : len(w) // 2] = passage
        if i % 4 == 2 and rows:
            w = words(rng.choice(rows)[1])
            if w and i % 8 == 2:
                w[rng.randrange(len(w))] = "other"
        rows.append((i, rng.choice((" ", "\n", "\t ")).join(w), "x", "y"))
    return [*rows, (n, None, None, None), (n + 1, "", "", ""), (n + 2, " \n ", "", ""), (n + 3, "a " * 300, "", "")]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_memoised_ids_equal_those_of_whole_texts(name):
    encode = ChunkEncoder(tokenizer(name))
    rng = random.Random(3)
    odd = ["".join(rng.choices(" \n\tab'stÉé,.$1\x1c\x85　́", k=rng.randint(1, 30))) for _ in range(3000)]
    marked = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>  a", " <|startoftext|>a\n<|ENDOFTEXT|>", "x <|endoftext|>"]
    marked += ["<|endoftext|>".join(odd[i : i + 3]) for i in range(0, 300, 3)]
    plain = Tokenizer.from_file(tokenizer(name))
    for text in ["", "Don't  stop,\n\n now! ", "ΟΔΟΣ İs <|endoftext|>", *marked, *odd]:
        want = plain.encode(text, add_special_tokens=False).ids
        assert encode.encode(text) == b"".join(i.to_bytes(4, "little") for i in want), repr(text)


def test_similar_documents_equal_brute_force(spark, docs, empty):
    sets = {}
    for doc_id, text, *_ in texts():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r[0]: (r[1], r[2]) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard.similar_documents(empty).count() == 0


def test_similar_documents_keep_rows_without_id(spark):
    rows = [(None, "a b c d e", "", ""), (None, "a b c d e", "", ""), (4, "a b c d e", "", ""), (4, "a b c d e", "", "")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r[0] or -1, r[2]) for r in got) == [(-1, None), (-1, None), (4, 4), (4, 4)]


def test_one_word_edits_stay_linked(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for i in range(0, 2000, 2):
        w = [f"v{rng.randrange(10**6)}" for _ in range(rng.randint(50, 100))]
        edited = list(w)
        edited[rng.randrange(len(w))] = "edited"
        a, b = ({tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in (w, edited))
        want |= {i: i, i + 1: i if 100 * len(a & b) >= 80 * len(a | b) else i + 1}
        rows += [(i, " ".join(w), "", ""), (i + 1, " ".join(edited), "", "")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, DOCS), words=5, percent=80).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_rows_that_share_an_id_keep_their_links(spark):
    rng = random.Random(6)
    rows = []
    for i in range(0, 300, 3):
        one, two = ([f"v{rng.randrange(10**6)}" for _ in range(60)] for _ in range(2))
        near = [*one[:-2], "other", "end"]
        rows += [(i + 1, " ".join(one), "", ""), (i + 1, " ".join(two), "", ""), (i, " ".join(near), "", "")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r["component_id"] == r["doc_id"] // 3 * 3 for r in got)


def test_removed_repeats_equal_brute_force(docs, empty):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(texts()):
        w = words(text)
        drop = set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            if window in seen:
                drop.update(range(i, i + 20))
            seen.add(window)
        want[doc_id] = (len(w), len(drop), " ".join(x for i, x in enumerate(w) if i not in drop))
    assert {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(docs).collect()} == want
    assert repeats.remove_repeats(empty).count() == 0


def test_token_files_round_trip(spark, docs, empty, scratch):
    path = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", path, 2)
    encode, start, want = ChunkEncoder(path), 0, []
    for doc_id, text, *_ in sorted(texts()):
        ids = encode.encode(text) + (2).to_bytes(4, "little")
        want.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.read_token_files(spark, f"{scratch}/ids").collect())) == want
    token_files.write_token_files(empty, f"{scratch}/none", path, 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_places_every_id_once(docs, empty):
    path = tokenizer("word_bpe_49k.json")
    pieces = packing.pack(docs, path, 2, capacity=128, group_windows=16).collect()
    encode, by_doc, by_sequence = ChunkEncoder(path), collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for doc_id, text, *_ in texts():
        own = sorted(by_doc[doc_id], key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == encode.encode(text) + (2).to_bytes(4, "little")
        assert all(a["start"] + a["length"] == b["start"] for a, b in zip(own, own[1:]))
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert own[0]["offset"] == 0 and sum(p["length"] for p in own) <= 128
        assert all(a["offset"] + a["length"] == b["offset"] for a, b in zip(own, own[1:]))
    assert packing.pack(empty, path, 2).count() == 0


def test_differencing_shares_all_pieces_nearly_equally():
    rng = random.Random(5)
    sizes = [rng.randint(1, 900) for _ in range(400)]
    shared = packing.difference(sizes, 40)
    sums = [sum(sizes[i] for i in window) for window in shared]
    assert sorted(i for window in shared for i in window) == list(range(400))
    assert max(sums) - min(sums) <= sum(sums) / 40 / 100
    assert packing.near_equal_windows([60, 60, 60], 100) == [[0], [1], [2]]


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.test/1", "<p>x\r\n\r\n</p>", 0), (2, None, "<p>é</p>", 0), (3, "http://a.test/3", None, 0)]
    pages += [(5, "http://a.test/5", "<p>é</p>", 0), (9, "http://a.test/ 9", "", 0), (None, None, "<p>é</p>", 0)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string, original int")
    warc.write_archives(frame, f"{scratch}/warc")
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: None, 2: 5, 3: 9, 5: None, 9: None, None: None}
    assert got[1]["body"] == b"<p>x\r\n\r\n</p>" and got[2]["payload_bytes"] == 9 and got[2]["record_type"] == "revisit"
    warc.write_archives(frame.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_archives_of_random_pages_equal_brute_force(spark, scratch):
    rng = random.Random(12)
    bodies = ["", None, "é", "HTTP\r\n\r\nWARC/1.1\r\n", "long " * 500_000, *(f"<p>{i}</p>" for i in range(30))]
    pages = [(rng.choice([None, *range(60)]), f"http://a.test/{i}", rng.choice(bodies)) for i in range(300)]
    largest = collections.defaultdict(lambda: -1)
    for page_id, _, html in pages:
        largest[html or ""] = max(largest[html or ""], -1 if page_id is None else page_id)
    want = collections.Counter()
    for page_id, url, html in pages:
        payload, original = (html or "").encode(), largest[html or ""]
        stored = page_id is None or page_id == original
        want[page_id, url, len(payload), warc.payload_digest(payload), None if stored else original, payload if stored else b""] += 1
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    warc.write_archives(frame, f"{scratch}/warc", records_per_file=40)
    got = warc.read_archives(spark, f"{scratch}/warc").drop("record_type").collect()
    assert collections.Counter((*r[:5], bytes(r["body"])) for r in got) == want
    files = list(Path(scratch, "warc").glob("*.warc.gz"))
    blocks = [m for f in files for m in gzip.decompress(f.read_bytes()).split(b"WARC/1.1\r\nWARC-Type")[1:]]
    assert len(files) > 3 and len(blocks) == len(pages)


def test_quality_measurements_equal_brute_force(docs, empty):
    want = {}
    for doc_id, text, *_ in texts():
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = collections.Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        want[doc_id] = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
    rows = quality.ledger(docs)
    got = rows.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert rows.where(quality.passes("base")).count() == sum(n >= 50 and 2 * r <= n for n, _, _, r in want.values())
    assert quality.ledger(empty).count() == 0


def test_ablations_count_what_each_rule_costs(spark):
    few, phrases = 1, 2
    rows = spark.createDataFrame([(few,), (few,), (few | phrases,), (0,)], "failed bigint")
    assert {tuple(r) for r in quality.ablations(rows, "base").collect()} == {("too_few_words", 3, 2), ("repeated_phrases", 1, 0)}


def test_shards_are_exact_and_repeatable(spark, docs, empty):
    rows = docs.unionByName(docs.limit(3))
    got = sharding.shuffle_into_shards(rows, "doc_id", 7, seed=4).collect()
    sizes = collections.Counter(r["shard"] for r in got)
    assert len(got) == rows.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.shuffle_into_shards(empty, "doc_id", 7).count() == 0


def test_communication_matrix_has_exact_sums():
    matrix = sharding.communication_matrix([5, 0, 10**10, 17], [10**10 // 2 + 11, 10**10 // 2 + 11], 1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 10**10, 17]
    assert matrix.sum(axis=0).tolist() == [10**10 // 2 + 11] * 2


def test_benchmark_passages_with_replaced_words_are_found(spark, empty):
    item = [f"Term{i}" for i in range(20)]
    changed = [w if i not in (6, 13) else "new" for i, w in enumerate(item)]
    rows = [
        (1, "before this, " + " ".join(changed) + " after", "", ""),
        (2, " ".join(item[:6]) + " only a short phrase of it", "", ""),
        (3, None, "", ""),
        (4, " ".join(item[5:]).upper(), "", ""),
    ]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, None), (10, "short")], "item_id int, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["matched"], r["position"]) for r in found} == {(1, 7, 18, 2), (4, 7, 15, 0)}
    assert decontaminate.contaminated(empty, benchmark).count() == 0


def _replaced(item: list[str], places) -> list[str]:
    return [f"new{i}" if i in places else w for i, w in enumerate(item)]


def test_passages_equal_brute_force(spark):
    rng = random.Random(8)
    item = [f"term{i}" for i in range(71)]
    changes = [{*range(15, 21), *range(34, 41), *range(56, 71)}]
    changes += [set(rng.sample(range(71), rng.randint(10, 30))) for _ in range(200)]
    want = {}
    for doc_id, places in enumerate(changes):
        passages = []
        for i in range(71):
            for j in range(i, 71):
                matched, length = sum(k not in places for k in range(i, j + 1)), j + 1 - i
                if not {i, j} & places and matched >= 12 and 5 * matched >= 4 * length:
                    passages.append((matched, length, -i))
        if passages:
            matched, length, before = max(passages)
            want[doc_id] = (matched, length, 1 - before)
    rows = [(i, " ".join(["first", *_replaced(item, places)]), "", "") for i, places in enumerate(changes)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {r["doc_id"]: (r["matched"], r["length"], r["position"]) for r in found} == want


def test_documents_that_start_at_a_repeated_phrase_are_found(spark):
    head, phrase, middle, end = ([f"{part}{i}" for i in range(n)] for part, n in (("h", 5), ("p", 13), ("m", 20), ("e", 20)))
    item = [*head, *phrase, *middle, *phrase, *end]
    rows = [(1, " ".join(phrase + middle), "", ""), (2, " ".join(phrase + end), "", "")]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {(r["doc_id"], r["matched"], r["position"]) for r in found} == {(1, 33, 0), (2, 33, 0)}


def test_short_items_are_found_whichever_words_were_replaced(spark):
    item = [f"term{i}" for i in range(15)]
    copies = [_replaced(item[:n], places) for n in (14, 15) for places in itertools.combinations(range(n), n - 12)]
    rows = [(i, " ".join(copy), "", "") for i, copy in enumerate(copies)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {r["doc_id"]: r["matched"] for r in found} == dict.fromkeys(range(len(rows)), 12)


def _plain_spans(text):
    """The fixed patterns, read literally."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and pii._luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds.values()) for m in re.finditer(p, text) if ok(m[0])]
    return sorted(found)


def test_base_patterns_equal_their_plain_reading():
    rng = random.Random(9)
    for _ in range(20000):
        text = "".join(rng.choices("@@..a-b_1234567890+ ()%é", k=rng.randint(1, 40)))
        assert pii.base_spans(text) == _plain_spans(text), repr(text)
    assert [k for _, k, _ in pii.base_spans("card 4111 1111 1111 1111")] == [2]


def test_skip_links_carry_labels_to_repeated_mentions(spark, empty):
    text = "Ring +44 20 7946 0958 today. " + "More text here. " * 20 + "Again: 020 7946 0958. Order 123456789012."
    spans = pii.find(spark.createDataFrame([(1, text, "", ""), (2, None, "", "")], DOCS)).orderBy("doc_id").collect()
    assert [text[s["start"] : s["end"]] for s in spans[0]["spans"]] == ["+44 20 7946 0958", "020 7946 0958"]
    assert len(spans[0]["base"]) == 1 and spans[1]["spans"] == []
    assert pii.masked("to a.b@c.example now") == "to [EMAIL] now" and pii.masked(None) is None
    assert pii.find(empty).count() == 0


def test_similar_numbers_and_any_spelling_of_at_are_found():
    def added(text):
        return [text[s:e] for s, _, e in pii.added_spans(text, pii.base_spans(text))]

    assert added("call 020 7946 0958 or 0207 946 0959") == ["020 7946 0958", "0207 946 0959"]
    assert added("Order 020 7946 0958, part 555 1212 3434.") == []
    name = "n" * 300
    for address in ("bob (aT) site.example", f"{name} [at] a.b.c.d.e.f.g.example", "a.b{AT}site (Dot) example"):
        assert added(f"write .{address}, or not (at) all") == [address]


def test_message_passing_equals_exact_marginals_on_trees():
    rng = np.random.default_rng(15)
    for _ in range(200):
        unary = rng.normal(0, 2, (5, pii.NONE + 1))
        edges = [(int(rng.integers(i)), i) for i in range(1, 5)]
        weights = rng.uniform(0.1, 4, 4)
        marginals = np.zeros_like(unary)
        for labels in itertools.product(range(pii.NONE + 1), repeat=5):
            shared = sum(w for (a, b), w in zip(edges, weights, strict=True) if labels[a] == labels[b] != pii.NONE)
            marginals[range(5), labels] += np.exp(unary[range(5), labels].sum() + shared)
        best = np.sort(marginals, axis=1)
        clear = best[:, -1] > 1.1 * best[:, -2]
        got = pii._most_likely(unary, edges, list(weights))
        assert (got == marginals.argmax(axis=1))[clear].all()


def test_toxicity_learns_clauses_from_labels(spark, empty):
    rng = random.Random(2)
    neutral = [f"{a}{b}" for a in ("lor", "mip", "dol", "sit") for b in ("em", "an", "ur", "ex", "is")]
    rows, labels = [], []
    for i in range(400):
        w = rng.choices(neutral, k=30)
        if i % 5 == 0:
            w[rng.randrange(1, 29)] = "zorgling"
        rows.append((i, " ".join(w), "", ""))
        labels.append((i, int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, DOCS)
    grammar = toxicity.learn(frame.where("doc_id < 300"), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    held_out = toxicity.score(frame.where("doc_id >= 300"), grammar).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in held_out)
    assert grammar.score(None) < 0.5 and toxicity.score(empty, grammar).count() == 0
    nothing = toxicity.learn(empty, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert nothing.score("zorgling") == 0


def _read_plainly(words, weights):
    """The clause rules of the toxicity grammar, read one by one from whole clauses."""
    clauses, clause, quoted = [], [], False
    for word in [*words, "\n"]:
        if word in toxicity.CLAUSE_ENDS:
            insults = [i for i, (w, _) in enumerate(clause) if w in weights]
            negated = {i for i in range(len(clause)) if any(w in toxicity.NEGATIONS for w, _ in clause[max(0, i - 3) : i])}
            threats = [i for i, (w, _) in enumerate(clause) if w in toxicity.THREATS and i not in negated]
            addressed = any(w in toxicity.TARGETS for w, _ in clause)
            reported = any(w in toxicity.REPORTS for w, _ in clause) or any(clause[i][1] for i in insults + threats)
            meant = [i for i in insults if i not in negated]
            threatens = bool(threats) and addressed and not reported
            if insults or threatens:
                kind = toxicity.ADDRESSED if addressed else toxicity.PLAIN
                kind = toxicity.REPORTED if reported else kind if meant else toxicity.DENIED
                clauses.append((kind, max((weights[clause[i][0]] for i in meant or insults), default=0.0), threatens))
            clause, quoted = [], quoted and word != "\n"
        else:
            quoted ^= word in toxicity.QUOTES
            clause.append((word, quoted))
    return clauses


def test_composed_transducers_equal_a_plain_reading_of_clauses():
    rng = random.Random(14)
    weights = {"zorg": 4.0, "blarg": 3.0}
    grammar = toxicity.Grammar(weights)
    known = [*weights, "not", "you", "said", "kill", '"', ".", "\n", "some", "word", "here"]
    for _ in range(5000):
        words = rng.choices(known, k=rng.randint(0, 25))
        got = grammar.clauses(" ".join(words))
        assert [(k, w, t) if w else (w, t) for k, w, t in got] == [
            (k, w, t) if w else (w, t) for k, w, t in _read_plainly(words, weights)
        ], words
