"""The corpus pipeline on a small folder. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from linkloom.llm.common import stored

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id bigint, text string, lang string, row string"


def prose(rng, n):
    """Plain sentences of common words, which the quality rules accept."""
    words = "the of and to in that it was for on with as his they be at one have this from had by hot but some what".split()
    words += [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "ra", "so", "te") for b in ("den", "lor", "mip", "nat", "ver")]
    sentences = []
    while n > 0:
        size = rng.randint(8, 14)
        sentences.append(" ".join(rng.choice(words) for _ in range(size)).capitalize() + ".")
        n -= size
    return " ".join(sentences)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(3)
    item = prose(rng, 40)
    texts = {i: prose(rng, 150) for i in range(20)}
    texts[20] = texts[3]
    texts[21] = re.sub(r"\w+\.$", "edited.", texts[4])
    texts[22] = f"{prose(rng, 80)} {item} {prose(rng, 80)}"
    texts[23] = f"{prose(rng, 150)} Write to ann@mail.example today."
    texts |= {24: None, 25: "", 26: "word " * 300}
    rows = [(i, t, "en", "r") for i, t in texts.items()] + [(7, texts[7], "en", "r"), (None, prose(rng, 150), "en", "r")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_drop_what_they_should_and_keep_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns
        left.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect()))
    clean = [-1, *range(20)]
    assert left[0] == sorted([*clean, 7, 20, 21, 22, 23])
    assert left[1] == [*clean, 22, 23]
    assert left[2] == left[3] == [*clean, 23]
    masked = docs.where("doc_id = 23").first().text
    assert "ann@mail.example" not in masked and masked.endswith("today.")

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {None, *range(20), 23}
