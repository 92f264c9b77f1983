"""The document operators applied to whole tables of a dataset folder.

Each function takes ``(spark, root)`` and returns one row per result with
production settings. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import (
    decontaminate,
    jaccard,
    minhash,
    packing,
    pii,
    quality,
    repeats,
    search,
    sharding,
    token_files,
    toxicity,
    warc,
)
from linkloom.sources.storage import new_state_dir
from linkloom.sources.tables import read_table

END_ID = 2


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    docs = read_table(spark, root, "documents")
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into 24 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    shuffled = sharding.shuffle_into_shards(docs, "doc_id", 24)
    return shuffled.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives with revisits, and read back."""
    folder = new_state_dir(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).drop("url", "body")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality measurements and verdict of every document."""
    rows = quality.ledger(read_table(spark, root, "documents"))
    base = ~quality.passes("base")
    return rows.withColumn("base_failed", base).withColumn("kept", ~base & quality.passes("v1"))


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as flat token files, and read back."""
    folder = new_state_dir(spark, "tokens")
    docs = read_table(spark, root, "documents")
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, folder)


def _digest_form(spans: str):
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = pii.find(read_table(spark, root, "documents"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.sha2(_digest_form("base"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, pii.KINDS), base, _digest_form("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def unrepeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated 20-word windows."""
    rest = repeats.remove_repeats(read_table(spark, root, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five folds of
    the labels."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    grammar = toxicity.learn(docs, read_table(spark, root, "labels").where(~held_out))
    scores = toxicity.score(docs, grammar)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that links of similar shingle sets connect."""
    return jaccard.similar_documents(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, of which one is kept."""
    return minhash.near_duplicates(read_table(spark, root, "documents"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = search.build_index(read_table(spark, root, "documents"))
    return search.search(index, read_table(spark, root, "benchmark"))
