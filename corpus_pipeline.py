"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of ``(spark, docs, root)`` that works on all its
predecessor kept. ``run`` writes each stage's result as Parquet in the shared
checkpoint folder and reads it back for the next, so a lost executor never
costs more than the stage at hand. All stages but the last return the columns
of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import decontaminate, jaccard, packing, pii, quality
from linkloom.llm.common import stored
from linkloom.llm.queries import END_ID, tokenizer_file
from linkloom.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return quality.ledger(whole, "row").where(quality.passes("v1")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles,
    similar from 0.8. The one with the smallest id stays; rows without an id
    all stay. Of several rows with one id, that with the smallest text stays.

    Which ids go is settled on ids alone and stored first, so Spark knows how few they
    are and need not shuffle the texts to leave them out."""
    groups = jaccard.similar_documents(docs, words=5, percent=80)
    copies = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    ids = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
    repeated = stored(ids.where("n > 1").select("doc_id"), "repeated-ids")
    rest = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    one_row = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")
    of_several = rest.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(one_row).select("row.*")
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(of_several)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain passages of benchmark items."""
    leaks = decontaminate.contaminated(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in every text by its kind in square brackets."""
    return pii.mask(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
