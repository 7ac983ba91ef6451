"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir), where docs has the columns of the documents table,
and returns a DataFrame, which is written before the next stage reads it. All but the last
return documents again. Documents without an id are dropped at the start, as no later result
could refer to them; of documents with the same id one goes past the near-duplicate stage. Run it with ``run(spark, base_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_pairs import vocabulary_path
from quarry.llm.jobs import WORD_VOCABULARY, is_held_out
from quarry.llm.language import TRAINING_DOCS, identify_languages, training_rows
from quarry.llm.packing import pack_documents
from quarry.llm.quality import judge_documents
from quarry.llm.repeated_spans import remove_repeats
from quarry.llm.simhash import near_duplicates
from quarry.session import job_folder


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a letter; nothing can be learned from them in any language."""
    found = identify_languages(docs, training_rows(is_held_out(), docs, TRAINING_DOCS))
    return docs.join(found.filter("has_letter").select("doc_id"), "doc_id", "left_semi").select(
        docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules."""
    verdicts = judge_documents(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), job_folder(spark, "quality"))
    return docs.join(verdicts.filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Repeated rows have the same id, so one of them is chosen; else the next stage would find
    their texts in each other and cut both.
    """
    groups = near_duplicates(docs, job_folder(spark, "near-duplicates"))
    first = docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return first.select(docs.columns).dropDuplicates(["doc_id"])


def no_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take long passages that occur more than once out of the texts.

    A character that a cut splits goes as a whole. Documents stay even if nothing is left.
    """
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others")
    rest = remove_repeats(docs.select("doc_id", "text", others), job_folder(spark, "repeats"))
    whole = rest.select("doc_id", F.col("kept").alias("text"), "others.*")
    return whole.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs, job_folder(spark, "packing"), vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``base_dir`` and return the last result."""
    folder = job_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
