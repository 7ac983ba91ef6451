"""Ready-made jobs of (spark, base_dir) over the tables of web text and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_pairs import vocabulary_path
from quarry.llm.captures import archive_pages
from quarry.llm.language import TRAINING_DOCS, identify_languages, training_rows
from quarry.llm.lexicon import encode_documents
from quarry.llm.licences import scan_licences
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.packing import pack_documents
from quarry.llm.phrases import mine_collocations
from quarry.llm.quality import judge_documents
from quarry.llm.repeat_index import RepeatIndex
from quarry.llm.simhash import near_duplicates
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.session import job_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter on which language models are tested."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether the risk-controlled rules keep it."""
    return judge_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"),
                           job_folder(spark, "quality"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through the capture index."""
    return archive_pages(_table(spark, base_dir, "pages"), job_folder(spark, "captures"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return encode_documents(_table(spark, base_dir, "documents"), vocabulary_path(BYTE_VOCABULARY))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    found = identify_languages(docs, training_rows(is_held_out(), docs, TRAINING_DOCS))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, base_dir, "documents"), job_folder(spark, "near-duplicates"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte passages found elsewhere."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    index = RepeatIndex(spark, job_folder(spark, "repeats"))
    index.add(docs)
    return index.remove_repeats(docs).drop("kept")


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as read back from compressed files of token ids."""
    segments = write_token_files(_table(spark, base_dir, "documents"), job_folder(spark, "token-files"),
                                 vocabulary_path(WORD_VOCABULARY))
    return read_token_files(segments)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 token ids."""
    return pack_documents(_table(spark, base_dir, "documents"), job_folder(spark, "packing"),
                          vocabulary_path(WORD_VOCABULARY))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    table = _table(spark, base_dir, "embeddings")
    return nearest_neighbours(table, table.filter(F.col("vec_id") % 20 == 0))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names, by phrase and by notice."""
    return scan_licences(_table(spark, base_dir, "documents").select("doc_id", "text"), job_folder(spark, "licences"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most strongly."""
    return mine_collocations(_table(spark, base_dir, "documents").select("lang", "text"), job_folder(spark, "phrases"))
