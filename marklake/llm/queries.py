"""Corpus-preparation jobs over whole tables: functions of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.llm.chats import format_chats
from marklake.llm.decontaminate import contamination_report
from marklake.llm.embeddings import near_duplicate_vectors
from marklake.llm.lexical import rank_documents
from marklake.llm.mixture import mix_sources
from marklake.llm.pages import main_text
from marklake.llm.passages import remove_repeated_passages
from marklake.llm.personal import personal_data_report
from marklake.llm.simhash import near_duplicates
from marklake.llm.token_files import read_token_ids, write_token_files
from marklake.llm.tokens import count_tokens
from marklake.llm.toxicity import held_out, toxicity_scores
from marklake.llm.whitening import whiten
from marklake.session import scratch_path
from marklake.sources.tables import table_path

CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of every document's words that stand in passages of benchmark items."""
    return contamination_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix weighted by source takes of every document."""
    return mix_sources(_table(spark, base_dir, "documents"))


def token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048.

    Uses the lower-casing 49k vocabulary in the folder TOKENIZER_DIR unless given another file.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(_table(spark, base_dir, "documents"), vocabulary, ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints chain within three bits."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that stand in passages found elsewhere, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, base_dir, "documents"), ["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings that links of cosine 0.9 or more join."""
    return near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    scored = toxicity_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def chat_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged conversations as training text, without snapshots of longer ones."""
    return format_chats(_table(spark, base_dir, "conversations"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(_table(spark, base_dir, "pages"), ["page_id", "url"]).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data_report(_table(spark, base_dir, "documents"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def token_archive(spark: SparkSession, base_dir: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Stores the token ids of all documents in compressed files, and checks what the files hold.

    Uses the byte-level 50k vocabulary in the folder TOKENIZER_DIR unless given another
    file, and a new folder under the work folder unless given one.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_token_files(_table(spark, base_dir, "documents"), tokenizer, folder or scratch_path(spark, "token-files"))
    return read_token_ids(index, ["doc_id", "start"]).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def white_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whiten(_table(spark, base_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
