"""Prepares a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and returns documents
again: toxic texts go, one document of each group of near duplicates stays, texts
contaminated by benchmark passages go, personal data is masked, and the last stage
keeps the documents that the mix of sources takes, with how often it takes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.llm.decontaminate import find_benchmark_words, with_contamination
from marklake.llm.mixture import mix_sources
from marklake.llm.personal import find_personal_data
from marklake.llm.simhash import near_duplicates
from marklake.llm.toxicity import toxicity_scores
from marklake.session import materialize, materialize_last, tables_written
from marklake.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity_scores(docs, labels, COLUMNS).where("predicted = 0").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group, that with the smallest id; repeated rows and rows without an id are rows like others."""
    rows = materialize(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, doc_id="row").join(rows.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return with_contamination(find_benchmark_words(docs, benchmark, COLUMNS)).where("not contaminated").select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    masked = find_personal_data(docs, COLUMNS).withColumn("text", F.col("redacted"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the weighted mix of sources takes, with ``times``, how often, and the sizes behind it."""
    return mix_sources(docs, keep=COLUMNS).where("times > 0").select(*COLUMNS, "size", "source_size", "target", "taken", "times")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("source_mixture", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, writing what each one keeps.

    What a stage has read and written on the way is removed once its result is stored.
    """
    docs, since = spark.read.parquet(table_path(sf_dir, "documents")), tables_written()
    for name, stage in STAGES:
        docs = materialize_last(stage(spark, docs, sf_dir), name, since)
    return docs
