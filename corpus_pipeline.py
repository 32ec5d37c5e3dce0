"""Preparing a document corpus for training: filter, deduplicate, decontaminate and pack.

STAGES lists the steps in order.  Each takes (spark, docs, folder), where
``folder`` holds the other tables (``labels``, ``benchmark``), and returns a
DataFrame; all but the last return documents with the columns they came with and
``__row``, a key of each row by which decisions are applied, as ids may be
missing or repeat.
``run`` writes each stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.llm.decontaminate import benchmark_matches
from rowtally.llm.near_duplicates import near_duplicates
from rowtally.llm.packing import pack_documents
from rowtally.llm.quality import fit_quality, keep_quality
from rowtally.llm.queries import tokenizer_file
from rowtally.session import new_work_dir, persist_table


ROW = "__row"


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key of each row, written so that every later read sees the same keys."""
    if ROW in docs.columns:
        return docs
    return persist_table(docs.withColumn(ROW, F.monotonically_increasing_id()), new_work_dir(spark, "keyed"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row is not listed."""
    return docs.join(rows.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)


def quality_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, fitted on the labelled ones, scores below 0.3."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("labelled"), "quality")
    texts = docs.select("doc_id", "text")
    weights = fit_quality(texts.join(labels, texts["doc_id"] == labels["labelled"]), "doc_id", "text", "quality")
    if ROW not in docs.columns:
        docs = docs.withColumn(ROW, F.monotonically_increasing_id())
    return keep_quality(docs, weights, 0.3)


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of blank rows that repeat an id and text."""
    docs = _keyed(spark, docs)
    found = near_duplicates(docs, ROW).where("NOT kept").select("doc_id")
    blank = docs.where(r"doc_id IS NOT NULL AND NOT coalesce(text, '') RLIKE '\\S'")
    first = blank.groupBy("doc_id", "text").agg(F.min(ROW).alias(ROW))
    repeated = blank.join(first.select(ROW), ROW, "left_anti").select(F.col(ROW).alias("doc_id"))
    return _without(docs, persist_table(found.unionByName(repeated), new_work_dir(spark, "copies")))


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _keyed(spark, docs)
    leaks = benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=ROW)
    return _without(docs, persist_table(leaks, new_work_dir(spark, "leaks")))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality filter", quality_filter),
    ("near duplicates", near_duplicate_filter),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = persist_table(stage(spark, docs, folder), new_work_dir(spark, name.replace(" ", "-")))
    return docs
