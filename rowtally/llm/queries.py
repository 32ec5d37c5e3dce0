"""Queries that run the corpus operators over a folder of tables, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.llm import near_duplicates as near
from rowtally.llm.decontaminate import benchmark_matches
from rowtally.llm.hard_negatives import hard_negatives
from rowtally.llm.hamming import nearest_codes, sign_code
from rowtally.llm.language_model import fit_language_model, score_texts
from rowtally.llm.licences import known_licences, licence_scan
from rowtally.llm.packing import pack_documents
from rowtally.llm.phrases import collocations
from rowtally.llm.quality import fit_quality, score_quality
from rowtally.llm.repeated_passages import remove_repeated_passages
from rowtally.llm.token_files import read_token_files, write_token_files
from rowtally.session import new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or slightly edited."""
    return benchmark_matches(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def _fold(column: str) -> Column:
    """One of five folds of documents, by the checksum of the id's text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(5))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a classifier fitted on the labels outside fold 0."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where(_fold("doc_id") != 0)
    weights = fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"), "doc_id", "text", "quality")
    return (score_quality(docs, weights)
            .select("doc_id", (_fold("doc_id") == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one that stays."""
    return near.near_duplicates(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, one row per piece, with a checksum of its ids."""
    pieces = pack_documents(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back, with a checksum of each document's ids."""
    corpus = write_token_files(_documents(spark, folder), new_work_dir(spark, "token-files"),
                               tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, corpus).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence text or notice."""
    return licence_scan(_documents(spark, folder), known_licences(spark))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth vector among all vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(vectors, vectors.where("vec_id % 20 = 0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of the documents outside fold 1."""
    docs = _documents(spark, folder)
    model = fit_language_model(docs.where(_fold("doc_id") != 1), new_work_dir(spark, "language-model"))
    return (score_texts(docs, model)
            .select("doc_id", (_fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with a seventh of the labels moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return hard_negatives(vectors.select("vec_id", "embedding", label.alias("label"), (F.col("vec_id") % 100 == 0).alias("anchor")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that stand out most from their parts."""
    return collocations(_documents(spark, folder))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to earlier ones in strings of 50 bytes, and a digest of what stays."""
    out = remove_repeated_passages(_documents(spark, folder))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
