"""One job for each operator: each reads its whole table from the folder and returns a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm import alignment, bytepairs, language, lexical, neargraph, packing, pieces, repeats, secrets, simhash, substrings, topk, toxicity


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language.language_report(spark.read.parquet(f"{folder}/documents.parquet"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words that earlier documents already hold in windows of 13, and what is left."""
    return substrings.repeated_words_report(spark.read.parquet(f"{folder}/documents.parquet"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 4 bits."""
    return simhash.near_duplicate_report(spark.read.parquet(f"{folder}/documents.parquet"))


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return neargraph.near_vector_report(spark.read.parquet(f"{folder}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    return toxicity.toxicity_report(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in sequences of 1024."""
    return packing.pack(spark.read.parquet(f"{folder}/documents.parquet"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document."""
    return secrets.secrets_report(spark.read.parquet(f"{folder}/documents.parquet"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that lie in strings of 100 bytes already seen earlier, and what is left."""
    return repeats.repeated_bytes_report(spark.read.parquet(f"{folder}/documents.parquet"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return bytepairs.round_trip_report(spark.read.parquet(f"{folder}/documents.parquet"))


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows with the highest inner product for every row whose id 20 divides."""
    return topk.top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def ranked_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the terms of each benchmark item best."""
    return lexical.ranked_search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how common these links are."""
    return alignment.alignment(spark.read.parquet(f"{folder}/documents.parquet"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again."""
    return pieces.round_trip_report(spark.read.parquet(f"{folder}/documents.parquet"))
