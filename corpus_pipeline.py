"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that are left and the data folder, and returns the
documents with the same columns, the last one the packed pieces. `run` writes what each stage
returns to the shared folder and reads it again, so a stage never repeats an earlier one.

Null and blank texts pass all stages but the second, for which they are copies of each other.
Further columns stay as they are, only n_chars follows the text. Empty tables give empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm import packing, secrets, simhash, substrings, toxicity
from lessonlens.session import work_path


def _same_columns(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """`changed` with the columns of `documents`, and n_chars counted anew."""
    return changed.select(*(F.length("text").cast(t).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c, t in documents.dtypes))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that toxicity scores, learned from all labels, put below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = toxicity.score_toxicity(docs, labels, F.lit(True))
    return docs.join(scores.where("score >= 0.5").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, and all that have none.

    Texts count as near-duplicates if their fingerprints differ in at most 4 bits. A few changed words
    in a short text change more, so such copies stay.
    """
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages that earlier ones already hold."""
    return _same_columns(docs, substrings.cut_repeated_words(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their credentials masked."""
    return _same_columns(docs, secrets.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
