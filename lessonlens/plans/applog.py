"""App log jobs: a day's preview, word counts over messages and event counts per day.

Word counting explodes tokens and lets Spark's partial aggregation combine them before the
shuffle, so a very common token (or the empty token between two spaces) costs one
partial row per task, not one shuffled row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.sources.tables import DateLike, read_table, scan_partition
from lessonlens.sources.text import read_lines


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows; which rows is left to Spark (the limit stops the scan early)."""
    return df.limit(n)


def app_log_day_preview(spark: SparkSession, data_dir: str, day: DateLike = "2017-06-25",
                        n: int = 10) -> DataFrame:
    """Ten rows of one day's app log, all columns as stored."""
    return preview(scan_partition(read_table(spark, data_dir, "app_log"), day), n)


def tokens(text: F.Column) -> F.Column:
    """Tokens split at every single space; two spaces give an empty token."""
    return F.explode(F.split(text, " ", -1))


def count_words(lines: DataFrame, column: str) -> DataFrame:
    """Occurrences of every token over the non-null values of ``column``."""
    return (lines.where(F.col(column).isNotNull())
            .select(tokens(F.col(column)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts across every app log message."""
    return count_words(read_table(spark, data_dir, "app_log"), "message")


def event_counts(log: DataFrame) -> DataFrame:
    """Rows and distinct known users per (load day, event)."""
    return log.groupBy("day", "event").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("uid").alias("users"))


def app_log_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_counts(read_table(spark, data_dir, "app_log"))


def count_file_words(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every single-space token in a folder of text files, read line by line."""
    return count_words(read_lines(spark, path), "value")
