"""Raw export ingest: the user export and the student roster, parsed into typed tables.

Both inputs arrive as one text line per record (a ``line`` column, or text files read with
``sources.text.read_lines``). Parsing stays in Spark's string functions; a malformed line
fails the whole run instead of being dropped, so a bad export never produces a partial table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.sources.sinks import overwrite_table, run_database, sql_over_view
from lessonlens.sources.tables import read_table
from lessonlens.sources.text import null_marker_counts, parse_roster, parse_user_export


def user_export_ingest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Parse every export line into the typed 17-column user table, save it, return it."""
    parsed = parse_user_export(read_table(spark, data_dir, "user_export"))
    table = table or f"{run_database(spark)}.user_export"
    overwrite_table(parsed, table)
    return spark.table(table)


def user_export_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field of the export: lines holding exactly ``\\N`` there, and all lines."""
    return null_marker_counts(read_table(spark, data_dir, "user_export"))


def roster_ingest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Parse the roster with its declared schema and replace the roster table with it."""
    parsed = parse_roster(read_table(spark, data_dir, "roster_csv"))
    table = table or f"{run_database(spark)}.roster"
    overwrite_table(parsed, table)
    return spark.table(table)


ROSTER_BY_AGE_SQL = "SELECT sid, age, yz, yf, yc, hf, hk FROM roster WHERE age = :age"


def roster_age_filter(spark: SparkSession, data_dir: str, age: int = 20) -> DataFrame:
    """Students of one age, queried through SQL over the parsed roster."""
    roster = parse_roster(read_table(spark, data_dir, "roster_csv"))
    return sql_over_view(roster, "roster", ROSTER_BY_AGE_SQL, {"age": age})
