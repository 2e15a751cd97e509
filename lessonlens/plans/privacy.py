"""Erasing people who closed their account from the platform's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.operators.joins import broadcast_if_small
from lessonlens.session import work_path
from lessonlens.sources.tables import read_table, table_path
from lessonlens.sources.text import EXPORT_SEPARATOR, parse_user_export, split_fields, strip_whitespace


def _exported_user() -> Column:
    return split_fields(strip_whitespace(F.col("line")), EXPORT_SEPARATOR)[0].cast("bigint")


#: The tables that name users, and how.
USER_OF = {
    "course_activity": lambda: F.col("uid"),
    "ratings": lambda: F.col("uid"),
    "app_log": lambda: F.col("uid"),
    "engagement": lambda: F.col("uid"),
    "user_export": _exported_user,
}


def closed_accounts(export: DataFrame, following: DataFrame) -> DataFrame:
    """The users of one export that the following one no longer holds."""
    users = lambda lines: parse_user_export(lines).select(F.col("uid").cast("bigint").alias("closed")).distinct()
    return users(export).join(users(following), "closed", "left_anti")


def erase(table: DataFrame, user: Column, closed: DataFrame, path: str) -> tuple[int, int, int, int]:
    """Write ``table`` without the rows of ``closed`` to ``path``; rows before, removed and after, and users removed.

    Rows without a user stay. The written table is read again: if it still names a closed
    account, or doesn't hold just the other rows, the job fails.
    """
    spark = table.sparkSession
    table.join(closed, user == F.col("closed"), "left_anti").write.parquet(path)
    kept = spark.read.parquet(path)
    found = lambda rows: rows.select(user.alias("user")).join(closed, F.col("user") == F.col("closed"), "left_semi")
    removed, users = found(table).groupBy("user").agg(F.count("*").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    before, after = table.count(), kept.count()
    if before != removed + after or not found(kept).isEmpty():
        raise RuntimeError(f"closed accounts are not erased from {path}")
    return before, removed, after, users


def account_erasure(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Erase everyone who closed their account since the last export, and report what was removed.

    The cleaned tables are new ones in the folder ``target``; by default one of the run's own. The
    tables in ``data_dir`` stay as they are.
    """
    target = target or work_path(spark, "erased")
    accounts = work_path(spark, "closed_accounts")
    closed_accounts(read_table(spark, data_dir, "user_export"), read_table(spark, data_dir, "user_export_next")).write.parquet(accounts)
    closed = broadcast_if_small(spark.read.parquet(accounts))
    report = [(name, *erase(read_table(spark, data_dir, name), user(), closed, table_path(target, name))) for name, user in USER_OF.items()]
    return spark.createDataFrame(report, "table_name string, rows_before long, removed_rows long, rows_after long, removed_users long")
