"""Reading the platform's tables.

Every table is Parquet under one folder, one ``<name>.parquet`` per table. Day filters are
written as literal predicates on the ``day`` column so Spark prunes partitions (or row
groups) at the scan instead of filtering after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept ``yyyy-MM-dd`` strings or dates."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the platform's tables, by name."""
    return spark.read.parquet(table_path(data_dir, name))


def day_equals(day: DateLike, column: str = "day") -> Column:
    return F.col(column) == F.lit(as_date(day))


def day_between(start: DateLike, end: DateLike, column: str = "day") -> Column:
    """Inclusive day range, as a literal predicate the scan can push down."""
    return F.col(column).between(F.lit(as_date(start)), F.lit(as_date(end)))


def scan_partition(df: DataFrame, day: DateLike, column: str = "day") -> DataFrame:
    """The rows of one day partition of a snapshot or incremental table."""
    return df.where(day_equals(day, column))


def scan_range(df: DataFrame, start: DateLike, end: DateLike, column: str = "day") -> DataFrame:
    """The rows of an inclusive range of day partitions; empty when ``start > end``."""
    return df.where(day_between(start, end, column))


def activity_range_scan(spark: SparkSession, data_dir: str, start: DateLike = "2017-06-01",
                        end: DateLike = "2017-06-30") -> DataFrame:
    """Viewing records loaded on the days ``start`` to ``end`` inclusive.

    The range is on the load day, never on ``start_time``: a row that started in June but
    was loaded in July belongs to July's partition.
    """
    return scan_range(read_table(spark, data_dir, "course_activity"), start, end)
