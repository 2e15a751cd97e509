"""Importing viewing records from an operational database into the platform's tables.

The source query runs inside the database; Spark reads its result in parallel ranges of
a numeric key and writes it as a table partitioned by load day, replacing the imported
days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlens.sources.database import Connection, Ranges, read_database
from lessonlens.sources.sinks import overwrite_partitions


def activity_database_import(spark: SparkSession, conn: Connection, query: str, ranges: Ranges,
                             table: str) -> DataFrame:
    """Read ``query`` in parallel ranges and replace its days in ``table``."""
    rows = read_database(spark, conn, query, ranges)
    overwrite_partitions(rows, table, [], partition_col="day")
    return spark.table(table)
