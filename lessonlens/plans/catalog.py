"""The course catalog as the reports see it.

The catalog is a full snapshot per ``day``. A course counts when it is recorded
(``play_type = 1``), on sale (``commodity_status = 1``) and in one of the eight terms.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.columns import GRADE_LABELS, decode_labels
from lessonlens.operators.joins import broadcast_if_small
from lessonlens.sources.database import Connection, read_table_back, write_database
from lessonlens.sources.tables import DateLike, as_date, read_table

CATALOG_COLUMNS = ["day", "grade", "subject", "course_id", "updated_day"]


def is_eligible(play_type: int = 1, commodity_status: int = 1, first_term: int = 1,
                last_term: int = 8) -> Column:
    """Recorded, on sale, and in a known term."""
    return ((F.col("play_type") == play_type) & (F.col("commodity_status") == commodity_status)
            & F.col("term_id").between(first_term, last_term))


def eligible_courses(snapshots: DataFrame, labels: Mapping[int, str] = GRADE_LABELS) -> DataFrame:
    """Distinct ``(day, grade, subject, course_id, updated_day)`` of eligible rows.

    A course listed in two terms gives two rows; the subject is kept as stored.
    """
    terms = sorted(labels)
    return (snapshots
            .where(is_eligible(first_term=terms[0], last_term=terms[-1]))
            .select("day",
                    decode_labels("term_id", labels).alias("grade"),
                    "subject", "course_id",
                    F.to_date("updated_at").alias("updated_day"))
            .distinct())


def eligible_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled eligible catalog of every snapshot day."""
    return eligible_courses(read_table(spark, data_dir, "course_snapshot")).select(*CATALOG_COLUMNS)


def course_totals(snapshots: DataFrame) -> DataFrame:
    """Distinct eligible courses per snapshot day; 0 for a day with none eligible."""
    course = F.when(is_eligible(), F.col("course_id"))
    return snapshots.groupBy("day").agg(F.count_distinct(course).alias("total_courses"))


def catalog_course_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denominator of the usage reports' course share, for every snapshot day."""
    return course_totals(read_table(spark, data_dir, "course_snapshot"))


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Courses added, removed, kept and edited between consecutive snapshot days.

    Works on one row per (day, course) with its latest edit: one aggregation, then a
    full join of each day with the day before on ``course_id``.
    """
    per_course = (snapshots.groupBy("day", "course_id")
                  .agg(F.max("updated_at").alias("last_edit")))
    # One row per snapshot day: a handful per year, so it is broadcast.
    pairs = F.broadcast(
        per_course.select("day").distinct()
        .withColumn("previous_day", F.lag("day").over(Window.orderBy("day")))
        .where(F.col("previous_day").isNotNull()))
    cur_side = pairs.join(per_course, "day").select(
        "day", "previous_day", "course_id", F.col("last_edit").alias("cur_edit"))
    prev_side = (pairs.join(per_course.withColumnRenamed("day", "previous_day"), "previous_day")
                 .select("day", "previous_day", "course_id", F.col("last_edit").alias("prev_edit")))
    both = cur_side.join(prev_side, ["day", "previous_day", "course_id"], "full")
    cur, prev = F.col("cur_edit"), F.col("prev_edit")
    counts = both.groupBy("day", "previous_day").agg(
        F.count_if(prev.isNull()).alias("added"),
        F.count_if(cur.isNull()).alias("removed"),
        F.count_if(cur.isNotNull() & prev.isNotNull()).alias("kept"),
        F.count_if(cur > prev).alias("edited"))
    return (pairs.join(counts, ["day", "previous_day"], "left")
            .select("day", "previous_day",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ["added", "removed", "kept", "edited"]]))


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the catalog changed between each snapshot day and the one before it."""
    return snapshot_diff(read_table(spark, data_dir, "course_snapshot"))


def history(snapshots: DataFrame) -> DataFrame:
    """From when to when each version of a catalog entry was valid, from full copies per ``day``.

    A version is one combination of values in all other columns. It is valid from the first copy
    of an unbroken run that holds it until the next copy without it; null if the last one still does.
    """
    version = [c for c in snapshots.columns if c != "day"]
    rows = snapshots.distinct()
    # One row for each copy of the catalog, so its window is small.
    order = Window.orderBy("day")
    copies = snapshots.select("day").distinct().select("day", F.row_number().over(order).alias("copy"), F.lead("day").over(order).alias("following"))
    place = F.row_number().over(Window.partitionBy(*version).orderBy("day"))
    newest = F.max(F.struct("copy", "following"))
    return (rows.join(broadcast_if_small(copies), "day").withColumn("run", F.col("copy") - place).groupBy(*version, "run")
            .agg(F.min("day").alias("valid_from"), newest.alias("newest")).select(*version, "valid_from", F.col("newest.following").alias("valid_to")))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as one history table instead of full copies."""
    return history(read_table(spark, data_dir, "course_snapshot"))


def catalog_export_rows(snapshots: DataFrame, day: DateLike) -> DataFrame:
    """Distinct eligible ``(course_id, term_id, subject, updated_at)`` of one snapshot day."""
    return (snapshots.where(F.col("day") == F.lit(as_date(day))).where(is_eligible())
            .select("course_id", "term_id", "subject", "updated_at").distinct())


# Declared column types of the exported catalog table.
EXPORT_COLUMN_TYPES = "course_id BIGINT, term_id INT, subject VARCHAR(200), updated_at TIMESTAMP"


def catalog_database_export(spark: SparkSession, data_dir: str, conn: Connection,
                            table: str = "eligible_catalog",
                            day: DateLike = "2017-07-04") -> DataFrame:
    """Write one snapshot day's eligible catalog to a database table; read it back.

    The table is created with declared column types and replaced on every run.
    """
    rows = catalog_export_rows(read_table(spark, data_dir, "course_snapshot"), day)
    write_database(rows, conn, table, EXPORT_COLUMN_TYPES)
    return read_table_back(spark, conn, table)
