"""Viewing-record summaries: per load day, per month and course, data quality, and
approximate counts cheap enough for the full history.

All group by the load day column ``day``, never by ``start_time``: rows that arrive late
belong to the day they were loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.columns import is_late, late_days, month_key
from lessonlens.operators.joins import broadcast_if_small
from lessonlens.plans.calendars import covered_days, day_span, weekly_periods
from lessonlens.plans.catalog import eligible_courses
from lessonlens.sources.sinks import overwrite_partitions, read_report, run_database
from lessonlens.sources.tables import DateLike, day_between, read_table

ACTIVITY_COLUMNS = ["uid", "course_id", "lesson_id", "duration", "start_time", "day"]


def _seconds() -> F.Column:
    return F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint")


def daily_viewers(activity: DataFrame) -> DataFrame:
    """Rows, distinct viewers, distinct courses and seconds watched per load day."""
    return activity.groupBy("day").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("uid").alias("viewers"),
        F.count_distinct("course_id").alias("courses"),
        _seconds().alias("seconds"))


def daily_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily viewing totals across all courses, listed or not."""
    return daily_viewers(read_table(spark, data_dir, "course_activity"))


def course_month_totals(activity: DataFrame) -> DataFrame:
    """Seconds, views and distinct viewers per (``yyyy-MM`` of the load day, course)."""
    return (activity.withColumn("month", month_key("day"))
            .groupBy("month", "course_id").agg(
                F.count(F.lit(1)).alias("views"),
                F.count_distinct("uid").alias("viewers"),
                _seconds().alias("seconds"))
            .select("month", "course_id", "views", "viewers", "seconds"))


def monthly_course_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_month_totals(read_table(spark, data_dir, "course_activity"))


AUDIT_COLUMNS = ["day", "rows", "repeated_rows", "null_uid", "null_lesson", "null_duration",
                 "unknown_course", "late_rows", "max_late_days"]


def quality_audit(activity: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per load day: repeats, null counts, courses missing from every snapshot, late rows.

    Exact repeats are found by grouping on all six columns (nulls compare equal). The rows are
    then summed up by day and course, so only those sums meet the known course ids.
    """
    known = snapshots.select("course_id").distinct().withColumn("known", F.lit(True))
    groups = activity.groupBy(*ACTIVITY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")

    def rows_where(cond):
        return F.sum(F.when(cond, copies).otherwise(0))

    late = is_late()
    sums = groups.groupBy("day", "course_id").agg(
        F.sum(copies).alias("rows"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeated_rows"),
        rows_where(F.col("uid").isNull()).alias("null_uid"),
        rows_where(F.col("lesson_id").isNull()).alias("null_lesson"),
        rows_where(F.col("duration").isNull()).alias("null_duration"),
        rows_where(late).alias("late_rows"),
        F.max(F.when(late, late_days()).otherwise(0)).alias("max_late_days"))
    return (sums.join(known, "course_id", "left")
            .withColumn("unknown_course", F.when(F.col("known").isNull(), F.col("rows")).otherwise(0))
            .groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c) for c in AUDIT_COLUMNS[1:-1]],
                                F.max("max_late_days").cast("int").alias("max_late_days"))
            .select(*AUDIT_COLUMNS))


def activity_quality_audit(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Audit every loaded day and write the rows into an audit table partitioned by day."""
    activity = read_table(spark, data_dir, "course_activity")
    audit = quality_audit(activity, read_table(spark, data_dir, "course_snapshot"))
    table = table or f"{run_database(spark)}.activity_audit"
    # Every loaded day has audit rows, so only the days written are replaced.
    overwrite_partitions(audit, table, [], partition_col="day")
    return read_report(spark, table, AUDIT_COLUMNS)


def late_rows(activity: DataFrame) -> DataFrame:
    """Per load day holding late rows: how many, the largest delay, the earliest start."""
    late = activity.where(is_late())
    return late.groupBy("day").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(late_days()).cast("int").alias("max_late_days"),
        F.min("start_time").alias("earliest_start"))


def approx_viewers(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct viewers per load day."""
    return activity.groupBy("day").agg(
        F.count(F.lit(1)).alias("views"),
        F.approx_count_distinct("uid", rsd).alias("approx_viewers"))


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_viewers(read_table(spark, data_dir, "course_activity"))


def approx_window_viewers(snapshots: DataFrame, activity: DataFrame, periods,
                          rsd: float = 0.01) -> DataFrame:
    """Per report window and grade: joined viewing rows and approximate distinct viewers."""
    spark = snapshots.sparkSession
    snapshot_days = sorted({p.snapshot_day for p in periods})
    catalog = (eligible_courses(snapshots.where(F.col("day").isin(snapshot_days)))
               .withColumnRenamed("day", "snapshot_day"))
    weights = broadcast_if_small(catalog.groupBy("snapshot_day", "course_id", "grade").agg(
        F.count(F.lit(1)).alias("weight")))
    days = F.broadcast(covered_days(spark, periods))
    span = day_span(periods)
    views = activity.where(day_between(*span)) if span else activity.limit(0)
    joined = (views.select("day", "course_id", "uid").join(days, "day")
              .join(weights, ["snapshot_day", "course_id"]))
    return joined.groupBy("report_date", "grade").agg(
        F.sum("weight").cast("bigint").alias("exact_views"),
        F.approx_count_distinct("uid", rsd).alias("approx_users"))


def approx_weekly_viewers(spark: SparkSession, data_dir: str, run_date: DateLike = "2017-07-05",
                          start: DateLike = "2017-01-01") -> DataFrame:
    return approx_window_viewers(read_table(spark, data_dir, "course_snapshot"),
                                 read_table(spark, data_dir, "course_activity"),
                                 weekly_periods(start, run_date))


def duration_quantiles(activity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of non-null durations per load day.

    ``percentile_approx`` keeps a bounded sketch per group, so a day with a third of all
    rows costs no more memory than any other; its rank error is 1 / ``accuracy``.
    """
    q = F.percentile_approx(F.col("duration").cast("double"), [0.5, 0.9], accuracy)
    return (activity.groupBy("day")
            .agg(F.count("duration").alias("values"), q.alias("q"))
            .select("day", "values", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quantiles(read_table(spark, data_dir, "course_activity"))
