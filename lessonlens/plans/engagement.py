"""Engagement cohorts: how soon users start, and how much they watch once they do.

The regular cohort started 1 to 9998 days after sign-up; ``diffdays = 9999`` marks users
who never started. Both keep only rows with positive watch time. The density job bins
the regular cohort on three axes instead of plotting every point, so its output is
bounded by the number of occupied bins, not by the number of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.stats import correlation_p_value, pearson
from lessonlens.sources.tables import read_table
from lessonlens.sources.text import parse_user_export

NEVER_STARTED = 9999
REGULAR, NEVER = "regular", "never"


def cohort_label(never_started: int = NEVER_STARTED) -> F.Column:
    gap = F.col("diffdays")
    return (F.when((gap > 0) & (gap < never_started), F.lit(REGULAR))
            .when(gap == never_started, F.lit(NEVER)))


def cohorts(engagement: DataFrame, never_started: int = NEVER_STARTED) -> DataFrame:
    """Rows with positive duration in either cohort, labelled ``cohort``."""
    return (engagement.where(F.col("duration") > 0)
            .withColumn("cohort", cohort_label(never_started))
            .where(F.col("cohort").isNotNull()))


def engagement_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts(read_table(spark, data_dir, "engagement"))


def density(engagement: DataFrame, gap_width: float = 7, lesson_width: float = 1,
            duration_width: float = 300) -> DataFrame:
    """Rows of the regular cohort per (gap, lessons, duration) bin."""
    regular = cohorts(engagement).where(F.col("cohort") == REGULAR)
    return (regular.select(
                F.floor(F.col("diffdays") / F.lit(gap_width)).cast("bigint").alias("gap_bin"),
                F.floor(F.col("lessons") / F.lit(lesson_width)).cast("bigint").alias("lesson_bin"),
                F.floor(F.col("duration") / F.lit(duration_width)).cast("bigint").alias("duration_bin"))
            .where(F.col("lesson_bin").isNotNull())
            .groupBy("gap_bin", "lesson_bin", "duration_bin")
            .agg(F.count(F.lit(1)).alias("users")))


def engagement_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return density(read_table(spark, data_dir, "engagement"))


def never_started_density(engagement: DataFrame, lesson_width: float = 1,
                          duration_width: float = 300) -> DataFrame:
    """Rows of the never-started cohort per (lessons, duration) bin; its gap is the marker."""
    never = cohorts(engagement).where(F.col("cohort") == NEVER)
    return (never.select(
                F.floor(F.col("lessons") / F.lit(lesson_width)).cast("bigint").alias("lesson_bin"),
                F.floor(F.col("duration") / F.lit(duration_width)).cast("bigint").alias("duration_bin"))
            .groupBy("lesson_bin", "duration_bin")
            .agg(F.count(F.lit(1)).alias("users")))


def engagement_density_never(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much users who never started a lesson still watch, as binned counts."""
    return never_started_density(read_table(spark, data_dir, "engagement"))


def cohort_correlation(engagement: DataFrame) -> DataFrame:
    """Per cohort: rows, Pearson correlation of lessons and duration, and its p-value."""
    rows = cohorts(engagement).where(F.col("lessons").isNotNull())
    stats = rows.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"),
                                       pearson("lessons", "duration").alias("r"))
    enough = F.col("n") >= 3
    r = F.when(enough, F.col("r"))
    return stats.select("cohort", "n", r.alias("pearson"),
                        F.when(r.isNotNull(), correlation_p_value(F.col("r"), F.col("n").cast("double")))
                        .alias("p_value"))


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_correlation(read_table(spark, data_dir, "engagement"))


def engagement_summary(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Per exported user: days from sign-up to the first lesson, and lessons and seconds watched
    per active day. A user who never started a lesson has ``NEVER_STARTED`` days.

    A view belongs to the day it began on, not the day it was loaded.
    """
    signed_up = users.groupBy(F.col("uid").cast("bigint").alias("uid")).agg(F.min(F.col("create_date").cast("date")).alias("signup"))
    lesson = F.col("lesson_id").isNotNull()
    date = F.to_date("start_time")
    active = activity.where(F.col("uid").isNotNull()).withColumn("date", date).groupBy("uid").agg(
        F.count_distinct("date").alias("days"), F.min(F.when(lesson, F.col("date"))).alias("first"),
        F.count_distinct("date", "lesson_id").alias("lessons"), F.sum("duration").alias("seconds"))
    per_day = lambda c: F.coalesce(F.col(c) / F.col("days"), F.lit(0.0))
    return signed_up.join(active, "uid", "left").select(
        "uid", F.coalesce(F.date_diff("first", "signup"), F.lit(NEVER_STARTED)).alias("diffdays"),
        per_day("lessons").alias("lessons"), per_day("seconds").alias("duration"))


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_summary(parse_user_export(read_table(spark, data_dir, "user_export")),
                              read_table(spark, data_dir, "course_activity"))


def cohort_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Per month of sign-up and month since, the users of that cohort and how many of them watched.

    The months run from the first load day to the last. Views before the sign-up date don't count.
    A month in which a cohort was idle has a row, too.
    """
    first, last = activity.agg(F.trunc(F.min("day"), "month"), F.trunc(F.max("day"), "month")).first()
    signed_up = (users.groupBy(F.col("uid").cast("bigint").alias("uid")).agg(F.min(F.col("create_date").cast("date")).alias("signup"))
                 .withColumn("cohort", F.trunc("signup", "month").cast("date")))
    begun = F.greatest("cohort", F.lit(first))
    months = F.when(begun <= F.lit(last), F.sequence(begun, F.lit(last), F.expr("INTERVAL 1 MONTH")))
    table = signed_up.groupBy("cohort").agg(F.count("*").alias("users")).select("cohort", "users", F.explode(months).alias("month"))
    # The last view of a month tells whether any fell on the sign-up date or later.
    date = F.to_date("start_time")
    watched = (activity.where(F.col("uid").isNotNull()).groupBy("uid", F.trunc(date, "month").alias("month")).agg(F.max(date).alias("latest")))
    active = (watched.join(signed_up, "uid").where(F.col("latest") >= F.col("signup"))
              .groupBy("cohort", "month").agg(F.count("*").alias("active")))
    seen = F.coalesce("active", F.lit(0))
    return table.join(active, ["cohort", "month"], "left").select(
        "cohort", "month", "users", seen.alias("active_users"), (seen / F.col("users")).alias("retention"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new users still watch, month by month."""
    return cohort_retention(parse_user_export(read_table(spark, data_dir, "user_export")),
                            read_table(spark, data_dir, "course_activity"))
