"""Recommendations: teachers from course completion, with a test on the next snapshot, and courses
that the same people watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.operators.joins import broadcast_if_small
from lessonlens.operators.similarity import most_alike_items, scores_of_new_items
from lessonlens.operators.split import complement
from lessonlens.plans.catalog import is_eligible
from lessonlens.plans.ratings import LATEST_SNAPSHOT, snapshot
from lessonlens.sources.tables import DateLike, read_table, scan_partition

RECOMMENDED = 10
BACKTEST_SNAPSHOT = "2017-07-03"


def recommend_teachers(ratings: DataFrame, k: int = RECOMMENDED, **blocks) -> DataFrame:
    """For every user, the ``k`` teachers new to them whom similar users completed most.

    Users are similar as far as their mean completions correlate over the teachers both had.
    A teacher's score is the mean completion among similar users, weighted by similarity;
    equal scores go to the smaller teacher. ``blocks`` goes to ``scores_of_new_items``.
    """
    means = ratings.groupBy(F.col("uid").alias("user"), F.col("teacher_id").alias("item")).agg(F.avg("completion").alias("value"))
    scores = scores_of_new_items(means, **blocks).withColumn("score", F.round("score", 9))
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return (scores.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("user").alias("uid"), "rank", F.col("item").alias("teacher_id"), "score"))


def teacher_recommendations(spark: SparkSession, data_dir: str, day: DateLike = LATEST_SNAPSHOT) -> DataFrame:
    """Ten teachers for every user of the latest ratings snapshot."""
    return recommend_teachers(snapshot(spark, data_dir, day))


def backtest(learned_from: DataFrame, judged_on: DataFrame, k: int = RECOMMENDED, **blocks) -> DataFrame:
    """Precision, recall and F-measure of recommendations for each user who took a new teacher since.

    Recommendations come from ``learned_from`` alone; ``judged_on`` only says which teachers
    each user has had there and not before.
    """
    taken = lambda ratings: ratings.select("uid", "teacher_id").distinct()
    new = complement(taken(judged_on), taken(learned_from), ["uid", "teacher_id"]).withColumn("new", F.lit(1))
    given = recommend_teachers(learned_from, k, **blocks).select("uid", "teacher_id", F.lit(1).alias("given"))
    counts = (new.join(given, ["uid", "teacher_id"], "full").groupBy("uid").agg(
        F.count("given").alias("recommended"), F.count("new").alias("new_teachers"), F.count(F.col("given") + F.col("new")).alias("hits"))
        .where(F.col("new_teachers") > 0))
    rated = counts.withColumn("precision", F.try_divide("hits", "recommended")).withColumn("recall", F.try_divide("hits", "new_teachers"))
    both = F.col("precision") + F.col("recall")
    return rated.withColumn("f_measure", F.try_divide(2 * F.col("precision") * F.col("recall"), both))


def recommender_backtest(spark: SparkSession, data_dir: str, learned: DateLike = BACKTEST_SNAPSHOT,
                         judged: DateLike = LATEST_SNAPSHOT) -> DataFrame:
    """How well the recommendations of one ratings snapshot foresee the next one's new teachers."""
    return backtest(snapshot(spark, data_dir, learned), snapshot(spark, data_dir, judged))


def watched_together(activity: DataFrame, courses: DataFrame, k: int = RECOMMENDED, **blocks) -> DataFrame:
    """For each of ``courses``, the ``k`` others among them whose viewers are most alike.

    Similarity is the share of people who watched both among those who watched either; equal ones go to
    the smaller course. ``blocks`` goes to ``most_alike_items``.
    """
    viewers = (activity.where(F.col("uid").isNotNull()).join(broadcast_if_small(courses), "course_id", "left_semi")
               .select(F.col("uid").alias("user"), F.col("course_id").alias("item")).distinct())
    return most_alike_items(viewers, k, **blocks).select(
        F.col("item").alias("course_id"), "rank", F.col("other").alias("other_course_id"), F.col("shared").alias("shared_viewers"), "similarity")


def also_watched_courses(spark: SparkSession, data_dir: str, day: DateLike = LATEST_SNAPSHOT) -> DataFrame:
    """What a course page shows: ten courses that the same people watched."""
    on_sale = scan_partition(read_table(spark, data_dir, "course_snapshot"), day).where(is_eligible()).select("course_id").distinct()
    return watched_together(read_table(spark, data_dir, "course_activity"), on_sale)
