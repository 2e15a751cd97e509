"""Course completion ratings by user and teacher: snapshot summaries, preference maps and
user-to-user similarity.

Similarity is asked for a short list of query users. The ratings are first cut to the
teachers those users rated (a semi-join on the teacher), and only those rows are
aggregated per (user, teacher) and joined to the query users' rows on the teacher, so the
work grows with the raters of the query users' teachers, never with all ratings or all
pairs of users. Adaptive execution measures the query side at run time and broadcasts
it when it is small; a hot teacher on the other side is then read in place instead of
being shuffled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.stats import pearson
from lessonlens.operators.joins import broadcast_if_small
from lessonlens.sources.tables import DateLike, read_table, scan_partition

LATEST_SNAPSHOT = "2017-07-04"
QUERY_USERS = [10000001, 10000002, 10000003]


def snapshot(spark: SparkSession, data_dir: str, day: DateLike = LATEST_SNAPSHOT) -> DataFrame:
    return scan_partition(read_table(spark, data_dir, "ratings"), day)


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct teachers and rows with a completion value."""
    return ratings.groupBy("uid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("teacher_id").alias("teachers"),
        F.count("completion").alias("rated"))


def ratings_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_users(snapshot(spark, data_dir))


def teacher_summary(ratings: DataFrame) -> DataFrame:
    """Per teacher: rows, distinct raters, rows with a value and mean completion.

    Distinct raters are counted through a (teacher, user) shuffle, so a teacher rated by
    a large share of all users is spread over many tasks.
    """
    return ratings.groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("uid").alias("raters"),
        F.count("completion").alias("rated"),
        F.avg("completion").alias("mean_completion"))


def teacher_completion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each teacher's courses are completed in the latest ratings snapshot."""
    return teacher_summary(snapshot(spark, data_dir))


def row_at(df: DataFrame, order: list, position: int) -> DataFrame:
    """The row at 0-based ``position`` in ``order``; Spark keeps only the top rows per task."""
    return df.orderBy(*order).offset(position).limit(1)


def rating_row_at(spark: SparkSession, data_dir: str, position: int = 1) -> DataFrame:
    order = [F.col("uid").asc(), F.col("teacher_id").asc(), F.col("product_id").asc(),
             F.col("completion").asc_nulls_first()]
    return row_at(snapshot(spark, data_dir), order, position).select("teacher_id", "uid", "completion")


def filter_members(df: DataFrame, column: str, values: list) -> DataFrame:
    return df.where(F.col(column).isin(values))


RATINGS_USERS = [10000001, 10000002, 10000003, 10000050, 99]


def ratings_for_users(spark: SparkSession, data_dir: str, users: list[int] | None = None) -> DataFrame:
    rows = filter_members(snapshot(spark, data_dir), "uid", users or RATINGS_USERS)
    return rows.select("uid", "teacher_id", "product_id", "completion")


def teacher_means(ratings: DataFrame) -> DataFrame:
    """Mean completion per (uid, teacher); pairs without any value are absent."""
    return (ratings.where(F.col("completion").isNotNull())
            .groupBy("uid", "teacher_id").agg(F.avg("completion").alias("mean")))


def preference_map(ratings: DataFrame) -> DataFrame:
    """One row per user: a map from teacher to mean completion."""
    return (teacher_means(ratings).groupBy("uid")
            .agg(F.map_from_entries(F.collect_list(F.struct("teacher_id", "mean"))).alias("preferences")))


def teacher_preference_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return preference_map(snapshot(spark, data_dir))


def of_shared_teachers(ratings: DataFrame, users: list[int]) -> DataFrame:
    """Rating rows of the teachers that any of ``users`` rated."""
    teachers = filter_members(ratings, "uid", users).select("teacher_id").distinct()
    return ratings.join(broadcast_if_small(teachers), "teacher_id", "left_semi")


def shared_teachers(ratings: DataFrame, users: list[int]) -> DataFrame:
    """For each query user, every other user sharing a teacher, and how many they share."""
    pairs = of_shared_teachers(ratings, users).select("uid", "teacher_id").distinct()
    mine = filter_members(pairs, "uid", users).withColumnRenamed("uid", "query_uid")
    return (mine.join(pairs, "teacher_id")
            .where(F.col("uid") != F.col("query_uid"))
            .groupBy(F.col("query_uid").alias("uid"), F.col("uid").alias("other_uid"))
            .agg(F.count(F.lit(1)).alias("shared_teachers")))


def common_teachers(spark: SparkSession, data_dir: str, users: list[int] | None = None) -> DataFrame:
    return shared_teachers(snapshot(spark, data_dir), users or QUERY_USERS)


def completion_similarity(ratings: DataFrame, users: list[int], min_common: int = 2) -> DataFrame:
    """Pearson correlation of mean completions over the teachers both users rated."""
    means = teacher_means(of_shared_teachers(ratings.where(F.col("completion").isNotNull()), users))
    mine = (filter_members(means, "uid", users)
            .select(F.col("uid").alias("query_uid"), "teacher_id", F.col("mean").alias("mine")))
    joined = mine.join(means, "teacher_id").where(F.col("uid") != F.col("query_uid"))
    return (joined.groupBy(F.col("query_uid").alias("uid"), F.col("uid").alias("other_uid"))
            .agg(F.count(F.lit(1)).alias("common"), pearson("mine", "mean").alias("pearson"))
            .where(F.col("common") >= min_common))


def user_completion_similarity(spark: SparkSession, data_dir: str,
                               users: list[int] | None = None) -> DataFrame:
    return completion_similarity(snapshot(spark, data_dir), users or QUERY_USERS)
