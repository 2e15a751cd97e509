"""Recommender scorecard: daily means of the recommender's and the scene's evaluation rates.

The two evaluation tables hold any number of rows per day. Each side is averaged per day
before the join on ``day``; joining raw rows would form a per-day product whose means are
the same but whose size grows with the square of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.columns import f_measure
from lessonlens.plans.calendars import days_in
from lessonlens.sources.sinks import overwrite_partitions, read_report, run_database
from lessonlens.sources.tables import DateLike, day_between, read_table

REC_RATES = ["rec_pv_rate", "rec_course_rate", "rec_duration_rate", "recall_rate"]
SCENE_RATES = ["sce_pv_rate", "sce_course_rate", "sce_duration_rate"]
SCORECARD_COLUMNS = ["report_date", "rec_pv_rate", "sce_pv_rate", "rec_course_rate",
                     "sce_course_rate", "rec_duration_rate", "sce_duration_rate", "recall_rate",
                     "f_measure"]


def row_f_measure() -> F.Column:
    """Per-row F-measure with the course rate as precision and the recall rate as recall."""
    return f_measure("rec_course_rate", "recall_rate")


def daily_means(df: DataFrame, rates: list[str]) -> DataFrame:
    """Rows per day and the unweighted mean of each rate, nulls skipped."""
    return df.groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                 *[F.avg(c).alias(c) for c in rates])


def rec_eval_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_means(read_table(spark, data_dir, "rec_eval"), REC_RATES)


def scene_eval_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_means(read_table(spark, data_dir, "scene_eval"), SCENE_RATES)


def daily_f_measure(rec: DataFrame) -> DataFrame:
    """Mean of per-row F-measures per day; rows without a value are skipped."""
    f = row_f_measure()
    return rec.groupBy("day").agg(F.count(f).alias("scored_rows"), F.avg(f).alias("f_measure"))


def f_measure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_f_measure(read_table(spark, data_dir, "rec_eval"))


def scorecard(rec: DataFrame, scene: DataFrame) -> DataFrame:
    """One row per day present on both sides."""
    rec_side = rec.groupBy("day").agg(*[F.avg(c).alias(c) for c in REC_RATES],
                                      F.avg(row_f_measure()).alias("f_measure"))
    scene_side = scene.groupBy("day").agg(*[F.avg(c).alias(c) for c in SCENE_RATES])
    return (rec_side.join(scene_side, "day")
            .withColumnRenamed("day", "report_date").select(*SCORECARD_COLUMNS))


def recommender_scorecard(rec: DataFrame, scene: DataFrame, start: DateLike,
                          end: DateLike) -> DataFrame:
    """The scorecard of the days ``start`` to ``end``, pruned at the scans."""
    window = day_between(start, end)
    return scorecard(rec.where(window), scene.where(window))


def recommender_scorecard_daily(spark: SparkSession, data_dir: str, start: DateLike = "2017-06-15",
                                end: DateLike = "2017-07-12", table: str | None = None) -> DataFrame:
    """Backfill the scorecard for ``start`` to ``end`` into a table, one partition per day."""
    card = recommender_scorecard(read_table(spark, data_dir, "rec_eval"),
                                 read_table(spark, data_dir, "scene_eval"), start, end)
    table = table or f"{run_database(spark)}.recommender_scorecard"
    overwrite_partitions(card, table, days_in(start, end))
    return read_report(spark, table, SCORECARD_COLUMNS)
