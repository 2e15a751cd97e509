"""Streaming versions of the reports: results kept current as records arrive.

Every job takes ``work``, the folder of its checkpoints and outputs (a new folder under
the shared work folder when omitted). Calling a job again with the same ``work``
resumes: rows already counted are not counted again, and nothing is lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.columns import f_measure, is_late, late_days
from lessonlens.plans.applog import tokens
from lessonlens.plans.classifier import card_model, feature_ranges, score_users
from lessonlens.plans.calendars import Period, days_in, weekly_periods
from lessonlens.plans.usage import HISTORY_START, REPORT_COLUMNS, RUN_DATE, usage_report
from lessonlens.sources.tables import DateLike, as_date, read_table
from lessonlens.sources.text import parse_user_export
from lessonlens.streaming.runner import (batch_log, job_folder, latest_by_key, read_log, run_available,
                                         stream_table)


def word_count_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Occurrences of every single-space token of the app log messages."""
    work = job_folder(spark, "word-count-stream", work)
    log = stream_table(spark, data_dir, "app_log")
    counts = (log.where(F.col("message").isNotNull())
              .select(tokens(F.col("message")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    run_available(counts, f"{work}/checkpoint", batch_log(f"{work}/log"))
    return latest_by_key(spark, f"{work}/log", ["word"], ["count"], "word string, count bigint")


def late_activity_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per load day with late rows: how many, the largest delay and the earliest start."""
    work = job_folder(spark, "late-activity-stream", work)
    activity = stream_table(spark, data_dir, "course_activity")
    late = (activity.where(is_late())
            .groupBy("day").agg(F.count(F.lit(1)).alias("late_rows"),
                                F.max(late_days()).cast("int").alias("max_late_days"),
                                F.min("start_time").alias("earliest_start")))
    run_available(late, f"{work}/checkpoint", batch_log(f"{work}/log"))
    return latest_by_key(spark, f"{work}/log", ["day"], ["late_rows", "max_late_days", "earliest_start"],
                         "day date, late_rows bigint, max_late_days int, earliest_start timestamp_ntz")


def course_watch_totals_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running views, distinct viewers, seconds and last load day per course.

    Distinct viewers come from a second stream that keeps each (course, viewer) pair
    once in its state store, spread by the pair's hash rather than held per course, and
    counts the new pairs per course.
    """
    work = job_folder(spark, "course-watch-stream", work)
    activity = stream_table(spark, data_dir, "course_activity")
    totals = activity.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("seconds"),
        F.max("day").alias("last_day"))
    viewers = (activity.where(F.col("uid").isNotNull())
               .dropDuplicates(["course_id", "uid"])
               .groupBy("course_id").agg(F.count(F.lit(1)).alias("viewers")))
    run_available(totals, f"{work}/totals-checkpoint", batch_log(f"{work}/totals"))
    run_available(viewers, f"{work}/viewers-checkpoint", batch_log(f"{work}/viewers"))
    t = latest_by_key(spark, f"{work}/totals", ["course_id"], ["views", "seconds", "last_day"],
                      "course_id bigint, views bigint, seconds bigint, last_day date")
    v = latest_by_key(spark, f"{work}/viewers", ["course_id"], ["viewers"], "course_id bigint, viewers bigint")
    return (t.join(v, "course_id", "left")
            .select("course_id", "views", F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
                    "seconds", "last_day"))


REC_RATES = ["rec_pv_rate", "rec_course_rate", "rec_duration_rate", "recall_rate"]
SCENE_RATES = ["sce_pv_rate", "sce_course_rate", "sce_duration_rate"]


def recommender_scorecard_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per day with rows on both sides: mean rates of each side and the mean F-measure.

    Each side is its own running aggregation; the scorecard joins their latest values,
    so a day seen on one side only has no row until the other side arrives.
    """
    work = job_folder(spark, "scorecard-stream", work)
    rec = stream_table(spark, data_dir, "rec_eval").groupBy("day").agg(
        *[F.avg(c).alias(c) for c in REC_RATES],
        F.avg(f_measure("rec_course_rate", "recall_rate")).alias("f_measure"))
    scene = stream_table(spark, data_dir, "scene_eval").groupBy("day").agg(
        *[F.avg(c).alias(c) for c in SCENE_RATES])
    run_available(rec, f"{work}/rec-checkpoint", batch_log(f"{work}/rec"))
    run_available(scene, f"{work}/scene-checkpoint", batch_log(f"{work}/scene"))
    r = latest_by_key(spark, f"{work}/rec", ["day"], REC_RATES + ["f_measure"],
                      "day date, " + ", ".join(f"{c} double" for c in REC_RATES + ["f_measure"]))
    s = latest_by_key(spark, f"{work}/scene", ["day"], SCENE_RATES,
                      "day date, " + ", ".join(f"{c} double" for c in SCENE_RATES))
    return r.join(s, "day").select(
        F.col("day").alias("report_date"), "rec_pv_rate", "sce_pv_rate", "rec_course_rate",
        "sce_course_rate", "rec_duration_rate", "sce_duration_rate", "recall_rate", "f_measure")


def user_card_scores_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Score exported users with the trained card model as export files arrive.

    The model and its scaling ranges come from the training job over ``data_dir`` (trained
    once per session); each new line is parsed, scaled with those ranges and scored.
    Batches append to a per-batch log, so a replayed batch replaces its own rows.
    """
    work = job_folder(spark, "card-scores-stream", work)
    model, ranges = card_model(spark, data_dir), feature_ranges(spark, data_dir)
    scored = score_users(model, parse_user_export(stream_table(spark, data_dir, "user_export")), ranges)
    run_available(scored, f"{work}/checkpoint", batch_log(f"{work}/scores"), output_mode="append")
    log = read_log(spark, f"{work}/scores")
    if log is None:
        return spark.createDataFrame([], "uid string, is_card bigint, probability double, prediction int")
    return log.select("uid", "is_card", "probability", "prediction")


STREAM_CATALOG_DAY = "2017-07-04"


def usage_report_stream(spark: SparkSession, data_dir: str, periods: list[Period], work: str,
                        subject_once: bool = False) -> DataFrame:
    """The usage report of ``periods``, kept current from the viewing stream.

    Each micro-batch stages its viewing rows under its own batch folder (partitioned by
    load day). The first batch then writes the report of every period (most periods
    have catalog rows even without viewing); later batches recompute only the periods
    covering a day they touched, from all rows staged for those periods' days, and
    replace those periods' report partitions. A late row thus updates its own period
    however late it arrives, and a replayed batch rewrites the same files. A marker is
    written once all periods have been; a first batch that dies before is done in full again.
    """
    report_path, staged_path, complete_path = f"{work}/report", f"{work}/staged", f"{work}/complete"
    snapshots = read_table(spark, data_dir, "course_snapshot")
    activity_schema = read_table(spark, data_dir, "course_activity").schema

    def write_report(chosen: list[Period], activity: DataFrame) -> None:
        report = usage_report(snapshots, activity, chosen, subject_once=subject_once)
        (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("report_date").parquet(report_path))

    def mark_complete() -> None:
        spark.range(1, numPartitions=1).select(F.lit(len(periods)).alias("periods")).write.mode("overwrite").parquet(complete_path)

    def covering(days: set[dt.date]) -> list[Period]:
        return [p for p in periods if any(p.period_start <= d <= p.period_end for d in days)]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{staged_path}/batch_id={batch_id}"
        # One task for each day or part of a large day, instead of a file for each task and day.
        batch.select("day", "course_id", "uid", "lesson_id", "duration").hint("rebalance", "day") \
            .write.mode("overwrite").partitionBy("day").parquet(folder)
        if _exists(spark, complete_path):
            touched = {r[0] for r in spark.read.parquet(folder).select("day").distinct().collect()}
            chosen = covering(touched)
        else:
            chosen = list(periods)
        if not chosen:
            return
        needed = sorted({d for p in chosen for d in days_in(p.period_start, p.period_end)})
        staged = (spark.read.option("basePath", staged_path).parquet(staged_path)
                  .where(F.col("day").isin(needed)))
        write_report(chosen, staged)
        if len(chosen) == len(periods):
            mark_complete()

    activity = stream_table(spark, data_dir, "course_activity")
    run_available(activity, f"{work}/checkpoint", on_batch, output_mode="append")
    if not _exists(spark, complete_path):  # no viewing record has arrived yet
        write_report(list(periods), spark.createDataFrame([], activity_schema))
        mark_complete()
    return spark.read.parquet(report_path).select(*REPORT_COLUMNS)


def usage_report_daily_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                              start: DateLike = HISTORY_START, end: DateLike = STREAM_CATALOG_DAY,
                              catalog_day: DateLike = STREAM_CATALOG_DAY) -> DataFrame:
    """The daily usage report of ``start`` to ``end`` against one catalog, from the stream."""
    work = job_folder(spark, "usage-daily-stream", work)
    snapshot_day = as_date(catalog_day)
    periods = [Period(d, d, d, snapshot_day) for d in days_in(start, end)]
    return usage_report_stream(spark, data_dir, periods, work)


def usage_report_weekly_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                               run_date: DateLike = RUN_DATE, start: DateLike = HISTORY_START) -> DataFrame:
    """The weekly usage report (7-day windows ending the day before ``run_date``), from the
    stream: a late row updates the one window holding its load day."""
    work = job_folder(spark, "usage-weekly-stream", work)
    return usage_report_stream(spark, data_dir, weekly_periods(start, run_date), work)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet output has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
