"""What users do over time, from viewing records that arrive day by day.

Records come in the order of their load day, at most LATE_DAYS after the date on which they
began. So once a day has arrived, nothing that began more than LATE_DAYS before it can change.
Each batch takes what was still open, adds its records, writes what is now settled to a log,
and keeps the rest as the open state of the next batch. Both lie under the batch's number and are
replaced if it runs again, so a restart from the checkpoint changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.streaming.runner import job_folder, read_log, run_available, stream_table

LATE_DAYS = 5
IDLE_MINUTES = 30
STALL_DAYS = 7

SESSIONS = ("uid bigint, session_start timestamp_ntz, session_end timestamp_ntz, views bigint, course_ids array<bigint>, "
            "seconds bigint, latest_day date")
LESSONS = "uid bigint, started_at timestamp_ntz, lesson_id bigint, latest_day date"


def settle(spark: SparkSession, records: DataFrame, work: str, schema: str,
           step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]) -> tuple[DataFrame, DataFrame]:
    """Run ``step`` on each batch of ``records`` and the state left open by the one before.

    It returns what is settled and what stays open, both with columns ``schema``. Returned are
    all settled rows and the last open ones. Two folders take turns in holding the open state.
    """
    empty = spark.createDataFrame([], schema)
    place = lambda batch_id: f"{work}/open-{batch_id % 2}"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(schema).parquet(place(batch_id - 1)) if batch_id else empty
        settled, still_open = step(batch, before)
        settled.write.mode("overwrite").parquet(f"{work}/settled/batch_id={batch_id}")
        still_open.write.mode("overwrite").parquet(place(batch_id))
        spark.createDataFrame([(batch_id,)], "number long").write.mode("overwrite").parquet(f"{work}/last/batch_id={batch_id % 2}")

    run_available(records, f"{work}/checkpoint", on_batch, output_mode="append")
    last = read_log(spark, f"{work}/last")
    if last is None:
        return empty, empty
    number = last.agg(F.max("number")).first()[0]
    return read_log(spark, f"{work}/settled").select(*empty.columns), spark.read.schema(schema).parquet(place(number))


def in_time() -> Column:
    """Whether a record was loaded at most LATE_DAYS after the date on which it began."""
    return F.col("uid").isNotNull() & (F.date_diff("day", F.to_date("start_time")) <= LATE_DAYS)


def _fixed(latest_day: str = "latest_day") -> Column:
    """The first instant at which a record yet to come can begin."""
    return F.date_sub(latest_day, LATE_DAYS).cast("timestamp_ntz")


def _with_latest_day(changed: DataFrame, rows: DataFrame) -> DataFrame:
    """``changed``, every row with the newest load day of ``rows``."""
    latest = rows.agg(F.max("latest_day")).first()[0]
    return changed.withColumn("latest_day", F.lit(latest).cast("date"))


def join_sessions(rows: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Sessions of one user that begin less than ``idle_minutes`` after another one's end, as one."""
    order = Window.partitionBy("uid").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") >= F.timestamp_add("MINUTE", F.lit(idle_minutes), before), F.lit(True))
    return (rows.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(order)).groupBy("uid", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("views").alias("views"),
        F.array_distinct(F.flatten(F.collect_list("course_ids"))).alias("course_ids"), F.sum("seconds").alias("seconds")).drop("session"))


def viewing_sessions_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each user's views in sessions that end after 30 idle minutes, the open ones included.

    A late view can extend a session or join two. A session is settled, and its state dropped, once
    no record still to come can begin within 30 minutes of its end. Null and negative durations count as 0.
    """
    work = job_folder(spark, "viewing-sessions-stream", work)
    seconds = F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0))
    views = stream_table(spark, data_dir, "course_activity").where(in_time()).select(
        "uid", F.col("start_time").alias("session_start"), F.timestamp_add("SECOND", seconds, "start_time").alias("session_end"),
        F.lit(1).cast("bigint").alias("views"), F.array("course_id").alias("course_ids"), seconds.alias("seconds"), F.col("day").alias("latest_day"))

    def step(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = before.unionByName(batch)
        sessions = _with_latest_day(join_sessions(rows), rows)
        settled = F.timestamp_add("MINUTE", F.lit(IDLE_MINUTES), "session_end") <= _fixed()
        return sessions.where(settled), sessions.where(~settled)

    settled, still_open = settle(spark, views, work, SESSIONS, step)
    return settled.unionByName(still_open).select("uid", "session_start", "session_end", "views", F.size("course_ids").cast("bigint").alias("courses"), "seconds")


def _stalls(lessons: DataFrame) -> DataFrame:
    """Lessons with ``stalled_at``, and whether the user began no other until then."""
    following = F.lead("started_at").over(Window.partitionBy("uid").orderBy("started_at"))
    return (lessons.withColumn("stalled_at", F.timestamp_add("DAY", F.lit(STALL_DAYS), "started_at"))
            .withColumn("stalls", F.coalesce(following > F.col("stalled_at"), F.lit(True))))


def stalled_learners_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each time a user began no further lesson for seven days: the last lesson, and when the week was over.

    A lesson's week is settled once no record still to come can begin in it; the lesson is then
    dropped from the state, and the stall, if it is one, stands for good. When the input ends, its last day
    is complete, so weeks that end LATE_DAYS before it are reported, too.
    """
    work = job_folder(spark, "stalled-learners-stream", work)
    lessons = stream_table(spark, data_dir, "course_activity").where(in_time() & F.col("lesson_id").isNotNull()).select(
        "uid", F.col("start_time").alias("started_at"), "lesson_id", F.col("day").alias("latest_day"))

    def step(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = before.unionByName(batch)
        weeks = _with_latest_day(_stalls(rows.groupBy("uid", "started_at").agg(F.min("lesson_id").alias("lesson_id"))), rows)
        settled = F.col("stalled_at") < _fixed()
        columns = [c.split(" ")[0] for c in LESSONS.split(", ")]
        return weeks.where(settled & F.col("stalls")).select(*columns), weeks.where(~settled).select(*columns)

    settled, still_open = settle(spark, lessons, work, LESSONS, step)
    due = _stalls(still_open).where(F.col("stalls") & (F.to_date("stalled_at") <= F.date_sub("latest_day", LATE_DAYS))).drop("stalls")
    return (settled.withColumn("stalled_at", F.timestamp_add("DAY", F.lit(STALL_DAYS), "started_at")).unionByName(due)
            .select("uid", F.col("started_at").alias("last_lesson_at"), "stalled_at", "lesson_id"))
