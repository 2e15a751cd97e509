"""Questions about viewing records that depend on time: who watched lately, who watched at once,
and what the catalog said when a record was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.operators.joins import broadcast_if_small, task_count
from lessonlens.plans.catalog import is_eligible
from lessonlens.sources.tables import read_table


def rolling_viewers(activity: DataFrame, days: int = 28) -> DataFrame:
    """For every calendar day, the different people who watched on it or one of the ``days`` - 1 before.

    A user's day counts until it is ``days`` old or the user's next day takes over, so each adds
    one when it begins and takes one away when it ends. Only these changes, summed up per day,
    are added up over the calendar; no set of users is ever held.
    """
    name = f"viewers_{days}d"
    seen = activity.where(F.col("uid").isNotNull()).select("uid", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("uid").orderBy("day"))
    change = lambda day, by: F.struct(F.col(day).alias("day"), F.lit(by).alias("change"))
    changes = (seen.withColumn("until", F.least(F.date_add("day", days), following))
               .select(F.inline(F.array(change("day", 1), change("until", -1)))).groupBy("day").agg(F.sum("change").alias("change")))
    calendar = activity.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    # From here on there is one row for each calendar day.
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day"))
    return calendar.join(changes, "day", "left").select("day", so_far.alias(name))


def rolling_viewers_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewers of the last 28 days, for every day."""
    return rolling_viewers(read_table(spark, data_dir, "course_activity"))


def with_catalog_entry(activity: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each viewing record with its course's newest catalog entry not after the load day.

    Adds snapshot_day, terms and subjects (distinct, ascending, without nulls) and eligible, all
    null for a course not listed by then. The newest entry is carried on over the course's days, one
    row each; records then find theirs by course and day, so a popular course is spread by day.
    """
    entries = snapshots.groupBy("course_id", "day").agg(
        F.array_sort(F.collect_set("term_id")).alias("terms"), F.array_sort(F.collect_set("subject")).alias("subjects"),
        F.max(F.coalesce(is_eligible(), F.lit(False))).alias("eligible"))
    listed = entries.select("course_id", "day", F.struct(F.col("day").alias("snapshot_day"), "terms", "subjects", "eligible").alias("entry"))
    asked = activity.select("course_id", "day", F.lit(None).cast(listed.schema["entry"].dataType).alias("entry")).distinct()
    newest = F.last("entry", ignorenulls=True).over(Window.partitionBy("course_id").orderBy("day", F.col("entry").isNull()))
    found = (asked.withColumn("asked", F.lit(True)).unionByName(listed.withColumn("asked", F.lit(False)))
             .withColumn("entry", newest).where(F.col("asked") & F.col("entry").isNotNull()).select("course_id", "day", "entry"))
    return activity.join(broadcast_if_small(found), ["course_id", "day"], "left").select(*activity.columns, "entry.*")


def views_with_catalog_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewing record with the catalog entry in force when it was loaded."""
    return with_catalog_entry(read_table(spark, data_dir, "course_activity"), read_table(spark, data_dir, "course_snapshot"))


def peak_viewers(activity: DataFrame, slots: int = 96) -> DataFrame:
    """Per course and calendar day, the most different people watching at once, and the first time they did.

    A user's overlapping views of a course are one. What is left is cut at midnight, and starts
    and ends are added up along each day. A day is dealt to ``slots`` pieces: the number watching
    when a piece begins comes from the sums of those before, so no task has to walk a whole day.
    The number of tasks grows with the records, so each sorts a bounded number.
    """
    tasks = task_count(activity)
    day, slot = ["course_id", "watch_day"], ["course_id", "watch_day", "slot"]
    ends = F.timestamp_add("SECOND", "duration", "start_time")
    views = activity.where(F.col("uid").isNotNull() & (F.col("duration") > 0)).select("course_id", "uid", F.col("start_time").alias("start"), ends.alias("end")).repartition(tasks, "course_id", "uid")
    own = Window.partitionBy("course_id", "uid").orderBy("start", "end")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (views.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn("stretch", F.sum("new").over(own))
                 .groupBy("course_id", "uid", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    # An end counts no more, so a stretch that ends at midnight doesn't touch the day beginning then.
    last = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), "end"))
    midnight = lambda day: F.date_add("watch_day", day).cast("timestamp_ntz")
    daily = (stretches.withColumn("watch_day", F.explode(F.sequence(F.to_date("start"), last)))
             .select("course_id", "watch_day", F.greatest("start", midnight(0)).alias("start"), F.when(F.col("end") < midnight(1), F.col("end")).alias("end")))
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    second = F.hour("at") * 3600 + F.minute("at") * 60 + F.floor(F.second("at"))
    changes = (daily.select(*day, F.inline(F.array(change("start", 1), change("end", -1)))).where(F.col("at").isNotNull())
               .withColumn("slot", F.floor(second * slots / 86400)).repartition(tasks, *slot)
               .groupBy(*slot, "at").agg(F.sum("change").alias("change")))
    earlier = F.sum("change").over(Window.partitionBy(*day).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    begun = changes.groupBy(*slot).agg(F.sum("change").alias("change")).repartition(tasks, *day).select(*slot, F.coalesce(earlier, F.lit(0)).alias("begun"))
    watching = changes.join(begun.repartition(tasks, *slot), slot).withColumn("viewers", F.col("begun") + F.sum("change").over(Window.partitionBy(*slot).orderBy("at")))
    best = F.min(F.struct((-F.col("viewers")).alias("fewest"), "at"))
    in_slot = watching.groupBy(*slot).agg(best.alias("best")).select(*day, (-F.col("best.fewest")).alias("viewers"), F.col("best.at").alias("at"))
    return in_slot.repartition(tasks, *day).groupBy(*day).agg(best.alias("best")).select(*day, (-F.col("best.fewest")).alias("peak_viewers"), F.col("best.at").alias("peak_at"))


def peak_concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each course had the most viewers at once, day by day."""
    return peak_viewers(read_table(spark, data_dir, "course_activity"))
