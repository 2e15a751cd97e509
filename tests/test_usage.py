"""Usage reports on small made-up catalogs: subtotal levels, double-listed courses,
calendars, and partition writes that are idempotent and never leave stale periods."""

import datetime as dt

import pyarrow as pa
import pytest

from pyspark.sql import functions as F
from lessonlens.operators.joins import spread_join

D = dt.date
T = dt.datetime
SNAP_SCHEMA = ("course_id bigint, term_id int, subject string, play_type int, commodity_status int, "
               "updated_at timestamp_ntz, day date")
ACT_SCHEMA = "uid bigint, course_id bigint, lesson_id bigint, duration bigint, start_time timestamp_ntz, day date"


@pytest.fixture()
def tables(spark):
    snap_day = D(2017, 3, 1)
    snapshots = spark.createDataFrame([
        (1, 1, "数学", 1, 1, T(2017, 2, 27), snap_day),
        (1, 2, "数学", 1, 1, T(2017, 2, 27), snap_day),   # the same course in two terms
        (2, 1, "语文", 1, 1, T(2017, 1, 5), snap_day),
        (3, 1, None, 1, 1, T(2017, 1, 5), snap_day),      # no subject
        (4, 1, "数学", 2, 1, T(2017, 1, 5), snap_day),    # not recorded: ineligible
        (5, 9, "数学", 1, 1, T(2017, 1, 5), snap_day),    # unknown term: ineligible
        (2, 1, "语文", 1, 1, T(2017, 1, 5), snap_day),    # a repeated row
    ], SNAP_SCHEMA)
    activity = spark.createDataFrame([
        (10, 1, 101, 120, T(2017, 2, 27, 8), D(2017, 2, 27)),
        (11, 1, 102, 60, T(2017, 2, 27, 9), D(2017, 2, 27)),
        (10, 2, 201, 600, T(2017, 2, 26, 9), D(2017, 2, 27)),  # late: counts on its load day
        (None, 2, 201, 30, T(2017, 2, 27, 9), D(2017, 2, 27)),
        (12, 4, 401, 999, T(2017, 2, 27, 9), D(2017, 2, 27)),  # ineligible course
        (12, 3, None, 300, T(2017, 2, 28, 9), D(2017, 2, 28)),
    ], ACT_SCHEMA)
    return snapshots, activity


def test_rows_of_one_key_are_joined_in_several_tasks(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    rows = spark.range(4000).select(F.least(F.lit(7), F.col("id") + 7).alias("course_id"), F.col("id").alias("uid"))
    listed = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c")], "course_id int, subject string")
    joined = spread_join(rows, listed, ["course_id"], "uid", 16)
    assert joined.columns == ["course_id", "uid", "subject"]
    assert joined.groupBy("subject").agg(F.count_distinct("uid")).orderBy("subject").collect() == [("a", 4000), ("b", 4000)]
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 4 and max(sizes) < 4000


def test_a_table_is_copied_in_many_tasks(spark):
    """One partition of a large table would hold all copies of all of its rows."""
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    listed = spark.range(1000).withColumnRenamed("id", "course_id").coalesce(1)
    rows = spark.range(1000).select(F.col("id").alias("course_id"), F.col("id").alias("uid"))
    joined = spread_join(rows, listed, ["course_id"], "uid", 16)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    copied = plan[plan.index("Generate explode"):]
    assert "Repartition 16, true" in copied and joined.count() == 1000
