"""Catalog history, retention of new users and scores of equal rank, worked out by hand on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from lessonlens.plans.catalog import history
from lessonlens.plans.engagement import cohort_retention
from lessonlens.plans.scores import scores_of_equal_rank

D, T = dt.date, dt.datetime


def test_catalog_versions_by_hand(spark):
    """A version that returns has two rows, nulls are equal, and trailing spaces count."""
    first, second, third, fourth = D(2017, 2, 1), D(2017, 3, 1), D(2017, 3, 9), D(2017, 5, 1)
    rows = [(1, "a", first), (1, "a", first), (1, "a", second), (1, "a ", third), (1, "a", fourth),
            (2, None, first), (2, None, second), (2, None, third), (3, "b", second), (None, None, fourth)]
    table = spark.createDataFrame(rows, "course_id bigint, subject string, day date")
    found = history(table)
    assert found.columns == ["course_id", "subject", "valid_from", "valid_to"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, "a", first, third), (1, "a ", third, fourth), (1, "a", fourth, None),
        (2, None, first, fourth), (3, "b", second, third), (None, None, fourth, None)], key=str)
    for day in (first, second, third, fourth):
        valid = found.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        assert sorted(map(str, valid.select("course_id", "subject").collect())) == sorted(
            map(str, table.where(F.col("day") == F.lit(day)).select("course_id", "subject").distinct().collect()))
    assert history(table.limit(0)).collect() == []


def test_retention_by_hand(spark):
    users = spark.createDataFrame([("1", "2017-01-20"), ("1", "2017-02-03"), ("2", "2017-01-02"), ("2", "2017-01-02"), ("3", "2017-03-31"), ("4", "2016-11-05"), ("5", "2017-09-01")],
                                  "uid string, create_date string")
    views = [(1, T(2017, 1, 19, 23), D(2017, 1, 19)),   # the day before signing up
             (1, T(2017, 2, 1), D(2017, 2, 1)), (2, T(2017, 1, 2), D(2017, 1, 3)), (2, T(2017, 2, 28, 23, 59), D(2017, 3, 2)),
             (3, T(2017, 3, 30), D(2017, 3, 30)), (None, T(2017, 3, 1), D(2017, 3, 1)), (9, T(2017, 3, 1), D(2017, 3, 1))]
    activity = spark.createDataFrame(views, "uid bigint, start_time timestamp_ntz, day date")
    got = sorted(map(tuple, cohort_retention(users, activity).collect()))
    jan, feb, mar, old = D(2017, 1, 1), D(2017, 2, 1), D(2017, 3, 1), D(2016, 11, 1)
    assert got == [(old, jan, 1, 0, 0.0), (old, feb, 1, 0, 0.0), (old, mar, 1, 0, 0.0),
                   (jan, jan, 2, 1, 0.5), (jan, feb, 2, 2, 1.0), (jan, mar, 2, 0, 0.0), (mar, mar, 1, 0, 0.0)]
    assert cohort_retention(users, activity.limit(0)).collect() == []


def test_scores_of_equal_rank_by_hand(spark):
    rows = [(2015, "x", "1", 600, 10), (2015, "x", "1", 590, 25), (2015, "x", "2", 590, 30), (2015, "x", "1", 580, None), (2015, "x", "1", 570, 40),
            (2016, "x", "1", 610, 10), (2016, "x", "1", 605, 11), (2016, "x", "1", 595, 30), (2016, "x", "1", 500, 41), (2016, "x", "1", 490, None),
            (2016, "y", "1", 610, 10), (2018, "x", "1", 610, 10)]
    bands = spark.createDataFrame(rows + rows[:3], "year int, track string, tier string, score int, cum_count bigint")
    assert sorted(map(tuple, scores_of_equal_rank(bands).collect())) == [
        (2016, "x", 500, 41, None), (2016, "x", 595, 30, 590), (2016, "x", 605, 11, 590), (2016, "x", 610, 10, 600)]
