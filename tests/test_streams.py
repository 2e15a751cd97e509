"""Streams resume from their checkpoint: input arriving in two parts, with a rerun in
between and after, gives exactly the batch result."""

import shutil

import pytest
from pyspark.sql import functions as F

from lessonlens.plans import applog
from lessonlens.sources.tables import read_table
from lessonlens.streaming import jobs, runner


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def arriving(spark, sf_dir, tmp_path):
    """A data folder whose tables arrive in two parts: before and from 2017-04-01."""
    root = str(tmp_path / "data")

    def land(name, first_part):
        table = read_table(spark, sf_dir, name)
        cond = F.col("day") < F.lit("2017-04-01").cast("date")
        part = table.where(cond if first_part else ~cond)
        part.write.mode("append").parquet(f"{root}/{name}.parquet")

    return root, land


def test_word_count_stream_resumes(spark, sf_dir, arriving, tmp_path):
    root, land = arriving
    work = str(tmp_path / "work")
    land("app_log", True)
    jobs.word_count_stream(spark, root, work)
    jobs.word_count_stream(spark, root, work)  # nothing new: nothing changes
    land("app_log", False)
    got = jobs.word_count_stream(spark, root, work)
    assert _rows(got) == _rows(applog.word_count(spark, sf_dir))


def test_values_come_from_one_merged_table(spark, tmp_path):
    """Batches that were merged once aren't read again; without the mark, all of them are."""
    path, schema = str(tmp_path / "log"), "word string, count bigint"
    put = lambda number, *rows: runner.batch_log(path)(spark.createDataFrame(list(rows), schema), number)
    get = lambda: runner.latest_by_key(spark, path, ["word"], ["count"], schema)
    assert get().collect() == []
    put(0, ("a", 1), ("b", 1))
    put(1, ("a", 2))
    assert _rows(get()) == [("a", 2), ("b", 1)]
    put(0, ("a", 70), ("z", 70))  # a reader of old batches would meet these
    put(2, ("b", 5), ("c", None))
    for _ in range(2):
        assert _rows(get().where("count is not null")) == [("a", 2), ("b", 5)]
        assert all("log-merged" in f for f in get().inputFiles())
    put(3)
    put(4, ("c", 1))
    assert _rows(get()) == [("a", 2), ("b", 5), ("c", 1)]
    shutil.rmtree(f"{path}-merged/mark")
    assert _rows(get()) == [("a", 2), ("b", 5), ("c", 1), ("z", 70)]


def test_course_totals_stream_resumes(spark, sf_dir, arriving, tmp_path):
    root, land = arriving
    work = str(tmp_path / "work")
    land("course_activity", True)
    jobs.course_watch_totals_stream(spark, root, work)
    land("course_activity", False)
    got = jobs.course_watch_totals_stream(spark, root, work)
    activity = read_table(spark, sf_dir, "course_activity")
    expected = activity.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("uid").alias("viewers"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("seconds"),
        F.max("day").alias("last_day"))
    assert _rows(got) == _rows(expected)


def test_card_scores_stream_equals_batch_scores(spark, sf_dir, tmp_path):
    from lessonlens.plans import classifier
    got = jobs.user_card_scores_stream(spark, sf_dir, str(tmp_path / "work"))
    expected = classifier.user_card_scores(spark, sf_dir)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
