"""Hand-worked cases of word counts, engagement, scorecards and next-day scores, on made-up rows."""

import datetime as dt

import pytest

from lessonlens.plans import applog, classifier, engagement, recommender

D, T = dt.date, dt.datetime


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"The the  the.\r\n\nb\tc d\re ")
    (tmp_path / "b.txt").write_bytes("é the\n".encode())
    got = {r["word"]: r["count"] for r in applog.count_file_words(spark, str(tmp_path)).collect()}
    assert got == {"The": 1, "the": 2, "": 3, "the.": 1, "b\tc": 1, "d": 1, "e": 1, "é": 1}


def test_engagement_summary(spark):
    users = spark.createDataFrame([("1", "2017-01-03"), ("1", "2017-01-02"), ("2", "2017-01-01"), ("3", "2017-01-01")], "uid string, create_date string")
    views = spark.createDataFrame([
        (1, 11, 60, T(2017, 1, 5, 23), D(2017, 1, 7)), (1, 11, 60, T(2017, 1, 5, 23), D(2017, 1, 7)), (1, 12, None, T(2017, 1, 6), D(2017, 1, 7)),
        (2, None, 30, T(2017, 1, 1), D(2017, 1, 1)), (None, 5, 9, T(2017, 1, 1), D(2017, 1, 1)), (9, 5, 9, T(2017, 1, 1), D(2017, 1, 1)),
    ], "uid bigint, lesson_id bigint, duration bigint, start_time timestamp_ntz, day date")
    got = {tuple(r) for r in engagement.engagement_summary(users, views).collect()}
    assert got == {(1, 3, 1.0, 60.0), (2, 9999, 0.0, 30.0), (3, 9999, 0.0, 0.0)}


def test_scorecard(spark):
    day = D(2017, 7, 1)
    rec = spark.createDataFrame([(day, 0.2, 0.5, 0.4, 0.5), (day, 0.4, 1.0, None, 0.0), (day, None, 0.0, 0.0, 0.0), (D(2017, 7, 2), 1.0, 1.0, 1.0, 1.0)],
                                "day date, rec_pv_rate double, rec_course_rate double, rec_duration_rate double, recall_rate double")
    scene = spark.createDataFrame([(day, 0.1, 0.2, 0.3), (day, 0.3, None, 0.5)], "day date, sce_pv_rate double, sce_course_rate double, sce_duration_rate double")
    (row,) = recommender.scorecard(rec, scene).collect()
    want = dict(rec_pv_rate=0.3, sce_pv_rate=0.2, rec_course_rate=0.5, sce_course_rate=0.2, rec_duration_rate=0.2, sce_duration_rate=0.4, recall_rate=0.5 / 3)
    assert row["report_date"] == day and all(row[k] == pytest.approx(v) for k, v in want.items())
    # The first row has precision and recall of one half, the second no recall; the third has neither.
    assert row["f_measure"] == pytest.approx(0.25)


def test_next_day_scores(spark, sf_dir):
    scores = classifier.user_card_next_day_scores(spark, sf_dir)
    rows = scores.selectExpr("count(*) n", "avg(int(is_card = prediction)) hits", "avg(is_card) share", "min(probability) low", "max(probability) high").first()
    assert rows["n"] == spark.read.parquet(f"{sf_dir}/user_export_next.parquet").count()
    assert rows["hits"] >= max(rows["share"], 1 - rows["share"]) and 0 <= rows["low"] <= rows["high"] <= 1
