"""Classifier quality laws and the error bounds of the approximate aggregates."""

import math

import pytest
from pyspark.sql import functions as F

from lessonlens.plans import activity, applog, classifier
from lessonlens.sources.tables import read_table


@pytest.fixture(scope="module")
def holdout(spark, sf_dir):
    return classifier.user_card_holdout_accuracy(spark, sf_dir).first()


def test_holdout_beats_majority_class(spark, sf_dir, holdout):
    split = classifier.user_train_test_split(spark, sf_dir)
    n = split.count()
    assert holdout.train_rows == math.floor(0.8 * n) and holdout.train_rows + holdout.test_rows == n
    test = split.where(~F.col("is_train"))
    ones = test.where("is_card = 1").count()
    majority = max(ones, holdout.test_rows - ones) / holdout.test_rows
    assert majority <= holdout.accuracy <= 1.0


def test_model_trains_on_the_published_split(spark, sf_dir):
    flagged = classifier.user_train_test_split(spark, sf_dir).select("uid", "is_train")
    used = classifier.prepared_rows(spark, sf_dir, classifier.BoostingParams()).select("uid", "is_train")
    assert flagged.exceptAll(used).count() == 0 and used.exceptAll(flagged).count() == 0


def test_grown_export_is_fitted_anew(spark, sf_dir, tmp_path):
    folder = str(tmp_path)
    lines = read_table(spark, sf_dir, "user_export")
    lines.limit(200).write.parquet(f"{folder}/user_export.parquet")
    before = classifier.feature_ranges(spark, folder)
    # A made-up user with more page views than any other.
    fields = lines.first()[0].strip().split("\x01")
    fields[7] = "99999999"
    spark.createDataFrame([("\x01".join(fields),)], "line string").write.mode("append").parquet(f"{folder}/user_export.parquet")
    after = classifier.feature_ranges(spark, folder)
    assert before != after


def test_importances_and_curve(spark, sf_dir, holdout):
    imp = classifier.user_card_classifier(spark, sf_dir).collect()
    assert {r.feature for r in imp} == set(classifier.FEATURES)
    assert all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-6)
    curve = {r["round"]: r.accuracy for r in classifier.user_card_boosting_curve(spark, sf_dir).collect()}
    assert sorted(curve) == list(range(1, 101))
    assert curve[100] == pytest.approx(holdout.accuracy, abs=1e-12)


def test_scores_are_consistent(spark, sf_dir):
    scores = classifier.user_card_scores(spark, sf_dir)
    assert scores.count() == read_table(spark, sf_dir, "user_export").count()
    assert scores.where("probability < 0 or probability > 1").count() == 0
    assert scores.where("(probability > 0.5) != (prediction = 1)").count() == 0


def test_approx_viewers_within_five_percent(spark, sf_dir):
    acts = read_table(spark, sf_dir, "course_activity")
    exact = {r.day: r.n for r in acts.groupBy("day").agg(F.count_distinct("uid").alias("n")).collect()}
    for r in activity.approx_daily_viewers(spark, sf_dir).collect():
        assert abs(r.approx_viewers - exact[r.day]) <= 0.05 * exact[r.day] + 1e-9


def test_duration_quantile_ranks_within_one_percent(spark, sf_dir):
    acts = read_table(spark, sf_dir, "course_activity").where(F.col("duration").isNotNull()).toPandas()
    got = {r.day: r for r in activity.approx_duration_quantiles(spark, sf_dir).collect()}
    for day, block in acts.groupby("day"):
        values = block["duration"].sort_values().to_numpy()
        n = len(values)
        row = got[day]
        assert row["values"] == n
        for q, v in ((0.5, row.median), (0.9, row.p90)):
            lo = (values < v).sum()
            hi = (values <= v).sum()
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_day_preview_is_a_sub_multiset(spark, sf_dir):
    rows = applog.app_log_day_preview(spark, sf_dir).collect()
    day = read_table(spark, sf_dir, "app_log").where("day = DATE'2017-06-25'")
    assert len(rows) == min(10, day.count())
    preview = spark.createDataFrame(rows, day.schema)
    assert preview.exceptAll(day).count() == 0
