"""Engagement correlation and rating preference maps against pandas/NumPy brute force."""

import math

import numpy as np
import pytest

from lessonlens.functions.stats import t_two_sided_p
from lessonlens.plans import engagement, ratings


def _t_tail_by_integration(t, df):
    # Two-sided tail of Student's t by integrating its density on a fine grid.
    xs = np.linspace(abs(t), abs(t) + 400.0, 2_000_001)
    logc = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    dens = np.exp(logc - (df + 1) / 2 * np.log1p(xs * xs / df))
    return 2 * np.trapezoid(dens, xs)


@pytest.mark.parametrize("r,n", [(0.3, 10), (-0.8, 5), (0.05, 200), (0.9, 30)])
def test_p_value_matches_integrated_t_tail(r, n):
    df = n - 2
    t = r * math.sqrt(df / (1 - r * r))
    assert t_two_sided_p(r, n) == pytest.approx(_t_tail_by_integration(t, df), rel=1e-5, abs=1e-9)


@pytest.mark.parametrize("r", [0.2, 0.9, 0.999])
def test_p_value_two_degrees_closed_form(r):
    # With two degrees of freedom the two-sided tail is 1 - t / sqrt(2 + t^2).
    t = r * math.sqrt(2 / (1 - r * r))
    assert t_two_sided_p(r, 4) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-10)


def test_p_value_edges():
    assert t_two_sided_p(1.0, 10) == 0.0
    assert t_two_sided_p(0.0, 10) == pytest.approx(1.0)
    assert t_two_sided_p(0.5, 2) is None


def test_correlation_matches_numpy(spark, sf_dir):
    got = {r.cohort: r for r in engagement.engagement_correlation(spark, sf_dir).collect()}
    pdf = engagement.engagement_cohorts(spark, sf_dir).toPandas()
    for cohort, block in pdf.groupby("cohort"):
        r = np.corrcoef(block["lessons"], block["duration"])[0, 1]
        assert got[cohort].n == len(block)
        assert got[cohort].pearson == pytest.approx(r, abs=1e-9)
        assert got[cohort].p_value == pytest.approx(t_two_sided_p(r, len(block)), abs=1e-9)


def test_constant_cohort_gives_null(spark):
    # Made-up rows: the never-started cohort has constant lessons.
    df = spark.createDataFrame(
        [(1, 9999, 2.0, 10.0), (2, 9999, 2.0, 20.0), (3, 9999, 2.0, 30.0),
         (4, 5, 1.0, 10.0), (5, 6, 2.0, 20.0)],
        "uid bigint, diffdays int, lessons double, duration double")
    got = {r.cohort: r for r in engagement.cohort_correlation(df).collect()}
    assert got["never"].n == 3 and got["never"].pearson is None and got["never"].p_value is None
    assert got["regular"].n == 2 and got["regular"].pearson is None


def test_preference_map_matches_pandas(spark, sf_dir):
    rows = ratings.snapshot(spark, sf_dir).toPandas()
    rows = rows[rows["completion"].notna()]
    expected = {}
    for (uid, teacher), block in rows.groupby(["uid", "teacher_id"]):
        expected.setdefault(int(uid), {})[int(teacher)] = block["completion"].mean()
    got = {r.uid: r.preferences for r in ratings.teacher_preference_map(spark, sf_dir).collect()}
    assert got.keys() == expected.keys()
    for uid, prefs in expected.items():
        assert got[uid].keys() == prefs.keys()
        for teacher, mean in prefs.items():
            assert got[uid][teacher] == pytest.approx(mean, abs=1e-12)


def test_row_at_keeps_only_top_rows_per_task(spark, sf_dir):
    df = ratings.rating_row_at(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_similarity_is_symmetric(spark, sf_dir):
    users = [10000001, 10000002, 10000003]
    sims = ratings.completion_similarity(ratings.snapshot(spark, sf_dir), users).collect()
    by_pair = {(r.uid, r.other_uid): r for r in sims}
    for (u, v), row in by_pair.items():
        if (v, u) in by_pair:
            other = by_pair[(v, u)]
            assert other.common == row.common
            assert (other.pearson is None) == (row.pearson is None)
            if row.pearson is not None:
                assert other.pearson == pytest.approx(row.pearson, abs=1e-12)


def test_shared_teachers_and_similarity_match_brute_force(spark):
    # Made-up ratings: user 1 is the query user; null teachers, null completions and a
    # repeated row are included, and teacher 30 has no query-user rating.
    rows = [(1, 10, 0.2), (1, 10, 0.2), (1, 20, 0.9), (1, None, 0.5), (1, 40, None),
            (2, 10, 0.4), (2, 20, 0.7), (2, 30, 0.1), (3, 20, None), (3, 10, 0.8),
            (3, 30, 0.6), (4, 30, 0.3), (5, None, 0.2), (5, 40, 0.5)]
    df = spark.createDataFrame(rows, "uid bigint, teacher_id bigint, completion double")
    teachers = {}
    for uid, teacher, _ in rows:
        if teacher is not None:
            teachers.setdefault(uid, set()).add(teacher)
    expected = {(1, other): len(teachers[1] & ts) for other, ts in teachers.items()
                if other != 1 and teachers[1] & ts}
    got = {(r.uid, r.other_uid): r.shared_teachers for r in ratings.shared_teachers(df, [1]).collect()}
    assert got == expected

    means = {}
    for uid, teacher, value in rows:
        if teacher is not None and value is not None:
            means.setdefault(uid, {}).setdefault(teacher, []).append(value)
    means = {u: {t: float(np.mean(v)) for t, v in ts.items()} for u, ts in means.items()}
    expected = {}
    for other, ts in means.items():
        common = sorted(set(means[1]) & set(ts))
        if other != 1 and len(common) >= 2:
            x, y = [means[1][t] for t in common], [ts[t] for t in common]
            expected[(1, other)] = (len(common), float(np.corrcoef(x, y)[0, 1]))
    got = {(r.uid, r.other_uid): (r.common, r.pearson)
           for r in ratings.completion_similarity(df, [1]).collect()}
    assert got.keys() == expected.keys() and got
    for k, (n, r) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - r) < 1e-9
