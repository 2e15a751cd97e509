"""Score curves against a NumPy least-squares fit of the same points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lessonlens.plans import scores

DEGREES = {"一批": 2, "二批": 1, "三批": 3}


def _numpy_curves(points):
    out = {}
    for (year, track, tier), block in points.groupby(["year", "track", "tier"]):
        fit = block.dropna(subset=["ratio"])
        degree = DEGREES[tier]
        if fit["score"].nunique() < degree + 1:
            continue
        coef = np.polynomial.polynomial.Polynomial.fit(fit["score"], fit["ratio"], degree)
        grid = np.arange(block["score"].min(), block["score"].max() + 1)
        values = coef(grid)
        m = int(np.argmin(values))
        values[m:] = values[m]
        for s, v in zip(grid, values):
            out[(year, track, tier, int(s))] = float(v)
    return out


def test_polynomial_curves_match_numpy(spark, sf_dir):
    points = scores.tier_rank_ratios(spark, sf_dir)
    expected = _numpy_curves(points.toPandas())
    got = {(r.year, r.track, r.tier, r.score): r.fitted
           for r in scores.score_rank_curves(spark, sf_dir).collect()}
    assert got.keys() == expected.keys()
    worst = max(abs(got[k] - expected[k]) for k in got)
    assert worst < 1e-7


def test_clamp_holds_from_first_minimum(spark):
    df = spark.createDataFrame(
        [("g", 1, 3.0), ("g", 2, 1.0), ("g", 3, 2.0), ("g", 4, 1.0), ("g", 5, 4.0),
         ("h", 1, 5.0)], "k string, score int, fitted double")
    from lessonlens.operators.curves import clamp_after_min
    rows = sorted(tuple(r) for r in clamp_after_min(df, ["k"]).collect())
    assert rows == [("g", 1, 3.0), ("g", 2, 1.0), ("g", 3, 1.0), ("g", 4, 1.0), ("g", 5, 1.0),
                    ("h", 1, 5.0)]


def test_lookup_covers_every_request(spark, sf_dir):
    out = scores.score_rank_lookup(spark, sf_dir)
    groups = scores.read_table(spark, sf_dir, "score_bands").select("year", "track").distinct().count()
    assert out.count() == groups * 3 * 4
    assert out.select("year", "track", "tier", "score").distinct().count() == out.count()
    curves = scores.score_rank_curves(spark, sf_dir)
    joined = out.join(curves, ["year", "track", "tier", "score"])
    bad = joined.where(F.abs(F.col("fitted") - F.col("fitted_ratio")) > 1e-12).count()
    assert bad == 0


def test_unfitted_block_has_no_curve(spark):
    # A made-up block with two distinct scores cannot carry a cubic.
    points = spark.createDataFrame(
        [(2020, "t", "三批", 100, 5, 0.5), (2020, "t", "三批", 101, 4, 0.4),
         (2020, "t", "二批", 300, 4, 0.4), (2020, "t", "二批", 310, 2, 0.2)],
        "year int, track string, tier string, score int, cum_count bigint, ratio double")
    curves = scores.rank_curves(points).collect()
    assert {r.tier for r in curves} == {"二批"}
    assert len(curves) == 11
    fitted = {r.score: r.fitted for r in curves}
    assert fitted[300] == pytest.approx(0.4)
    assert fitted[305] == pytest.approx(0.3)
    assert fitted[310] == pytest.approx(0.2)
