"""Exam score to rank-share curves per year, track and admission tier.

Each (year, track, tier) block of the score table lists scores with the number of
candidates at or above them. Blocks overlap, so each is trimmed against the tier above;
the cumulative count is then expressed as a share of the block's largest count and a
polynomial (degree 2, 1 and 3 for tiers one to three) is fitted per block and predicted
on every integer score. All blocks are handled in one job; only one row of power sums
per block goes through Python, for the small solve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.columns import decode_labels
from lessonlens.operators.curves import clamp_after_min, fit_polynomial, predict_grid
from lessonlens.sources.tables import read_table

# Admission tier labels as stored: first, second and third tier.
TIER_1, TIER_2, TIER_3 = "一批", "二批", "三批"
# Polynomial degree of each tier's curve.
TIER_DEGREES = {TIER_1: 2, TIER_2: 1, TIER_3: 3}
BLOCK = ["year", "track", "tier"]
GROUP = ["year", "track"]


def tier_cutoffs_of(bands: DataFrame) -> DataFrame:
    """Lowest first-tier and second-tier score per year and track."""
    return bands.groupBy(*GROUP).agg(
        F.min(F.when(F.col("tier") == TIER_1, F.col("score"))).alias("tier1_cutoff"),
        F.min(F.when(F.col("tier") == TIER_2, F.col("score"))).alias("tier2_cutoff"))


def tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_cutoffs_of(read_table(spark, data_dir, "score_bands"))


def rank_ratios(bands: DataFrame) -> DataFrame:
    """Trimmed rows of each block with ``ratio = cum_count / block maximum``.

    The first tier drops its highest score; the second keeps scores under the first
    tier's lowest, the third those under the second tier's lowest. The maximum is taken
    before trimming. The cutoffs are one row per (year, track) and join on those keys.
    """
    rows = bands.where(F.col("tier").isin(TIER_1, TIER_2, TIER_3)).distinct()
    block = Window.partitionBy(*BLOCK)
    rows = (rows.withColumn("_total", F.max("cum_count").over(block))
            .withColumn("_top", F.max("score").over(block)))
    cut = tier_cutoffs_of(rows)
    rows = rows.join(cut, GROUP)
    tier = F.col("tier")
    keep = (((tier == TIER_1) & (F.col("score") < F.col("_top")))
            | ((tier == TIER_2) & (F.col("score") < F.col("tier1_cutoff")))
            | ((tier == TIER_3) & (F.col("score") < F.col("tier2_cutoff"))))
    return (rows.where(keep)
            .select(*BLOCK, "score", "cum_count",
                    F.try_divide(F.col("cum_count").cast("double"), F.col("_total").cast("double"))
                    .alias("ratio")))


def tier_rank_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_ratios(read_table(spark, data_dir, "score_bands"))


def curve_fits(points: DataFrame, degrees: dict[str, int] | None = None) -> DataFrame:
    """Polynomial coefficients per block; tiers without a degree are not fitted."""
    degree = decode_labels("tier", degrees or TIER_DEGREES)
    return fit_polynomial(points.where(degree.isNotNull()), BLOCK, "score", "ratio", degree)


def grid_bounds(points: DataFrame) -> DataFrame:
    return points.groupBy(*BLOCK).agg(F.min("score").alias("lo"), F.max("score").alias("hi"))


def rank_curves(points: DataFrame, clamp: bool = True,
                degrees: dict[str, int] | None = None) -> DataFrame:
    """Fitted rank share on every integer score of each fitted block."""
    curve = predict_grid(curve_fits(points, degrees), grid_bounds(points), BLOCK)
    return clamp_after_min(curve, BLOCK) if clamp else curve


def score_rank_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_curves(tier_rank_ratios(spark, data_dir))


def linear_curves(points: DataFrame) -> DataFrame:
    """Straight-line fit per block, predicted on its grid without flattening."""
    usable = points.where(F.col("ratio").isNotNull())
    fits = usable.groupBy(*BLOCK).agg(
        F.regr_slope("ratio", "score").alias("slope"),
        F.regr_intercept("ratio", "score").alias("intercept"),
        F.count_distinct("score").alias("_distinct")).where(F.col("_distinct") >= 2)
    grid = (fits.join(grid_bounds(points), BLOCK)
            .withColumn("score", F.explode(F.sequence("lo", "hi"))))
    return grid.select(*BLOCK, "score",
                       (F.col("intercept") + F.col("slope") * F.col("score")).alias("fitted"))


def score_curve_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_curves(tier_rank_ratios(spark, data_dir))


# Scores looked up for every year, track and tier.
LOOKUP_SCORES = [400, 500, 600, 650]


def rank_lookup(points: DataFrame, curves: DataFrame, requests: DataFrame) -> DataFrame:
    """Observed cumulative count and fitted share for each requested (block, score)."""
    observed = points.select(*BLOCK, "score", F.col("cum_count").alias("observed_rank"))
    fitted = curves.select(*BLOCK, "score", F.col("fitted").alias("fitted_ratio"))
    return (requests.join(observed, BLOCK + ["score"], "left")
            .join(fitted, BLOCK + ["score"], "left")
            .select(*BLOCK, "score", "observed_rank", "fitted_ratio"))


def score_rank_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    bands = read_table(spark, data_dir, "score_bands")
    points = rank_ratios(bands)
    wanted = F.array(*[F.struct(F.lit(t).alias("tier"), F.lit(s).alias("score"))
                       for t in (TIER_1, TIER_2, TIER_3) for s in LOOKUP_SCORES])
    requests = (bands.select(*GROUP).distinct()
                .select(*GROUP, F.inline(wanted)))
    return rank_lookup(points, rank_curves(points), requests)


def scores_of_equal_rank(bands: DataFrame) -> DataFrame:
    """For each score, the score that held the same rank in the same track a year earlier.

    A score's rank is the largest number of candidates at or above it. The earlier score is the
    highest one with at least that rank, null if there is none. A year whose track had no ranks
    the year before gives no rows.
    """
    ranks = bands.groupBy(*GROUP, "score").agg(F.max("cum_count").alias("rank")).where(F.col("rank").isNotNull())
    own = ranks.withColumn("earlier", F.lit(None).cast("int"))
    # Last year's scores take part in this year's order of ranks, so one sorted pass finds them all.
    earlier = ranks.select((F.col("year") + 1).alias("year"), "track", F.lit(None).cast("int").alias("score"), "rank", F.col("score").alias("earlier"))
    both = Window.partitionBy(*GROUP)
    down = both.orderBy(F.desc("rank")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (own.unionByName(earlier).withColumn("previous_score", F.max("earlier").over(down)).withColumn("any", F.max("earlier").over(both))
            .where(F.col("score").isNotNull() & F.col("any").isNotNull()).select(*GROUP, "score", "rank", "previous_score"))


def equivalent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam score with last year's score of the same rank."""
    return scores_of_equal_rank(read_table(spark, data_dir, "score_bands"))
