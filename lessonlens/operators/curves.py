"""Per-group least-squares polynomial fits, evaluated on an integer grid.

A fit reads its group's points once: Spark aggregates the power sums of the scaled
abscissa (sum x^k for k <= 2d, sum y x^k for k <= d) per group, with partial
aggregation before the shuffle. Only one small row per group then crosses into Python,
where a (d+1)x(d+1) normal system is solved with NumPy. The abscissa is scaled per group
to [-1, 1] first, which keeps a cubic's normal equations well conditioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

MAX_DEGREE = 3


def _coef_fields() -> list[StructField]:
    return [StructField(f"c{k}", DoubleType()) for k in range(MAX_DEGREE + 1)]


def fit_polynomial(points: DataFrame, keys: list[str], x: str, y: str, degree: Column) -> DataFrame:
    """Least-squares coefficients per group of ``keys``.

    ``degree`` is a column expression of the keys (at most 3). Points with a null x or y
    are left out; a group with fewer distinct x than ``degree + 1`` is not fitted and has
    no row. Output: keys, ``degree``, ``center``, ``half_width`` and ``c0..c3`` of the
    polynomial in ``(x - center) / half_width`` (unused terms are 0).
    """
    usable = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    bounds = usable.groupBy(*keys).agg(
        F.min(x).cast("double").alias("_lo"), F.max(x).cast("double").alias("_hi"),
        F.count_distinct(x).alias("_distinct"))
    bounds = (bounds.withColumn("degree", degree.cast("int"))
              .where(F.col("_distinct") >= F.col("degree") + 1)
              .withColumn("center", (F.col("_lo") + F.col("_hi")) / 2)
              .withColumn("half_width", F.greatest((F.col("_hi") - F.col("_lo")) / 2, F.lit(1.0)))
              .select(*keys, "degree", "center", "half_width"))
    u = (F.col(x) - F.col("center")) / F.col("half_width")
    power = F.col("_powers")
    sums = [F.sum(power[k]).alias(f"s{k}") for k in range(2 * MAX_DEGREE + 1)]
    sums += [F.sum(F.col(y) * power[k]).alias(f"t{k}") for k in range(MAX_DEGREE + 1)]
    moments = (usable.join(bounds, keys).withColumn("_powers", powers(u, 2 * MAX_DEGREE))
               .groupBy(*keys, "degree", "center", "half_width").agg(*sums))
    key_fields = [f for f in moments.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField("degree", IntegerType()),
                                      StructField("center", DoubleType()),
                                      StructField("half_width", DoubleType())] + _coef_fields())
    return moments.mapInPandas(_solve_batches(keys), schema)


def _solve_batches(keys: list[str]):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coefs = np.zeros((len(batch), MAX_DEGREE + 1))
            for i, row in enumerate(batch.itertuples(index=False)):
                d = int(row.degree)
                s = [getattr(row, f"s{k}") for k in range(2 * MAX_DEGREE + 1)]
                t = [getattr(row, f"t{k}") for k in range(MAX_DEGREE + 1)]
                a = np.array([[s[r + c] for c in range(d + 1)] for r in range(d + 1)], dtype=float)
                b = np.array(t[:d + 1], dtype=float)
                coefs[i, :d + 1] = np.linalg.lstsq(a, b, rcond=None)[0]
            out = batch[keys + ["degree", "center", "half_width"]].copy()
            for k in range(MAX_DEGREE + 1):
                out[f"c{k}"] = coefs[:, k]
            yield out
    return solve


def evaluate() -> Column:
    """The fitted polynomial at column ``score`` (Horner's rule on the scaled abscissa)."""
    u = (F.col("score") - F.col("center")) / F.col("half_width")
    value = F.col("c3")
    for k in (2, 1, 0):
        value = value * u + F.col(f"c{k}")
    return value


def predict_grid(fits: DataFrame, grid_bounds: DataFrame, keys: list[str]) -> DataFrame:
    """One row per integer score from each group's ``lo`` to ``hi``: keys, score, fitted."""
    grid = (fits.join(grid_bounds, keys)
            .withColumn("score", F.explode(F.sequence(F.col("lo").cast("int"), F.col("hi").cast("int")))))
    return grid.select(*keys, "score", evaluate().alias("fitted"))


def clamp_after_min(df: DataFrame, keys: list[str], x: str = "score", y: str = "fitted") -> DataFrame:
    """From the first point where ``y`` reaches its group minimum on, hold ``y`` there.

    ``min(struct(y, x))`` over the group gives the smallest y and, among ties, the smallest
    x. This is not a running minimum: values before that point are untouched.
    """
    first_min = F.min(F.struct(F.col(y), F.col(x))).over(Window.partitionBy(*keys))
    return (df.withColumn("_m", first_min)
            .withColumn(y, F.when(F.col(x) >= F.col("_m")[x], F.col("_m")[y]).otherwise(F.col(y)))
            .drop("_m"))


def powers(x: Column, degree: int) -> Column:
    """``[1, x, x^2, ..., x^degree]`` as an array."""
    return F.array(*[F.pow(x, k) for k in range(degree + 1)])
