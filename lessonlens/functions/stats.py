"""Small statistical helpers: Pearson correlation as a Spark aggregate, and Student's t
tail probability for its p-value.

``corr`` divides by zero on a constant column, which fails under ANSI mode, so the
correlation is written with population moments and ``try_divide``: a constant side gives
null. The t tail is the regularised incomplete beta function, evaluated with a continued
fraction in a vectorised pandas UDF; it runs on one aggregated row per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation of two columns; null when either is constant or n < 2."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def _log_beta(a: float, b: float) -> float:
    from math import lgamma
    return lgamma(a) + lgamma(b) - lgamma(a + b)


def _beta_fraction(a: float, b: float, x: float, iterations: int = 300, eps: float = 1e-15) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, iterations + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = np.exp(a * np.log(x) + b * np.log1p(-x) - _log_beta(a, b))
    if x < (a + 1.0) / (a + b + 2.0):
        return float(front * _beta_fraction(a, b, x) / a)
    return float(1.0 - front * _beta_fraction(b, a, 1.0 - x) / b)


def t_two_sided_p(r: float, n: float) -> float | None:
    """Two-sided p-value of a correlation ``r`` over ``n`` points (Student's t, n - 2 df)."""
    if r is None or n is None or np.isnan(r) or n < 3:
        return None
    r = max(-1.0, min(1.0, float(r)))
    if abs(r) == 1.0:
        return 0.0
    df = n - 2.0
    t2 = r * r * df / (1.0 - r * r)
    return regularized_beta(df / 2.0, 0.5, df / (df + t2))


@pandas_udf(DoubleType())
def correlation_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    """Vectorised over rows of aggregated (r, n); null where r is null or n < 3."""
    return pd.Series([t_two_sided_p(None if pd.isna(a) else a, None if pd.isna(b) else b)
                      for a, b in zip(r, n)], dtype="float64")
