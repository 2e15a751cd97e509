"""Column ranges and min-max scaling.

The ranges are one aggregation (partial per task, then one final row). Scaling reads
that single row of 2 x columns numbers back and applies it as literals, so no join is
needed and what travels to the executors never grows with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with ``min_<c>`` and ``max_<c>`` for every column ``c``."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def ranges_long(df: DataFrame, cols: list[str], name_col: str = "feature") -> DataFrame:
    """One row per column: its name, minimum, maximum and range."""
    wide = column_ranges(df, cols)
    pairs = ", ".join(f"'{c}', `min_{c}`, `max_{c}`" for c in cols)
    return (wide.selectExpr(f"stack({len(cols)}, {pairs}) AS ({name_col}, min_value, max_value)")
            .withColumn("value_range", F.col("max_value") - F.col("min_value")))


def fitted_ranges(df: DataFrame, cols: list[str]) -> dict:
    """``{min_<c>: ..., max_<c>: ...}`` over all rows: one aggregation, one row back."""
    return column_ranges(df, cols).first().asDict()


def apply_ranges(df: DataFrame, cols: list[str], ranges: dict) -> DataFrame:
    """Scale each column by fitted ranges as ``(x - min) / (max - min)``, a double.

    A column that was constant when fitted (``min == max``) becomes 0.
    """
    scaled = {}
    for c in cols:
        lo, hi = ranges[f"min_{c}"], ranges[f"max_{c}"]
        if lo is None or hi is None or hi == lo:
            scaled[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
            continue
        scaled[c] = (F.col(c) - F.lit(lo)).cast("double") / F.lit(float(hi - lo))
    return df.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in df.columns])


def min_max_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column by ``(x - min) / (max - min)`` over all rows, as a double.

    A constant column (``min == max``) becomes 0 in every row, not NaN.
    """
    return apply_ranges(df, cols, fitted_ranges(df, cols))
