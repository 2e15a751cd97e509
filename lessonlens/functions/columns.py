"""Column expressions shared by the jobs. All are Spark built-ins, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term codes 1-8 of the course catalog and their grade labels: the first and second
# halves of grades 7, 8 and 9, then entrance-exam review and the bridge to senior school.
GRADE_LABELS = {
    1: "七年级上",
    2: "七年级下",
    3: "八年级上",
    4: "八年级下",
    5: "九年级上",
    6: "九年级下",
    7: "中考复习",
    8: "初升高衔接",
}

# Label of subtotal rows in the usage reports ("total").
SUBTOTAL_LABEL = "合计"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_labels(code: Column | str, mapping: Mapping, default=None) -> Column:
    """Map codes to labels with chained ``CASE WHEN``; unmapped codes give ``default``."""
    code = _col(code)
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == F.lit(key), F.lit(label)) if expr is None else \
            expr.when(code == F.lit(key), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator), _col(denominator))


def rounded_ratio(numerator: Column | str, denominator: Column | str, digits: int = 2,
                  default: float | None = 0.0) -> Column:
    """Round half up after dividing; a division by zero gives ``default``."""
    value = F.round(safe_ratio(numerator, denominator), digits)
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def f_measure(precision: Column | str, recall: Column | str) -> Column:
    """Per-row ``2pr / (p + r)``; null when either is null or ``p + r = 0``."""
    p, r = _col(precision), _col(recall)
    return F.try_divide(F.lit(2.0) * p * r, p + r)


def month_key(day: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def null_default(value: Column | str, default) -> Column:
    return F.coalesce(_col(value), F.lit(default))


def is_late(day: Column | str = "day", start_time: Column | str = "start_time") -> Column:
    """A row loaded on a day after the day its view started."""
    return F.to_date(_col(start_time)) < _col(day)


def late_days(day: Column | str = "day", start_time: Column | str = "start_time") -> Column:
    return F.datediff(_col(day), F.to_date(_col(start_time)))
