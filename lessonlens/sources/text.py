"""Raw text inputs: line files, the ``\\x01``-separated user export and the comma roster.

Parsing is done with Spark's own string functions, so it runs inside code generation.
Bad input fails the job with ``raise_error`` rather than being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The 17 fields of one user export line, in file order.
USER_EXPORT_FIELDS = [
    "uid", "create_date", "status", "is_card", "last_time", "create_days", "login_days", "pv",
    "lesson_num", "duration_num", "topic_posting_num", "topic_up_num", "topic_reply_num",
    "talk_posting_num", "talk_up_num", "talk_reply_num", "circlepv",
]
USER_EXPORT_STRINGS = {"uid", "create_date", "last_time"}
NULL_MARKER = "\\N"
EXPORT_SEPARATOR = "\x01"

ROSTER_SCHEMA = StructType([
    StructField("sid", StringType()), StructField("age", IntegerType()),
    StructField("yz", StringType()), StructField("yf", StringType()),
    StructField("yc", StringType()), StructField("hf", StringType()),
    StructField("hk", StringType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in column ``value``."""
    return spark.read.text(path)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def split_fields(col: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty trailing fields."""
    return F.split(col, _regex_literal(separator), -1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in text)


def _checked_integer(field: Column, name: str, cast: str = "bigint") -> Column:
    parsed = field.try_cast(cast)
    message = F.concat(F.lit(f"not an integer in field {name}: "), F.coalesce(field, F.lit("<missing>")))
    return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def user_export_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """The stripped line split into its fields, as array column ``fields``."""
    return lines.select(split_fields(strip_whitespace(F.col(column)), EXPORT_SEPARATOR).alias("fields"))


def parse_user_export(lines: DataFrame, column: str = "line") -> DataFrame:
    """Typed 17-column user table; a field that is exactly ``\\N`` becomes 0 (or ``'0'``).

    A line without exactly 17 fields, or with a non-integer integer field, fails the job.
    """
    fields = F.col("fields")
    wrong_count = F.size(fields) != len(USER_EXPORT_FIELDS)
    count_error = F.raise_error(F.concat(F.lit("expected 17 fields, got "), F.size(fields).cast("string")))
    numbers = F.array(*(F.get(fields, i) for i, name in enumerate(USER_EXPORT_FIELDS) if name not in USER_EXPORT_STRINGS))
    wrong = F.filter(numbers, lambda v: (v != NULL_MARKER) & v.try_cast("bigint").isNull())
    number_error = F.raise_error(F.concat(F.lit("not an integer: "), F.get(wrong, F.lit(0))))
    # Every column is read from the checked fields, so no choice of columns skips the checks.
    checked = F.when(wrong_count, count_error).when(F.size(wrong) > 0, number_error).otherwise(fields)
    cols = []
    for i, name in enumerate(USER_EXPORT_FIELDS):
        raw = F.get(fields, i)
        value = F.when(raw == F.lit(NULL_MARKER), F.lit("0")).otherwise(raw)
        if name not in USER_EXPORT_STRINGS:
            value = value.cast("bigint")
        cols.append(value.alias(name))
    return user_export_fields(lines, column).select(checked.alias("fields")).select(*cols)


def null_marker_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Per export field: lines where the field is exactly ``\\N``, and all lines."""
    fields = F.col("fields")
    counts = user_export_fields(lines, column).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.get(fields, i) == F.lit(NULL_MARKER)).alias(f"n{i}")
          for i in range(len(USER_EXPORT_FIELDS))])
    pairs = ", ".join(f"'{name}', n{i}" for i, name in enumerate(USER_EXPORT_FIELDS))
    return counts.selectExpr(f"stack({len(USER_EXPORT_FIELDS)}, {pairs}) AS (field, null_markers)",
                             "lines")


def parse_roster(lines: DataFrame, column: str = "line") -> DataFrame:
    """Roster lines split on every comma into the seven declared columns.

    No quoting and no trimming; fields after the seventh are ignored. A line with fewer
    than seven fields, or an age that is not an integer, fails the job.
    """
    fields = F.split(F.col(column), ",", -1)
    too_short = F.size(fields) < len(ROSTER_SCHEMA.fields)
    short_error = F.raise_error(F.concat(F.lit("roster line has too few fields: "), F.col(column)))
    cols = []
    for i, field in enumerate(ROSTER_SCHEMA.fields):
        raw = F.get(fields, i)
        if i == 0:  # every line passes through the first column's check
            raw = F.when(too_short, short_error).otherwise(raw)
        if isinstance(field.dataType, IntegerType):
            raw = _checked_integer(raw, field.name, "int")
        cols.append(raw.alias(field.name))
    return lines.select(*cols)
