"""What the free-form JSON properties of events hold."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.sources.tables import read_table

PROFILE = "path string, type string, occurrences long, events long, min_number double, max_number double"
TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _members(pairs: list[tuple[str, object]]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a name is repeated")
    return found


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_PARSER = json.JSONDecoder(object_pairs_hook=_members, parse_int=float, parse_constant=_no_constant)


def values_in(text: str | None) -> Iterator[tuple[str, str, float | None]]:
    """Path, type and number (if it is one) of every value in a JSON text, the whole text first, at '$'.

    A null text is 'missing'. Text that isn't one JSON value, repeats a name within an object or is
    nested more deeply than the parser goes (about a thousand levels) is 'malformed'.
    """
    if text is None:
        yield "$", "missing", None
        return
    try:
        open_values = [("$", _PARSER.decode(text))]
    except (ValueError, RecursionError):
        yield "$", "malformed", None
        return
    while open_values:
        path, value = open_values.pop()
        yield path, TYPES[type(value)], value if type(value) is float else None
        if type(value) is dict:
            open_values += [(f"{path}.{name}", x) for name, x in value.items()]
        elif type(value) is list:
            open_values += [(f"{path}[]", x) for x in value]


def property_profile(texts: DataFrame) -> DataFrame:
    """All paths and types in a column ``props`` of JSON texts: occurrences, rows with one, range of numbers.

    One pass: each batch of rows is summed up where it lies, so only its distinct paths are shuffled.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[tuple[str, str], list] = {}
            for text in batch["props"].to_pylist():
                seen = set()
                for path, kind, number in values_in(text):
                    own = held.setdefault((path, kind), [0, 0, None, None])
                    own[0] += 1
                    if (path, kind) not in seen:
                        seen.add((path, kind))
                        own[1] += 1
                    if number is not None:
                        own[2] = number if own[2] is None else min(own[2], number)
                        own[3] = number if own[3] is None else max(own[3], number)
            # Half a surrogate pair is allowed in JSON but not in a string of Spark's.
            rows = [(p.encode(errors="backslashreplace").decode(), k, *own) for (p, k), own in held.items()]
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays(columns, [c.split(" ")[0] for c in PROFILE.split(", ")])

    return texts.select("props").mapInArrow(profile, PROFILE).groupBy("path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("events").alias("events"), F.min("min_number").alias("min_number"), F.max("max_number").alias("max_number"))


def event_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys at any depth of the events' properties, with types, counts and number ranges."""
    return property_profile(read_table(spark, data_dir, "events"))
