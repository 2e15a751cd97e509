"""Spans to cut from documents: shipped packed, gathered per document, joined to the texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.batches import cuts_of, packed

#: One row per document and bucket; `spans` holds pairs of 32-bit numbers, start and end.
SPANS = "doc_id long, spans binary"
SPANS_ARROW = pa.schema([("doc_id", pa.int64()), ("spans", pa.binary())])


def span_table(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Spans packed into one row for each document."""
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    cuts = cuts_of(docs)
    pairs = np.stack([starts[order], ends[order]], 1).astype("<i4")
    return pa.Table.from_arrays(
        [pa.array(docs[cuts[:-1]], pa.int64()), pa.array(packed(pairs.ravel(), 2 * cuts), pa.binary())],
        schema=SPANS_ARROW)


def with_spans(documents: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """The documents, with all packed spans of each in an array column `name`."""
    gathered = spans.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_list("spans").alias(name))
    return documents.join(gathered, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")


def covered(spans: list[bytes] | None, length: int) -> np.ndarray | None:
    """Which of `length` places the spans cover; None if there are none."""
    if not spans:
        return None
    pairs = np.frombuffer(b"".join(spans), "<i4").reshape(-1, 2)
    steps = np.bincount(pairs[:, 0], minlength=length + 1) - np.bincount(pairs[:, 1], minlength=length + 1)
    return np.cumsum(steps[:length]) > 0
