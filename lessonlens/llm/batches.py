"""Reading and writing the Arrow batches that text operators exchange with Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def texts_by_size(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and UTF-8 texts in groups of about `limit` bytes, whatever the batches' size.

    Columns: the id first, the text second. Null texts are empty; rows without an id are left
    out. One text is never split, so a group is at most `limit` bytes and one text long.
    """
    ids: list[int] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            key = key.as_py()
            if key is None:
                continue
            data = text.as_py() or b""
            ids.append(key)
            texts.append(data)
            size += len(data)
            if size >= limit:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def packed(numbers: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """The memory of each slice of `numbers` between consecutive cuts."""
    width, data = numbers.itemsize, numbers.tobytes()
    edges = (cuts * width).tolist()
    return [data[a:b] for a, b in zip(edges, edges[1:])]


def squeezed(numbers: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """As packed(), with each slice compressed: for slices that go through a shuffle."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    return [squeeze(x) for x in packed(numbers, cuts)]


def unsqueezed(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """One array of all numbers in a column of compressed slices."""
    expand = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join([expand(x) for x in column.to_pylist()]), dtype)


def cuts_of(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end; all keys have the same length."""
    n = len(sorted_keys[0])
    if not n:
        return np.zeros(1, np.int64)
    new = np.zeros(n - 1, bool)
    for keys in sorted_keys:
        new |= keys[1:] != keys[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [n]])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)
