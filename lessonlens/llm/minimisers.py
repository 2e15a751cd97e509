"""Minimisers: the smallest hash inside a window, which equal windows share wherever they are.

Consecutive windows mostly share theirs, so a run of them can travel as one string to the
bucket of that hash, and equal windows of different documents still meet there.

A phrase that many documents hold amid different words would bring them all to one bucket.
Common phrases are therefore minimisers only of windows that hold nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of text that are searched for common phrases, about, and those taken from one place.
SAMPLE, PIECE = 8 << 20, 8192
#: How often a phrase must be met there at least to be common; below that it may be chance.
OFTEN = 30
#: Characters of text whose windows one bucket judges, on average.
BUCKET = 16_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = x ^ (x >> np.uint64(31))
    x *= _FIRST
    x ^= x >> np.uint64(29)
    return x


def eights(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros past the end."""
    return np.array(np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)))


def word_hashes(eight: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word from its first and last eight bytes and its length."""
    length = (ends - starts).astype(np.uint64)
    short = np.minimum(length, np.uint64(8))
    head = eight[starts] & (~np.uint64(0) >> (np.uint64(64) - short * np.uint64(8)))
    tail = np.where(length > 8, eight[np.maximum(ends - 8, 0)], np.uint64(0))
    return mix(head * _ODD + mix(tail + length))


def grams(hashes: np.ndarray, count: int) -> np.ndarray:
    """A hash of each `count` consecutive hashes; shorter by count - 1."""
    out = hashes[: len(hashes) - count + 1].copy()
    for k in range(1, count):
        out *= _ODD
        out += hashes[k: len(hashes) - count + 1 + k]
    return mix(out)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive numbers; shorter by width - 1."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    rest = width - have
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def text_size(documents: DataFrame) -> int:
    """Characters in all texts."""
    return documents.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0


def bucket_count(spark: SparkSession, size: int) -> int:
    """Buckets for texts of `size` characters: they grow in number with the input, not in size."""
    return max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET))


def common_grams(documents: DataFrame, size: int, hashed: Callable[[bytes], np.ndarray], share: float) -> np.ndarray:
    """The first 20 bits of the hashes that make up more than `share` of all, from a sample of the texts.

    They only decide where windows meet, never whether they are equal. `size` is what text_size() gives.
    """
    places = F.sequence(F.lit(0), F.floor(F.length("text") / PIECE).cast("int"))
    some = F.filter(places, lambda k: F.pmod(F.xxhash64("doc_id", k), F.lit(max(1, size // SAMPLE))) == 0)
    pieces = documents.select(F.explode(F.transform(some, lambda k: F.substring("text", k * PIECE + 1, F.lit(PIECE)))).alias("piece"))
    texts = [r["piece"].encode() for r in pieces.collect()]
    counts = np.zeros(1 << 20, np.int64)
    for a in range(0, len(texts), 256):
        counts += np.bincount((hashed(b" ".join(texts[a:a + 256])) >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
    return np.flatnonzero(counts > max(OFTEN, share * counts.sum()))


def common_last(hashes: np.ndarray, common: np.ndarray | None) -> np.ndarray:
    """The hashes in an order of their own: those that `common_grams` gave come after all others."""
    if common is None or not len(common):
        return hashes
    last = np.zeros(1 << 20, np.uint64)
    last[common] = np.uint64(1 << 63)
    return (hashes >> np.uint64(1)) | last[(hashes >> np.uint64(44)).astype(np.int64)]
