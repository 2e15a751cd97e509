"""SimHash near-duplicates: fingerprints that differ in few bits, found by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.components import connected_components
from lessonlens.session import checkpoint_dir

#: The seed of the shingles' XXH64.
SEED = 42


def _fingerprint(text: bytes, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles."""
    words = text.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(text, SEED)
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(text)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:])], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.ones(len(bits), np.float32) @ bits.astype(np.float32) if len(bits) < 1 << 20 else bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and the 64-bit SimHash of each text, as a signed long.

    A-Z become lower case; words are what lies between ASCII white space. A text of fewer words
    than a shingle is one shingle; null and empty texts get zero.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_fingerprint(x.as_py() or b"", shingle) for x in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(digest, "doc_id long, fingerprint long")


def _segments(distance: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of segments such that fingerprints within `distance` bits are
    within the radius in at least one of them.

    With m segments of radius 0 or 1 whose (radius + 1) add up to distance + 1, differing by
    more than the radius in each would take over `distance` bits.
    """
    ones = (distance + 1) // 2 if distance > 1 else 0
    radii = [1] * ones + [0] * (distance + 1 - 2 * ones)
    edges = [round(64 * k / len(radii)) for k in range(len(radii) + 1)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii)]


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most `distance` bits.

    `prints` has one row per fingerprint, with an id. Each segment of a fingerprint is a key of
    a table; the Hamming ball around it is looked up there, and the whole distance decides. Of
    two keys that differ in one bit only the one without that bit looks for the other, so each
    link is found once per segment.
    """
    keys, balls = [], []
    for k, (shift, width, radius) in enumerate(_segments(distance)):
        key = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        entry = lambda value: F.struct(F.lit(k).alias("segment"), value.alias("key"))
        keys.append(entry(key))
        balls.append(entry(key))
        for bit in (F.lit(1 << i).cast("long") for i in range(width * radius)):
            balls.append(F.when(key.bitwiseAND(bit) == 0, entry(key.bitwiseOR(bit))))
    table = prints.select("id", "fingerprint", F.inline(F.array(*keys)))
    looked = prints.select(F.col("id").alias("other"), F.col("fingerprint").alias("sought"), F.inline(F.array_compact(F.array(*balls))))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("sought")))
    return table.join(looked, ["segment", "key"]).where((F.col("id") != F.col("other")) & (apart <= distance)).select(F.col("id").alias("a"), F.col("other").alias("b"))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint (long), component_id.

    Fingerprints at most `distance` bits apart are linked; component_id is the smallest doc_id
    that links lead to, the document itself included. Equal fingerprints become one before any
    search, so large groups of copies cost no more than one text. Null and empty texts share the
    fingerprint zero, which is linked like any other. Repeated rows come back repeated; rows
    without doc_id keep their fingerprint and get no group. An empty table gives an empty one.
    """
    checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null").checkpoint()
    groups = connected_components(close_fingerprints(distinct, distance))
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("group"))
    group = F.when(F.col("doc_id").isNotNull(), F.col("group"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", group.alias("component_id"))


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """The groups, with fingerprints in 16 hexadecimal digits."""
    return near_duplicates(documents).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
