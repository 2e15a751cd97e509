"""Packing: all texts in one long line of token ids, cut into sequences of a fixed length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.bytepairs import SPLIT, merge
from lessonlens.session import checkpoint_dir

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def load_byte_bpe(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks of the byte strings in a byte-level BPE file in JSON, and its special tokens.

    Such a file writes each byte as a printable character: those of Latin-1 that print stand for
    themselves, the others follow from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in prints)}
    special = {x["content"]: x["id"] for x in data["added_tokens"]}
    return {bytes(map(byte.__getitem__, t)): i for t, i in data["model"]["vocab"].items() if t not in special}, special


def _ids(coder: tiktoken.Encoding, text: str, ranks: dict[bytes, int], special: dict[str, int]) -> np.ndarray:
    try:
        return coder.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # blanks by the million are too many for the library's split
        parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text) if special else [text]
        words = [w for p in parts for w in ([p] if p in special else regex.findall(SPLIT, p))]
        return np.array([i for w in words for i in ([special[w]] if w in special else merge(w.encode(), ranks))])


def token_ids(documents: DataFrame, path: str, end: int = 0) -> DataFrame:
    """doc_id, tokens (how many) and ids (32-bit numbers, little-endian) of each text.

    The ids are those of the vocabulary file at `path`, then `end`. Null texts are empty.
    """
    ranks, special = load_byte_bpe(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            ids = [_ids(coder, t or "", ranks, special).astype("<u4").tobytes() + last for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, tokens long, ids binary")


def pack(documents: DataFrame, path: str | None = None, length: int = 1024) -> DataFrame:
    """Where each text's token ids lie in sequences of `length` ids: one row for each piece.

    `documents` needs doc_id and text. A text's ids are those of the byte-level BPE file at `path`
    (byte_bpe_50k.json in the folder TOKENIZER_DIR unless given) and a closing 0; they follow the
    previous text's and are cut where a sequence is full, so only the last sequence has padding.
    Columns: doc_id; start, length and ids_crc32 of the piece; doc_tokens, the ids of its text;
    sequence_id and offset, where it lies.

    The ids are kept once with checkpoint(). A first pass adds up each partition's ids; the sums
    before a partition are where its first text begins, so the second pass cuts all partitions
    at once. Null and empty texts are the closing 0 alone. Repeated rows and rows without doc_id
    are packed like others. An empty table gives an empty one.
    """
    checkpoint_dir(documents.sparkSession)
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = token_ids(documents, path).checkpoint().withColumn("part", F.spark_partition_id())
    totals = ids.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    begins = dict(zip((r["part"] for r in totals), accumulate((r["tokens"] for r in totals), initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            rows = []
            for doc, tokens, data, part in zip(*(c.to_pylist() for c in batch.columns)):
                at = begins[part] if at is None else at
                start = 0
                while start < tokens:
                    size = min(tokens - start, length - at % length)
                    rows.append((doc, start, size, zlib.crc32(memoryview(data)[4 * start: 4 * (start + size)]), tokens, at // length, at % length))
                    start, at = start + size, at + size
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 7, [x.split()[0] for x in PIECES.split(", ")])

    return ids.mapInArrow(cut, PIECES)
