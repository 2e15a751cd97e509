"""Byte-level BPE: ranked merges folded over the bytes of distinct words, and the way back."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.batches import spread

#: Where texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose merges a task remembers.
REMEMBERED = 500_000
#: Characters of text that a task encodes at once.
CHUNK = 4 << 20


def load_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file with one base64 byte string and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word: from single bytes on, the neighbours that form the lowest rank join.

    Of equal ranks the first joins first. A heap holds the pairs, so very long words take n log n.
    """
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # ends[a]: end of the piece that starts at a, or 0 if none does
    before = list(range(-1, len(word)))
    pairs = [(r, a, a + 2) for a in range(len(word) - 1) if (r := ranks.get(word[a:a + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, a, c = heapq.heappop(pairs)
        b = ends[a]
        if not b or b >= len(word) or ends[b] != c:
            continue
        ends[a], ends[b], before[c] = c, 0, a
        if c < len(word) and (r := ranks.get(word[a:ends[c]])) is not None:
            heapq.heappush(pairs, (r, a, ends[c]))
        if a and (r := ranks.get(word[before[a]:c])) is not None:
            heapq.heappush(pairs, (r, before[a], c))
    return [ranks[word[a:b]] for a, b in enumerate(ends) if b]


def _encoded(texts: list[str], ranks: dict[bytes, int], known: dict[str, list[int]]) -> pa.ListArray:
    """The ids of each text. Each distinct word is merged once, then looked up."""
    split = regex.compile(SPLIT)
    words = [split.findall(t) for t in texts]
    counts = np.array([len(w) for w in words])
    column = pa.array([w for own in words for w in own], pa.string()).dictionary_encode()
    del words
    if len(known) > REMEMBERED:
        known.clear()
    merged = []
    for word in column.dictionary.to_pylist():
        ids = known.get(word)
        if ids is None:
            ids = known[word] = merge(word.encode(), ranks)
        merged.append(ids)
    sizes = np.array([len(x) for x in merged], np.int64)
    flat = np.array([i for ids in merged for i in ids], np.int32)
    index = column.indices.to_numpy()
    taken = flat[spread((np.cumsum(sizes) - sizes)[index], sizes[index])]
    ends = np.append(0, np.cumsum(sizes[index]))[np.append(0, np.cumsum(counts))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(taken, pa.int32()))


def encode(documents: DataFrame, path: str) -> DataFrame:
    """doc_id and ids (array of int) of each text by the ranks in the file at `path`.

    Each match of SPLIT is encoded for itself; special tokens in a text are ordinary text. Null
    and empty texts have no ids. Repeated rows and rows without doc_id are encoded like others.
    """
    ranks = load_ranks(path)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            begin = 0
            while begin < len(texts):
                end, size = begin, 0
                while end < len(texts) and size < CHUNK:
                    size += len(texts[end])
                    end += 1
                yield pa.RecordBatch.from_arrays([batch["doc_id"][begin:end], _encoded(texts[begin:end], ranks, known)], ["doc_id", "ids"])
                begin = end

    return documents.select("doc_id", "text").mapInArrow(apply, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """The columns doc_id and ids with `decoded`, the bytes that the ids stand for, joined."""
    pieces = {i: b for b, i in load_ranks(path).items()}
    table = [pieces.get(i) for i in range(max(pieces) + 1)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binary = pa.array(table, pa.binary())
        for batch in batches:
            ids = batch["ids"]
            found = binary.take(ids.flatten())
            edges = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1) if len(found) else np.zeros(1, np.int32)
            data = found.buffers()[2] if len(found) else pa.py_buffer(b"")
            at = edges[np.append(0, np.cumsum(np.array(ids.value_lengths().fill_null(0), np.int64)))]
            joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at.astype(np.int32).tobytes()), data])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, joined], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(apply, "doc_id long, ids array<int>, decoded binary")


def round_trip_report(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: how many ids it has, and digests of the ids and of the bytes they decode to.

    path: the ranks, byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR unless given.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    digest = F.sha2(F.array_join("ids", ",").cast("binary"), 256)
    return decode(encode(documents, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
