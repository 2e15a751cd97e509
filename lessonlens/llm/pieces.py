"""SentencePiece encoding by a table of last tokens, and decoding.

The merges of a text never depend on what follows its last token. So each prefix of a word has one
last token: the piece that ends there and agrees with the last token of the prefix before it. An
automaton names the pieces that end at each character, a pair agrees if merging its characters
gives that pair again, and the ids of a word are read off its table from the end.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.batches import spread

SPACE = "▁"
#: Words whose ids a task remembers.
REMEMBERED = 400_000
#: Characters of text that a task encodes at once.
CHUNK = 2 << 20

codecs.register_error("each byte", lambda e: ("�", e.start + 1))


def merge(word: str, scores: dict[str, float]) -> list[str]:
    """The pieces of a short word: neighbours join, the best score first, of equal ones the first."""
    parts = list(word)
    while True:
        joins = [(-scores[x], k) for k in range(len(parts) - 1) if (x := parts[k] + parts[k + 1]) in scores]
        if not joins:
            return parts
        k = min(joins)[1]
        parts[k:k + 2] = [parts[k] + parts[k + 1]]


class Agreements(dict):
    """Whether two pieces can follow each other, by `before * width + piece`; before -1: at a word's beginning."""

    def __init__(self, texts: list[str], scores: dict[str, float]):
        super().__init__()
        self.texts, self.scores = texts, scores

    def __missing__(self, pair: int) -> bool:
        before, piece = divmod(pair, len(self.texts))
        parts = [self.texts[i] for i in (before, piece) if i >= 0]
        found = self[pair] = merge("".join(parts), self.scores) == parts
        return found


class Pieces:
    """The vocabulary of a SentencePiece BPE model with byte fallback, ready to encode words."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.model.vocab_size())
        text = [self.model.id_to_piece(i) for i in every]
        byte = {int(text[i][1:-1], 16): i for i in every if self.model.is_byte(i)}
        if len(byte) < 256:
            raise ValueError("the model has no byte fallback")
        plain = [i for i in every if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        alone = sorted({c for i in plain for c in text[i]} - {text[i] for i in plain})  # characters that only longer pieces have
        self.bytes = [byte[b] for b in range(256)]
        self.texts = text + alone
        self.ids = [(i,) for i in every] + [tuple(self.bytes[b] for b in c.encode()) for c in alone]
        self.sizes = [len(t) for t in self.texts]
        self.agree = Agreements(self.texts, {text[i]: self.model.get_score(i) for i in plain})
        self.ends = ahocorasick.Automaton()
        for i in [*plain, *range(len(text), len(self.texts))]:
            self.ends.add_word(self.texts[i], i)
        self.ends.make_automaton()
        #: No piece goes on past a space, unless the vocabulary has one that does.
        self.words = re.compile(".+" if any(re.search(f"[^{SPACE}]{SPACE}", text[i]) for i in plain) else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.S)
        surface = [b"" if self.model.is_control(i) else text[i].replace(SPACE, " ").encode() for i in every]
        for b, i in byte.items():
            surface[i] = bytes([b])
        surface[self.model.unk_id()] = " ⁇ ".encode()
        self.surface = pa.array(surface, pa.large_binary())
        self.known: dict[str, tuple[int, ...]] = {}

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of a word without inner spaces: one step for each piece that ends in it."""
        last = [-1] * (len(word) + 1)  # the last piece of each prefix; -1: none, as before the first character
        agree, sizes, width = self.agree, self.sizes, len(self.sizes)
        for end, piece in self.ends.iter(word):
            if last[end] < 0 and agree[last[end - sizes[piece]] * width + piece]:
                last[end] = piece
        parts, at = [], len(word) - 1
        while at >= 0:
            piece = last[at]
            parts.append(self.ids[piece] if piece >= 0 else [self.bytes[b] for b in word[at].encode()])
            at -= sizes[piece] if piece >= 0 else 1
        return tuple(i for ids in reversed(parts) for i in ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has. Each distinct word is encoded once."""
        words = [self.words.findall(self.model.normalize(t)) for t in texts]
        column = pa.array([w for own in words for w in own], pa.string()).dictionary_encode()
        counts = np.array([len(w) for w in words], np.int64)
        del words
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = []
        for word in column.dictionary.to_pylist():
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = self.encode_word(word)
            found.append(ids)
        sizes = np.array([len(x) for x in found], np.int64)
        flat = np.array([i for ids in found for i in ids], np.int32)
        index = column.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[index]))[np.append(0, np.cumsum(counts))]
        return flat[spread((np.cumsum(sizes) - sizes)[index], sizes[index])], np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of some ids, `counts` for each: bytes that form no character are U+FFFD each, control ids nothing."""
        if not len(ids):
            return [""] * len(counts)
        found = self.surface.take(pa.array(ids))
        ends = np.frombuffer(found.buffers()[1], np.int64, len(ids) + 1)
        at, data = np.append(0, np.cumsum(counts)), memoryview(found.buffers()[2])
        texts = [str(data[x:y], "utf-8", "each byte") for x, y in zip(ends[at[:-1]].tolist(), ends[at[1:]].tolist())]
        return [t[1:] if t and self._begins(ids[k:k + n]) else t for t, k, n in zip(texts, at.tolist(), counts.tolist())]

    def _begins(self, ids: np.ndarray) -> bool:
        """Whether the first piece begins with the space that encoding puts before a text."""
        first = next((int(i) for i in ids if not self.model.is_control(int(i))), None)
        return first is not None and self.texts[first][0] == SPACE


@lru_cache(2)
def load_pieces(model: bytes) -> Pieces:
    """The pieces of a model file's bytes; a Python worker keeps them from task to task."""
    return Pieces(model)


def _read(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(documents: DataFrame, path: str | None = None, back: bool = False) -> DataFrame:
    """doc_id and ids (array of int) of each text by the BPE model at `path`, then its end id.

    path: piece_bpe_32k.model in the folder TOKENIZER_DIR unless given. The ids are those that the
    sentencepiece library gives. Null and empty texts are the end id alone. Repeated rows and rows
    without doc_id are encoded like others; further columns are ignored. A text is never cut: a
    word of any length takes time and memory in proportion to it. back: decode the ids at once, to `decoded`.
    """
    model = _read(path)
    columns = "doc_id long, ids array<int>" + ", decoded string" * back

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_pieces(model)
        end = own.model.eos_id()
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            begin = 0
            while begin < len(texts):
                stop, size = begin, 0
                while stop < len(texts) and size < CHUNK:
                    size += len(texts[stop])
                    stop += 1
                ids, counts = own.encode(texts[begin:stop])
                ids, counts = np.insert(ids, np.cumsum(counts), end), counts + 1
                out = [batch["doc_id"][begin:stop], pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))]
                out += [pa.array(own.decode(ids, counts), pa.string())] * back
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "ids", "decoded"][:len(out)])
                begin = stop

    return documents.select("doc_id", "text").mapInArrow(apply, columns)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The columns doc_id and ids with `decoded`, the text that the ids stand for. Null ids are none."""
    model = _read(path)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_pieces(model)
        for batch in batches:
            ids = batch["ids"]
            texts = own.decode(ids.flatten().to_numpy(), np.array(ids.value_lengths().fill_null(0), np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(apply, "doc_id long, ids array<int>, decoded string")


def round_trip_report(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: how many ids it has, and digests of the ids and of the text they decode to."""
    digest = lambda column: F.sha2(column.cast("binary"), 256)
    return encode(documents, path, back=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join("ids", " ")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))
