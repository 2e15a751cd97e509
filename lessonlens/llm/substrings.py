"""Substring deduplication: cut runs of words that an earlier document already holds.

Each document is cut into runs of consecutive windows that share a minimiser. A run travels as
one packed string to the bucket of its minimiser, so a word is sent about three times instead
of once for every window over it. Inside a bucket, sorting exact window ranks shows which
windows start in a document with a smaller id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lessonlens.llm.batches import cuts_of, spread, squeezed, texts_by_size, unsqueezed
from lessonlens.llm.minimisers import bucket_count, common_grams, common_last, eights, grams, sliding_min, word_hashes, text_size
from lessonlens.llm.spans import SPANS, covered, span_table, with_spans

#: Words whose joint hash can be a minimiser: enough that unrelated texts rarely share one.
GRAM = 4
#: Bytes of text that a task packs at once.
CHUNK = 8 << 20

_RUNS = "bucket int, docs binary, starts binary, sizes binary, keys binary, words binary"
_RUNS_ARROW = pa.schema([("bucket", pa.int32()), *((x, pa.binary()) for x in ("docs", "starts", "sizes", "keys", "words"))])


def _grams(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each GRAM words, and where each word starts and ends; single spaces part the words."""
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    return grams(word_hashes(eights(data), starts, ends), GRAM), starts, ends


def _sampled(data: bytes) -> np.ndarray:
    words = data.split()
    return _grams(b" ".join(words))[0] if len(words) >= GRAM else np.zeros(0, np.uint64)


def _runs(ids: list[int], texts: list[bytes], window: int, buckets: int, common: np.ndarray | None = None) -> pa.RecordBatch:
    """The packed runs of some documents, one row for each bucket.

    A run that repeats one of a smaller document here needs no bucket to judge it: its row has
    no words, only where it lies.
    """
    split = [(i, t.split()) for i, t in zip(ids, texts)]
    split = sorted((x for x in split if len(x[1]) >= window), key=lambda x: x[0])
    if not split:
        return pa.RecordBatch.from_pylist([], _RUNS_ARROW)
    counts = np.array([len(w) for _, w in split])
    data = b" ".join([b" ".join(w) for _, w in split])
    docs = np.array([i for i, _ in split], np.int64)
    del split
    hashes, starts, ends = _grams(data)
    least = sliding_min(common_last(hashes, common), window - GRAM + 1)
    first = np.cumsum(counts) - counts
    at = spread(first, counts - window + 1)
    doc = np.repeat(np.arange(len(docs)), counts - window + 1)
    key = least[at]
    cuts = cuts_of(key, doc)
    sizes = np.diff(cuts)
    cuts = cuts[:-1]
    at, doc, key = at[cuts], doc[cuts], key[cuts]
    edges = list(zip(starts[at].tolist(), ends[at + sizes + window - 2].tolist()))

    known = np.zeros(len(key), bool)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    owner: dict[bytes, int] = {}
    for k in np.flatnonzero(again).tolist():
        a, b = edges[k]
        known[k] = owner.setdefault(data[a:b], docs[doc[k]]) != docs[doc[k]]

    bucket = np.where(known, docs[doc] % buckets, (key % np.uint64(buckets)).astype(np.int64))
    order = np.lexsort((known, bucket))
    cuts = cuts_of(bucket[order], known[order])
    pack = zstandard.ZstdCompressor(level=3)
    words = []
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        mine = order[a:b].tolist()
        words.append(None if known[mine[0]] else pack.compress(b"\n".join([data[slice(*edges[k])] for k in mine])))
    columns = [docs[doc], (at - first[doc]).astype("<i4"), sizes.astype("<i4"), (key >> np.uint64(32)).astype("<u4")]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order][cuts[:-1]], pa.int32()), *(pa.array(squeezed(x[order], cuts), pa.binary()) for x in columns), pa.array(words, pa.binary())],
        schema=_RUNS_ARROW)


def _ranked(ids: np.ndarray, window: int) -> np.ndarray:
    """Equal numbers for equal windows: ranks of pairs of ranks, each step twice as wide."""
    have = 1
    while have < window:
        step = min(have, window - have)
        pairs = ids[:-step] * (int(ids.max()) + 1) + ids[step:]
        ids = np.unique(pairs, return_inverse=True)[1]
        have += step
    return ids


def _repeats(runs: pa.Table, window: int) -> pa.Table:
    """Spans of one bucket's windows that also start in a document with a smaller id."""
    judged = runs["words"].is_null().to_numpy()
    known, open_ = runs.filter(pa.array(judged)), runs.filter(pa.array(~judged))
    out = [(unsqueezed(known["docs"], "<i8"), (s := unsqueezed(known["starts"], "<i4").astype(np.int64)), s + unsqueezed(known["sizes"], "<i4") + window - 1)]

    docs, starts, sizes, keys = (unsqueezed(open_[c], t) for c, t in (("docs", "<i8"), ("starts", "<i4"), ("sizes", "<i4"), ("keys", "<u4")))
    order = np.lexsort((docs, keys))
    cuts = cuts_of(keys[order])
    shared = docs[order][cuts[:-1]] != docs[order][cuts[1:] - 1]
    mine = np.sort(order[np.repeat(shared, np.diff(cuts))])
    if len(mine):
        unpack = zstandard.ZstdDecompressor()
        strings = b"\n".join([unpack.decompress(x) for x in open_["words"].to_pylist()]).split(b"\n")
        words = pa.array(b" ".join([strings[k] for k in mine.tolist()]).split(b" "), pa.binary())
        docs, starts, sizes = docs[mine], starts[mine].astype(np.int64), sizes[mine].astype(np.int64)
        lengths = sizes + window - 1
        rank = _ranked(words.dictionary_encode().indices.to_numpy().astype(np.int64), window)[spread(np.cumsum(lengths) - lengths, sizes)]
        doc, word, run = np.repeat(docs, sizes), spread(starts, sizes), np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((doc, rank))
        cuts = cuts_of(rank[order])
        gone = np.empty(len(doc), bool)
        gone[order] = doc[order] > np.repeat(doc[order][cuts[:-1]], np.diff(cuts))
        doc, word, run = doc[gone], word[gone], run[gone]
        cuts = cuts_of(run, word - np.arange(len(word)))
        if len(doc):
            out.append((doc[cuts[:-1]], word[cuts[:-1]], word[cuts[1:] - 1] + window))
    return span_table(*(np.concatenate(x) for x in zip(*out)))


def without_words(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the words marked as gone, all else as it is.

    Of the white space before and after a stretch that goes, the part after it stays, with the next
    line's indentation; or the part before it, if only that one ends a line.
    """
    places = [m.span() for m in re.finditer(rb"\S+", text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
    kept, at = [], 0
    for begin, end in zip(edges[::2], edges[1::2]):
        before = places[begin - 1][1] if begin else 0
        after = places[end][0] if end < len(places) else len(text)
        lead, tail = text[before:places[begin][0]], text[places[end - 1][1]:after]
        kept += [text[at:before], lead if b"\n" in lead and b"\n" not in tail else tail]
        at = after
    return b"".join([*kept, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data = (text or "").encode()
            counts.append(len(data.split()))
            gone = covered(spans, counts[-1])
            removed.append(0 if gone is None else int(gone.sum()))
            texts.append(text if gone is None else without_words(data, gone).decode())
        columns = [batch["kept"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["kept", "text", "n_words", "n_removed"])


def cut_repeated_words(documents: DataFrame, window: int = 13, buckets: int | None = None) -> DataFrame:
    """Remove every word that lies in `window` words also starting in a smaller document.

    `documents` needs doc_id (long) and text; its other columns stay as they are. Words are
    what lies between ASCII white space. Windows are judged on the texts as given, not on what
    is left of them. Added: n_words and n_removed (an input column of that name, in either case, is replaced).
    What is left of a text keeps its line breaks and indentation.

    Null and empty texts have no words and stay. Texts shorter than a window lose nothing.
    Repeats inside one document stay, as do rows that repeat a doc_id with the same text.
    Without doc_id a row is compared with nothing. An empty table gives an empty one.

    buckets: how many parts the windows are judged in, by default one for each 16 million
    characters, at least four for each shuffle partition. One part must fit in a task's memory. Phrases that would bring more than a part's
    share of the text together are found beforehand in a sample, and windows meet by others.
    """
    if window <= GRAM:
        raise ValueError(f"a window needs over {GRAM} words")

    read = documents.select("doc_id", "text")
    size = text_size(read)
    buckets = buckets or bucket_count(documents.sparkSession, size)
    common = common_grams(read, size, _sampled, 2 / (window - GRAM + 2) / buckets)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in texts_by_size(batches, CHUNK):
            yield _runs(ids, texts, window, buckets, common)

    def judge(runs: pa.Table) -> pa.Table:
        return _repeats(runs, window)

    runs = read.mapInArrow(pack, _RUNS)
    spans = runs.groupBy("bucket").applyInArrow(judge, SPANS)
    # All other columns travel as one, so no name of theirs can clash.
    others = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("text", "n_words", "n_removed")]
    rows = documents.select("doc_id", "text", F.struct(*others).alias("kept"))
    schema = StructType([rows.schema["kept"], *(StructField(n, t) for n, t in (("text", StringType()), ("n_words", LongType()), ("n_removed", LongType())))])
    cut = with_spans(rows, spans, "spans").select("kept", "text", "spans").mapInArrow(_cut, schema)
    return cut.select("kept.*", "text", "n_words", "n_removed")


def repeated_words_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, those removed, and a digest of what is kept."""
    cut = cut_repeated_words(documents.select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
