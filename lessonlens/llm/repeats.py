"""Suffix-array deduplication: cut byte strings that already occur earlier in the corpus.

Texts are cut into runs of consecutive windows whose minimiser is the same place. Equal
windows have equal runs around them or meet in the bucket of their minimiser. There an
enhanced suffix array (suffixes in order with the lengths of common prefixes) is scanned with
a stack: its intervals are the strings that repeat, and those that differ in the byte before
them are the maximal repeats, each with all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.batches import cuts_of, spread, squeezed, texts_by_size, unsqueezed
from lessonlens.llm.minimisers import bucket_count, common_grams, common_last, eights, mix, sliding_min, text_size
from lessonlens.llm.spans import SPANS, covered, span_table, with_spans

#: Bytes whose joint hash can be a minimiser.
GRAM = 16
#: Bytes of text that a task packs at once.
CHUNK = 4 << 20

_PLACE = np.uint64((1 << 31) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "bucket int, docs binary, starts binary, sizes binary, keys binary, bytes binary"
_RUNS_ARROW = pa.schema([("bucket", pa.int32()), *((x, pa.binary()) for x in ("docs", "starts", "sizes", "keys", "bytes"))])


def _grams(data: bytes) -> np.ndarray:
    """A hash of each GRAM bytes."""
    eight = eights(data)
    return mix(eight[:-8] * _ODD + mix(eight[8:]))[: max(0, len(data) - GRAM + 1)]


def _runs(ids: list[int], texts: list[bytes], window: int, buckets: int, common: np.ndarray | None = None) -> pa.RecordBatch:
    """The packed runs of some documents, one row for each bucket.

    A run that repeats an earlier one here needs no bucket to judge it: its row has no bytes,
    only where it lies.
    """
    order = sorted((k for k in range(len(ids)) if len(texts[k]) >= window), key=ids.__getitem__)
    if not order:
        return pa.RecordBatch.from_pylist([], _RUNS_ARROW)
    docs = np.array([ids[k] for k in order], np.int64)
    counts = np.array([len(texts[k]) for k in order])
    data = b"".join([texts[k] for k in order])
    gram = common_last(_grams(data), common)
    # The smallest hash, and among equal ones the first place: one number holds both.
    place = (sliding_min((gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64), window - GRAM + 1) & _PLACE).astype(np.int64)
    first = np.cumsum(counts) - counts
    last = first + counts - window + 1
    cuts = np.unique(np.concatenate([np.flatnonzero(place[1:] != place[:-1]) + 1, first, last]))
    doc = np.searchsorted(first, cuts[:-1], "right") - 1
    inside = cuts[:-1] < last[doc]
    at, sizes, doc = cuts[:-1][inside], np.diff(cuts)[inside], doc[inside]
    key = gram[place[at]]
    edges = list(zip(at.tolist(), (at + sizes + window - 1).tolist()))

    known = np.zeros(len(key), bool)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    seen: dict[bytes, tuple[int, int]] = {}
    for k in np.flatnonzero(again).tolist():
        a, b = edges[k]
        spot = (docs[doc[k]], a - first[doc[k]])
        known[k] = seen.setdefault(data[a:b], spot) != spot

    bucket = np.where(known, docs[doc] % buckets, (key % np.uint64(buckets)).astype(np.int64))
    order = np.lexsort((known, bucket))
    cuts = cuts_of(bucket[order], known[order])
    pack = zstandard.ZstdCompressor(level=3)
    strings = []
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        mine = order[a:b].tolist()
        strings.append(None if known[mine[0]] else pack.compress(b"".join([data[slice(*edges[k])] for k in mine])))
    columns = [docs[doc], (at - first[doc]).astype("<i4"), sizes.astype("<i4"), (key >> np.uint64(32)).astype("<u4")]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order][cuts[:-1]], pa.int32()), *(pa.array(squeezed(x[order], cuts), pa.binary()) for x in columns), pa.array(strings, pa.binary())],
        schema=_RUNS_ARROW)


def _common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _candidates(data: bytes, starts: np.ndarray, lengths: np.ndarray, least: int) -> np.ndarray:
    """Places whose `least` bytes may occur again behind another byte.

    Equal windows have equal hashes, so none is missed; the suffix array settles the rest. Where
    all equal windows follow the same byte, no maximal repeat begins.
    """
    raw = np.frombuffer(data, np.uint8).astype(np.uint64)
    powers = np.full(len(raw), _ODD)
    powers[:1] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(raw * np.cumprod(powers), dtype=np.uint64)])
    back = np.full(len(raw), np.uint64(pow(int(_ODD), -1, 1 << 64)))
    back[:1] = 1
    at = spread(starts, lengths - least + 1)
    hashes = (sums[at + least] - sums[at]) * np.cumprod(back)[at]
    left = np.where(np.isin(at, starts), 256, raw[at - 1].astype(np.int64))
    order = np.argsort(hashes, kind="stable")
    cuts = cuts_of(hashes[order])
    many = np.diff(cuts) > 1
    low, high = np.minimum.reduceat(left[order], cuts[:-1]), np.maximum.reduceat(left[order], cuts[:-1])
    return at[order[np.repeat(many & ((low != high) | (high == 256)), np.diff(cuts))]]


def maximal_repeats(strings: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Every string of `least` bytes or more that occurs again and can't grow: (length, places).

    A place is (index of the string, offset). Occurrences may overlap. A repeat that could grow
    to the left or right at all of its occurrences is part of a longer one and isn't given.
    """
    strings_at = [k for k, s in enumerate(strings) if len(s) >= least]
    if not strings_at:
        return
    data = b"".join([strings[k] for k in strings_at])
    lengths = np.array([len(strings[k]) for k in strings_at])
    starts = np.cumsum(lengths) - lengths
    at = _candidates(data, starts, lengths, least)
    own = np.searchsorted(starts, at, "right") - 1
    array = sorted(zip([data[a:b] for a, b in zip(at.tolist(), (starts + lengths)[own].tolist())], own.tolist(), (at - starts[own]).tolist()))

    stack: list[tuple[int, int]] = []
    for k in range(1, len(array) + 1):
        common = _common_prefix(array[k - 1][0], array[k][0]) if k < len(array) else 0
        begin = k - 1
        while stack and stack[-1][0] > common:
            length, begin = stack.pop()
            places = [(strings_at[s], o) for _, s, o in array[begin:k]]
            before = {strings[s][o - 1] if o else None for s, o in places}
            if len(before) > 1 or None in before:
                yield length, places
        if common >= least and (not stack or stack[-1][0] < common):
            stack.append((common, begin))


def _repeats(runs: pa.Table, window: int) -> pa.Table:
    """Spans of one bucket's bytes that lie in a window which also starts earlier."""
    judged = runs["bytes"].is_null().to_numpy()
    known, open_ = runs.filter(pa.array(judged)), runs.filter(pa.array(~judged))
    out = [(unsqueezed(known["docs"], "<i8"), (s := unsqueezed(known["starts"], "<i4").astype(np.int64)), s + unsqueezed(known["sizes"], "<i4") + window - 1)]

    docs, starts, sizes, keys = (unsqueezed(open_[c], t) for c, t in (("docs", "<i8"), ("starts", "<i4"), ("sizes", "<i4"), ("keys", "<u4")))
    order = np.argsort(keys, kind="stable")
    group = np.diff(cuts_of(keys[order]))
    again = np.zeros(len(keys), bool)
    again[order] = np.repeat(group > 1, group)
    if again.any():
        unpack = zstandard.ZstdDecompressor()
        data = b"".join([unpack.decompress(x) for x in open_["bytes"].to_pylist()])
        lengths = sizes.astype(np.int64) + window - 1
        at = np.cumsum(lengths) - lengths
        mine = np.flatnonzero(again)
        mine = mine[np.lexsort((starts[mine], docs[mine]))]
        docs, starts, lengths, keys, at = docs[mine], starts[mine].astype(np.int64), lengths[mine], keys[mine], at[mine]
        first: dict[bytes, int] = {}
        same = np.array([first.setdefault(data[a:b], k) for k, (a, b) in enumerate(zip(at.tolist(), (at + lengths).tolist()))])
        whole = (docs != docs[same]) | (starts != starts[same])
        out.append((docs[whole], starts[whole], (starts + lengths)[whole]))

        rest = np.flatnonzero(same == np.arange(len(same)))
        rest = rest[np.argsort(keys[rest], kind="stable")]
        group = np.diff(cuts_of(keys[rest]))
        rest = np.sort(rest[np.repeat(group > 1, group)])
        strings = [data[a:b] for a, b in zip(at[rest].tolist(), (at + lengths)[rest].tolist())]
        doc, start = docs[rest].tolist(), starts[rest].tolist()
        found = []
        for length, places in maximal_repeats(strings, window):
            spots = sorted((doc[s], start[s] + o) for s, o in places)
            found += [(d, a, a + length) for d, a in spots[1:] if (d, a) != spots[0]]
        if found:
            out.append(tuple(np.array(found, np.int64).T))
    return span_table(*(np.concatenate(x) for x in zip(*out)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, columns = [], {"n_bytes": [], "n_removed": [], "n_spans": []}
        for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["__spans"].to_pylist()):
            text = text or b""
            gone = covered(spans, len(text))
            kept.append(text if gone is None else np.frombuffer(text, np.uint8)[~gone].tobytes())
            columns["n_bytes"].append(len(text))
            columns["n_removed"].append(len(text) - len(kept[-1]))
            columns["n_spans"].append(0 if gone is None else int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "kept": pa.array(kept, pa.binary()), **{k: pa.array(v, pa.int64()) for k, v in columns.items()}})


def cut_repeated_bytes(documents: DataFrame, window: int = 100, buckets: int | None = None) -> DataFrame:
    """Remove every byte that lies in a string of `window` bytes also starting earlier.

    `documents` needs doc_id (long) and text, taken as UTF-8. Earlier is a smaller doc_id, or a
    smaller start in the same text; occurrences may overlap. Strings are judged on the texts as
    given and never run from one text into the next. Returned: doc_id, kept (binary: a cut may
    fall inside a character), n_bytes, n_removed and n_spans, the stretches removed.

    Null texts are empty and, like those shorter than a window, lose nothing. Rows that repeat a
    doc_id must repeat its text, too; they lose the same as one. Without doc_id a row is compared
    with nothing. An empty table gives an empty one.

    buckets: how many parts the strings are judged in, by default one for each 16 million
    characters, at least four for each shuffle partition. One part must fit in a task's memory. Phrases that would bring more than a part's
    share of the text together are found beforehand in a sample, and strings meet by others.
    """
    if window < 2 * GRAM:
        raise ValueError(f"a window needs at least {2 * GRAM} bytes")

    texts = documents.select("doc_id", "text")
    size = text_size(texts)
    buckets = buckets or bucket_count(documents.sparkSession, size)
    common = common_grams(texts, size, _grams, 2 / (window - GRAM + 2) / buckets)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own in texts_by_size(batches, CHUNK):
            yield _runs(ids, own, window, buckets, common)

    def judge(runs: pa.Table) -> pa.Table:
        return _repeats(runs, window)

    spans = texts.mapInArrow(pack, _RUNS).groupBy("bucket").applyInArrow(judge, SPANS)
    return with_spans(texts, spans, "__spans").mapInArrow(
        _cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_report(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed, in how many stretches, and a digest of the rest."""
    return cut_repeated_bytes(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
