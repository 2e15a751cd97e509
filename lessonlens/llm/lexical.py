"""Ranked lexical search over a treap of quadrants: a grid of terms and documents with its maxima.

The occurrences of the items' terms in a range of documents form a grid: a row for each term, a column
for each document, an impact in each cell. It is halved in both directions down to single cells; only
quadrants with occurrences are kept, each with its highest impact. For an item, one path for each of
its terms leads down this tree. All paths follow the same range of documents, and the sum of their
maxima bounds every score in it, so ranges are halved best first until none left can matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.batches import cuts_of
from lessonlens.session import checkpoint_dir

#: UTF-8 bytes of items searched for at once, and occurrences of their terms in one treap.
ITEMS, OCCURRENCES = 16 << 20, 4_000_000
#: Ranges of documents halved between two looks at the best scores.
STEP = 256

#: Bytes that belong to terms, A-Z as a-z; all others are spaces.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))
#: child: which child in the next level, for each set of present quadrants and each quadrant; 4 if absent.
CHILD = np.array([[(found & ((1 << q) - 1)).bit_count() if found >> q & 1 else 4 for q in range(4)] for found in range(16)])

POSTINGS = "docs binary, lengths binary, columns binary, rows binary, times binary, df array<struct<row:int,docs:long>>"
FOUND = "item_id long, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included: ASCII letters and digits and all characters from U+0080 on."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _spread_bits(numbers: np.ndarray) -> np.ndarray:
    """Numbers below 2^31 with a zero between any two bits."""
    found = numbers.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        found = (found | found << shift) & mask
    return found


class Treap:
    """The occupied quadrants of a grid, each with its highest value.

    Quadrants of all levels lie in one list, the whole grid first. `most` holds the maxima, `found`
    which of the four quadrants within are occupied, `first` where these begin. The last entry is an
    empty quadrant, which has only itself within.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        codes = 2 * _spread_bits(rows) + _spread_bits(columns)
        order = np.argsort(codes)
        codes, most = codes[order], values[order]
        levels = [(most, np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64))]
        for _ in range(self.height):
            cuts = cuts_of(codes >> 2)[:-1]
            levels.append((np.maximum.reduceat(levels[-1][0], cuts), np.bitwise_or.reduceat(1 << (codes & 3), cuts), cuts))
            codes = codes[cuts] >> 2
        levels.reverse()
        begins = np.cumsum([len(most) for most, _, _ in levels])
        self.most = np.append(np.concatenate([most for most, _, _ in levels]), 0)
        self.found = np.append(np.concatenate([found for _, found, _ in levels]), 0)
        self.first = np.append(np.concatenate([first + begin for (_, _, first), begin in zip(levels, begins)]), 0)

    def within(self, quadrants: np.ndarray, lower: np.ndarray, right: int) -> np.ndarray:
        """One quadrant within each: in its lower or upper half of the rows, and its right or left half of the columns."""
        child = CHILD[self.found[quadrants], 2 * lower + right]
        return np.where(child < 4, self.first[quadrants] + child, len(self.most) - 1)

    def best(self, rows: np.ndarray, k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The `k` columns with the highest sums over the given rows, ties to smaller ids: (columns, sums, columns summed up)."""
        rows = rows[rows < 1 << self.height]  # others are beyond the grid
        level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
        paths = np.zeros((1, len(rows)), np.int64)
        bound = np.array([self.most[0] * len(rows)])
        top, sums, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while len(bound):
            if len(bound) > STEP:
                order = np.argpartition(-bound, STEP)
                now, later = order[:STEP], order[STEP:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            lower = rows >> (self.height - 1 - level[now])[:, None] & 1
            halves = [self.within(paths[now], lower, right) for right in (0, 1)]
            new = np.concatenate(halves)
            new_bound, new_level, new_column = self.most[new].sum(1), np.tile(level[now] + 1, 2), np.concatenate([2 * column[now], 2 * column[now] + 1])
            single = (new_level == self.height) & (new_bound > 0)
            if single.any():
                seen += int(single.sum())
                top, sums = np.append(top, new_column[single]), np.append(sums, new_bound[single])
                first = np.lexsort((ids[top], -sums))[:k]
                top, sums = top[first], sums[first]
            least = sums[k - 1] if len(sums) == k else 1
            stays, later = (new_level < self.height) & (new_bound >= least), later[bound[later] >= least]
            level, column = np.append(level[later], new_level[stays]), np.append(column[later], new_column[stays])
            paths, bound = np.concatenate([paths[later], new[stays]]), np.append(bound[later], new_bound[stays])
        return top, sums, seen


def impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What an occurrence adds to a score: more for rare terms, and for many repeats in a short document."""
    measure = 50 + 50 * length * documents // terms
    return weight * (1_000_000_000 * times // (1000 * times + 20 * measure))


def _pack(numbers: np.ndarray, kind: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype(kind).tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind).astype(np.int64)


def _postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Ranges of documents: ids, lengths in terms, and where which of the numbered terms occur how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, lengths, held, size = [], [], [], 0

        def done() -> pa.RecordBatch:
            columns = np.repeat(np.arange(len(held)), [len(rows) for rows, _ in held])
            rows, times = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*held))
            found, df = np.unique(rows, return_counts=True)
            df = pa.StructArray.from_arrays([pa.array(found, pa.int32()), pa.array(df, pa.int64())], ["row", "docs"])
            packed = [_pack(np.array(docs), "<i8"), _pack(np.array(lengths), "<i8"), _pack(columns, "<i4"), _pack(rows, "<i4"), _pack(times, "<i4")]
            return pa.RecordBatch.from_arrays([*(pa.array([x], pa.binary()) for x in packed), pa.ListArray.from_arrays(pa.array([0, len(df)], pa.int32()), df)],
                                              [x.split(" ")[0] for x in POSTINGS.split(", ")])

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                terms = terms_of(text)
                if doc is None or not terms:
                    continue
                rows = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
                held.append(np.unique(rows[rows >= 0], return_counts=True))
                docs.append(doc)
                lengths.append(len(terms))
                size += len(held[-1][0])
                if size >= OCCURRENCES:
                    yield done()
                    docs, lengths, held, size = [], [], [], 0
        if docs:
            yield done()

    return documents.select("doc_id", "text").mapInArrow(count, POSTINGS)


def _search(documents: DataFrame, items: dict[int, list[bytes]], k: int) -> DataFrame:
    """The best documents of each range for some items, at most `k` for an item and range."""
    numbers = {t: i for i, t in enumerate(sorted({t for terms in items.values() for t in terms}))}
    ranges = _postings(documents, numbers).checkpoint()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_unpack(x, "<i8") for x in batch["lengths"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([len(x) for x in own], pa.int64()), pa.array([int(x.sum()) for x in own], pa.int64())], ["docs", "terms"])

    total = ranges.select("lengths").mapInArrow(lengths, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    held = ranges.select(F.inline("df")).groupBy("row").agg(F.sum("docs").alias("docs")).collect()  # a row for each term of the items at most
    n, all_terms = total[0] or 0, total[1] or 0
    weight = np.zeros(len(numbers) + 1, np.int64)
    for r in held:
        weight[r["row"]] = math.floor(1000 * math.log((2 * n + 2) / (2 * r["docs"] + 1)))
    by_weight = np.argsort(np.argsort(weight[:-1], kind="stable"))  # terms of like weight share quadrants
    asked = {i: by_weight[[numbers[t] for t in terms]] for i, terms in items.items() if terms}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(*(batch[c].to_pylist() for c in ("docs", "lengths", "columns", "rows", "times"))):
                docs, lengths, columns, rows, times = map(_unpack, packed, ("<i8", "<i8", "<i4", "<i4", "<i4"))
                if not len(rows):
                    continue
                # Documents whose commonest term and length are alike stand together, so their ranges have tight bounds.
                common = np.full(len(docs), len(numbers))
                np.minimum.at(common, columns, by_weight[rows])
                order = np.lexsort((lengths, common))
                treap = Treap(by_weight[rows], np.argsort(order)[columns], impacts(weight[rows], times, lengths[columns], n, all_terms))
                docs = docs[order]
                out = []
                for item, own in asked.items():
                    top, sums, _ = treap.best(own, k, docs)
                    out.append((np.full(len(top), item), docs[top], sums))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["item_id", "doc_id", "score"])

    return ranges.drop("df").mapInArrow(search, FOUND)


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """For each item, the `k` documents that match its terms best: item_id, rank, doc_id, score.

    `documents` needs doc_id and text, `items` item_id and text; further columns are ignored. A term
    is a run of ASCII letters, digits and characters from U+0080 on, in which only A-Z is lower-cased.
    A document's score adds up an impact for each distinct term of the item: the term's weight,
    higher the fewer documents hold it, times its saturated share of the document. rank counts from
    1, highest score first, equal scores by ascending doc_id. Documents without a term of the item are left out.

    Null and empty texts have no terms. Items that share an item_id are one item with the terms of all. Documents that share
    a doc_id are ranked each for itself. Rows without an id take no part. Empty tables give empty ones.

    The items are a stated set and are looked up in blocks of about ITEMS bytes, each in one pass over all
    documents. Each range of documents has a treap of its own and names k documents for an item at most.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEMS)
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        terms: dict[int, set[bytes]] = {}
        for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            terms.setdefault(r["item_id"], set()).update(terms_of(r["text"]))
        found = found.union(_search(documents, {i: sorted(t) for i, t in terms.items()}, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
