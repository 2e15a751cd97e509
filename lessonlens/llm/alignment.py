"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how often.

Where tokens of both end at the same byte, a group closes. A range of a text gives a fragment: the
tokens before its first closed group, what its closed groups hold, and the tokens after the last.
Two neighbouring fragments make one, in whatever order all are joined, so the ranges of a very
long text are aligned by many tasks and joined in a tree.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.batches import cuts_of, spread
from lessonlens.llm.bytepairs import SPLIT, merge
from lessonlens.llm.packing import load_byte_bpe
from lessonlens.session import checkpoint_dir

#: Characters of a text that one task aligns, and characters of many texts aligned at once.
RANGE, CHUNK = 1 << 16, 2 << 20
#: Fragments joined by one task.
JOINED = 16
#: Set in the last token of a group.
LAST = 1 << 31
#: Both tokenizers begin a new token here, whatever stands before and after.
CUT = r"(?<=\p{L}) (?=\p{L})"

CUTS = "row long, doc_id long, part int, skip long, keep long, text string"
FRAGMENT = ("row long, doc_id long, part int, fits boolean, closed boolean, head_a binary, head_b binary, tail_a binary, "
            "tail_b binary, digits binary, pairs binary, times binary, n_a long, n_b long, n_groups long, n_links long")
REPORT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
ALIGNED = f"report array<struct<{REPORT.replace(' ', ':').replace(',:', ',')}>>, pairs binary, docs binary, found binary, times binary, sizes binary"
PAIRS_ARROW = pa.schema([("chunk", pa.int64()), ("pair", pa.int64()), ("docs", pa.int64())])


class Aligner:
    """Two vocabularies: a byte-level BPE file (a) and a SentencePiece model (b)."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.ranks = ranks
        self.a = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.b.vocab_size())
        surface = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i in every for p in [self.b.id_to_piece(i)]]
        if any(b" " in s.lstrip(b" ") for s in surface):
            raise ValueError("the model has pieces that go on past a space")
        names = {i: t for t, i in ranks.items()}
        self.pieces = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary()), pa.array(surface, pa.binary())
        self.width = max(len(p) for p in self.pieces)
        self.digits = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(self.width)], pa.binary())

    def _encode_a(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text)
        except ValueError:  # blanks by the million are too many for the library's split
            return np.array([i for w in regex.findall(SPLIT, text) for i in merge(w.encode(), self.ranks)], np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Texts that begin with a space: which of them both sides spell exactly; ids, ends and counts of each side.

        Ends are bytes from the beginning of the first text. Texts that don't fit have no tokens.
        """
        data = [t.encode() for t in texts]
        ids_a, ids_b = [self._encode_a(t) for t in texts], self.b.encode([t[1:] for t in texts], num_threads=1)
        sides = []
        fits = np.array([len(d) > 1 for d in data], bool)
        for ids, pieces in ((ids_a, self.pieces[0]), (ids_b, self.pieces[1])):
            counts = np.array([len(x) for x in ids], np.int64)
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.uint32)
            spelt, ends = _joined(pieces, flat)
            at = np.append(0, ends)[np.append(0, np.cumsum(counts))].tolist()
            fits &= [spelt[x:y] == d for x, y, d in zip(at, at[1:], data)]
            sides.append((flat, np.diff(np.append(0, ends)), counts))
        kept = []
        for flat, sizes, counts in sides:
            stays = np.repeat(fits, counts)
            kept.append((flat[stays], np.cumsum(sizes[stays]), counts * fits))
        return fits, kept

    def describe(self, a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray) -> dict:
        """What runs of closed groups hold. a, b: all runs' ids, marked by LAST; a_counts, b_counts: ids of each run.

        digits: the groups written out, for each run; pairs, times: the linked id pairs of all runs
        and how often each is linked, `sizes` of them for each run; groups and links: counts.
        """
        runs = len(a_counts)
        sides = []
        for marked in (a, b):
            last = marked >= LAST
            group = np.cumsum(last) - last
            sides.append((marked & (LAST - 1), last, group, np.bincount(group, minlength=int(last.sum()))))
        (ids_a, last_a, group_a, size_a), (ids_b, last_b, group_b, size_b) = sides
        run = np.repeat(np.arange(runs), a_counts)[last_a]
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = ids_a + self.width * last_a
        text[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = ids_b + 2 * self.width * last_b
        written, ends = _joined(self.digits, text)
        at = np.append(0, ends)[np.append(0, np.cumsum(a_counts + b_counts))].tolist()

        # An id that a group repeats counts several times, but makes its pairs once.
        (key_a, times_a), (key_b, times_b) = (np.unique(g * self.width + i, return_counts=True) for g, i in ((group_a, ids_a.astype(np.int64)), (group_b, ids_b.astype(np.int64))))
        distinct = np.bincount(key_b // self.width, minlength=len(size_b))
        each = distinct[key_a // self.width]
        left, right = np.repeat(np.arange(len(key_a)), each), spread((np.cumsum(distinct) - distinct)[key_a // self.width], each)
        pairs = (run[key_a // self.width][left] * self.width + (key_a % self.width)[left]) * self.width + (key_b % self.width)[right]
        times = times_a[left] * times_b[right]
        order = np.argsort(pairs)
        cuts = cuts_of(pairs[order])
        firsts = pairs[order][cuts[:-1]]
        return {
            "digits": [written[x:y] for x, y in zip(at, at[1:])],
            "pairs": firsts % self.width ** 2, "times": np.add.reduceat(times[order], cuts[:-1]) if len(firsts) else times,
            "sizes": np.bincount(firsts // self.width ** 2, minlength=runs),
            "groups": np.bincount(run, minlength=runs), "links": _sums(size_a * size_b, np.bincount(run, minlength=runs))}


def _joined(table: pa.Array, index: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The entries of a table of byte strings at `index`, joined, and where each ends."""
    if not len(index):
        return memoryview(b""), np.zeros(0, np.int64)
    found = table.cast(pa.large_binary()).take(pa.array(index))
    return memoryview(found.buffers()[2]).cast("B"), np.frombuffer(found.buffers()[1], np.int64, len(index) + 1)[1:]


def _sums(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive slices of the given sizes."""
    return np.diff(np.append(0, np.cumsum(numbers))[np.append(0, np.cumsum(sizes))])


def _marked(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' ids, with LAST set where both end at one byte."""
    seen = np.zeros((2, 1 + max(a_ends[-1:].sum(), b_ends[-1:].sum())), bool)
    seen[0, a_ends], seen[1, b_ends] = True, True
    both = seen.all(0)
    return a | (both[a_ends] * np.uint32(LAST)), b | (both[b_ends] * np.uint32(LAST))


def cut(text: str, length: int) -> list[tuple[int, int, str]]:
    """Ranges of about `length` characters that make up a space and the text: (skip, keep, characters).

    A range owns the tokens that end after `skip` bytes and within `keep` bytes of its characters. These
    begin and end where both tokenizers begin a token; a range grows until there are such places.
    """
    text = " " + text
    after, before = regex.compile(CUT), regex.compile(f"(?r){CUT}")
    bounds = [(0, 0, 0)]
    for at in range(length, len(text), length):
        begin, end = before.search(text, bounds[-1][1], at), after.search(text, at, at + length)
        if begin and end:
            bounds.append((begin.start(), at, end.start()))
    bounds.append((len(text), len(text), len(text)))
    size = lambda x, y: len(text[x:y].encode())
    return [(size(first, at), size(first, to), text[first:end]) for (first, at, _), (_, to, end) in zip(bounds, bounds[1:])]


def fragment(aligner: Aligner, skip: int, keep: int, text: str) -> dict:
    """What one range of a text holds, as a fragment."""
    fits, sides = aligner.encode([text])
    own = []
    for ids, ends, _ in sides:
        stays = (ends > skip) & (ends <= keep)
        own += [ids[stays], ends[stays]]
    open_parts, inner = {}, []
    for side, marked in zip("ab", _marked(*own)):
        closed = np.flatnonzero(marked >= LAST)
        first, last = (closed[0] + 1, closed[-1] + 1) if len(closed) else (len(marked), len(marked))
        open_parts |= {f"n_{side}": len(marked), f"head_{side}": marked[:first], f"tail_{side}": marked[last:]}
        inner.append(marked[first:last])
    return {"fits": bool(fits[0]), "closed": len(closed) > 0} | open_parts | _closed(aligner, *inner)


def _closed(aligner: Aligner, a: np.ndarray, b: np.ndarray) -> dict:
    """One run of closed groups: digits, pairs, times and counts."""
    held = aligner.describe(a, np.array([len(a)]), b, np.array([len(b)]))
    return {"digits": bytes(held["digits"][0]), "pairs": held["pairs"], "times": held["times"], "n_groups": int(held["groups"][0]), "n_links": int(held["links"][0])}


def _with(one: dict, other: dict) -> dict:
    """What two runs of closed groups hold together."""
    pairs, times = np.append(one["pairs"], other["pairs"]), np.append(one["times"], other["times"])
    order = np.argsort(pairs, kind="stable")
    cuts = cuts_of(pairs[order])
    return {"digits": one["digits"] + other["digits"], "pairs": pairs[order][cuts[:-1]], "times": np.add.reduceat(times[order], cuts[:-1]) if len(pairs) else times,
            "n_groups": one["n_groups"] + other["n_groups"], "n_links": one["n_links"] + other["n_links"]}


def join(aligner: Aligner, one: dict, other: dict) -> dict:
    """Two neighbouring fragments as one. What stands open between them closes if the second closes it."""
    total = {"fits": one["fits"] and other["fits"], "closed": one["closed"] or other["closed"], "n_a": one["n_a"] + other["n_a"], "n_b": one["n_b"] + other["n_b"]}
    ends = {}
    held = _with(one, other)
    for side in "ab":
        head, tail = f"head_{side}", f"tail_{side}"
        ends[head] = one[head] if one["closed"] else np.append(one[head], other[head])
        ends[tail] = other[tail] if other["closed"] else np.append(one[tail], other[head]) if one["closed"] else other[tail]
    if one["closed"] and other["closed"]:
        between = _closed(aligner, np.append(one["tail_a"], other["head_a"]), np.append(one["tail_b"], other["head_b"]))
        held = _with(_with(one, between), other)
    return total | ends | held


def _squeeze(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def _expand(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


_KINDS = {"head_a": "<u4", "head_b": "<u4", "tail_a": "<u4", "tail_b": "<u4", "pairs": "<i8", "times": "<i8"}


def _fragment_row(found: dict) -> dict:
    return found | {k: _squeeze(found[k].astype(t).tobytes()) for k, t in _KINDS.items()} | {"digits": _squeeze(found["digits"])}


def _fragment_of(row: dict) -> dict:
    return row | {k: np.frombuffer(_expand(row[k]), t) for k, t in _KINDS.items()} | {"digits": _expand(row["digits"])}


def _table(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    names = [x.split(" ") for x in schema.split(", ")]
    return pa.Table.from_arrays([pa.array([r[n] for r in rows], kinds[k]) for n, k in names], [n for n, _ in names])


def _aligned(docs: list[dict], pairs: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row for many texts: their reports, and which of the row's distinct pairs each has linked how often."""
    distinct, found, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    names = [x.split(" ")[0] for x in REPORT.split(", ")]
    report = pa.StructArray.from_arrays([pa.array([d[n] for d in docs], pa.string() if n == "groups_sha256" else pa.int64()) for n in names], names)
    columns = [pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), report)]
    columns += [pa.array([_squeeze(x.astype(t).tobytes())], pa.binary()) for x, t in ((distinct, "<i8"), (counts, "<i4"), (found, "<i4"), (times, "<i8"), (sizes, "<i8"))]
    return pa.RecordBatch.from_arrays(columns, ["report", "pairs", "docs", "found", "times", "sizes"])


def _sha256(digits: bytes | memoryview) -> str:
    return hashlib.sha256(digits[:-1]).hexdigest() if len(digits) else ""


def alignment(documents: DataFrame, bytes_path: str | None = None, pieces_path: str | None = None, length: int = RANGE) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how common its links are in all texts.

    `documents` needs doc_id and text; further columns are ignored. a: the byte-level BPE file at
    `bytes_path` (byte_bpe_50k.json in the folder TOKENIZER_DIR unless given), applied to a space and
    the text; b: the SentencePiece model at `pieces_path` (piece_bpe_32k.model there). Returns for
    each row doc_id; n_a and n_b, its tokens; n_groups; n_links, the pairs of an a and a b token in one
    group; groups_sha256, the digest of all groups written as `a1,a2|b1;a3|b2,b3`; count_sum, over all
    links, in how many rows the table holds the pair linked; n_best, the links whose count no other
    partner of their a token reaches or which tie with the best.

    Null and empty texts, and those that one side doesn't spell exactly (with a U+2581, say), have
    zeros and an empty digest. Repeated rows and rows without doc_id count like others.

    Texts of over `length` characters are dealt to ranges. Many texts share a row of distinct pairs, so
    only these go through the shuffles that count them. A task holds CHUNK characters of texts or
    one range, and the distinct pairs of the longest text.
    """
    checkpoint_dir(documents.sparkSession)
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks = load_byte_bpe(bytes_path or os.path.join(folder, "byte_bpe_50k.json"))[0]
    with open(pieces_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    width = Aligner(ranks, model).width
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for batch in batches:
            ids, own = batch["doc_id"].to_pylist(), [f" {t}" for t in batch["text"].to_pylist()]
            cuts = cuts_of(np.cumsum([len(t) for t in own]) // CHUNK).tolist()
            for begin, end in zip(cuts, cuts[1:]):
                _, ((a, a_ends, a_counts), (b, b_ends, b_counts)) = aligner.encode(own[begin:end])
                a, b = _marked(a, a_ends, b, b_ends)
                held = aligner.describe(a, a_counts, b, b_counts)
                rows = zip(ids[begin:end], a_counts.tolist(), b_counts.tolist(), held["groups"].tolist(), held["links"].tolist(), map(_sha256, held["digits"]))
                yield _aligned([dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), r)) for r in rows], held["pairs"], held["times"], held["sizes"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = [{"row": row, "doc_id": doc, "part": k, "skip": s, "keep": t, "text": x} for k, (s, t, x) in enumerate(cut(text, length))]
                yield from _table(found, CUTS).to_batches()

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for batch in batches:
            for r in batch.to_pylist():
                found = fragment(aligner, r["skip"], r["keep"], r["text"])
                yield from _table([_fragment_row(r | found)], FRAGMENT).to_batches()

    def joined(group: pa.Table) -> pa.Table:
        aligner = Aligner(ranks, model)
        first, *others = sorted(group.to_pylist(), key=lambda r: r["part"])
        total = _fragment_of(first)
        for other in others:
            total = join(aligner, total, _fragment_of(other))
        return _table([_fragment_row(total | {"row": first["row"], "doc_id": first["doc_id"], "part": first["part"] // JOINED})], FRAGMENT)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for batch in batches:
            for r in map(_fragment_of, batch.to_pylist()):
                r = r | _with(_closed(aligner, r["head_a"], r["head_b"]), r)  # the text's beginning closes the first group
                doc = {n: r[n] if n == "doc_id" or r["fits"] else 0 for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                held = slice(None) if r["fits"] else slice(0)
                yield _aligned([doc | {"groups_sha256": _sha256(r["digits"][held])}], r["pairs"][held], r["times"][held], np.array([len(r["pairs"][held])]))

    long = F.length("text") > length
    parts = texts.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(ranges, CUTS).checkpoint()
    most = parts.agg(F.max("part")).first()[0] or 0
    whole = parts.repartition("row", "part").mapInArrow(fragments, FRAGMENT)
    while most:
        whole = whole.groupBy("row", F.floor(F.col("part") / JOINED)).applyInArrow(joined, FRAGMENT)
        most //= JOINED
    rows = texts.where(~long).mapInArrow(align, ALIGNED).unionByName(whole.mapInArrow(finished, ALIGNED)).checkpoint()
    rows = rows.withColumn("chunk", F.monotonically_increasing_id())

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, pairs, docs in zip(*(c.to_pylist() for c in batch.columns)):
                pairs, docs = np.frombuffer(_expand(pairs), "<i8"), np.frombuffer(_expand(docs), "<i4")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunk)), pa.array(pairs), pa.array(docs.astype(np.int64))], schema=PAIRS_ARROW)

    linked = rows.select("chunk", "pairs", "docs").mapInArrow(unpack, "chunk long, pair long, docs long")
    counts = linked.groupBy("pair").agg(F.sum("docs").alias("count"))
    token = F.floor(F.col("pair") / width)
    best = counts.groupBy(token.alias("token")).agg(F.max("count").alias("best"))  # at most a row for each id of the vocabulary
    counts = counts.join(F.broadcast(best), token == F.col("token")).select("pair", "count", (F.col("count") == F.col("best")).alias("top"))

    def report(counted: pa.Table, given: pa.Table) -> pa.Table:
        order = np.argsort(counted["pair"].to_numpy())
        count, top = counted["count"].to_numpy()[order], counted["top"].to_numpy()[order]
        found, times, sizes = (np.frombuffer(_expand(given[n][0].as_py()), t) for n, t in (("found", "<i4"), ("times", "<i8"), ("sizes", "<i8")))
        docs = given["report"].combine_chunks().flatten()
        return pa.Table.from_arrays([*docs.flatten(), pa.array(_sums(times * top[found], sizes)), pa.array(_sums(times * count[found], sizes))],
                                    [*(f.name for f in docs.type), "n_best", "count_sum"])

    return linked.join(counts, "pair").select("chunk", "pair", "count", "top").groupBy("chunk").cogroup(rows.groupBy("chunk")).applyInArrow(
        report, f"{REPORT}, n_best long, count_sum long").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
