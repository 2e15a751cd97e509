"""Suffix-array deduplication against brute-force versions."""

import hashlib
import random

from lessonlens.llm import repeats


def brute_force(rows, window=100):
    data = {i: (t or "").encode() for i, t in rows}
    seen, out = set(), {}
    for i, text in sorted(data.items()):
        gone = bytearray(len(text))
        for k in range(len(text) - window + 1):
            string = text[k:k + window]
            if string in seen:
                gone[k:k + window] = b"\1" * window
            seen.add(string)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_report_equals_brute_force(made_texts, made_documents):
    got = {r[0]: tuple(r[1:]) for r in repeats.repeated_bytes_report(made_documents).collect()}
    assert got == brute_force(made_texts)
    assert sum(x[1] for x in got.values()) > 5000


def test_maximal_repeats_equal_brute_force():
    rng = random.Random(3)
    for trial in range(30):
        strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40))) for _ in range(4)] + [b"abab" * 6]
        got = {(n, tuple(sorted(p))) for n, p in repeats.maximal_repeats(strings, 5)}
        places = {}
        for s, text in enumerate(strings):
            for a in range(len(text)):
                for b in range(a + 5, len(text) + 1):
                    places.setdefault(text[a:b], []).append((s, a))
        want = set()
        for string, at in places.items():
            n = len(string)
            before = [strings[s][a - 1] if a else None for s, a in at]
            after = [strings[s][a + n] if a + n < len(strings[s]) else None for s, a in at]
            if len(at) > 1 and all(None in x or len(set(x)) > 1 for x in (before, after)):
                want.add((n, tuple(sorted(at))))
        assert got == want


def test_empty_table_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.cut_repeated_bytes(none).collect() == []
    text = "".join(map(str, range(90)))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (2, text), (3, None)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_removed"], r["n_spans"]) for r in repeats.cut_repeated_bytes(rows).collect())
    assert got == [(1, 0, 0), (1, 0, 0), (2, len(text), 1), (2, len(text), 1), (3, 0, 0)]
