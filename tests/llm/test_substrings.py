"""Substring deduplication against a brute-force version."""

import hashlib
import re

from lessonlens.llm import substrings


def brute_force(rows, window=13):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i, words in sorted(split.items()):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), i)
    out = {}
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_report_equals_brute_force(made_texts, made_documents):
    got = {r[0]: tuple(r[1:]) for r in substrings.repeated_words_report(made_documents).collect()}
    assert got == brute_force(made_texts)
    assert sum(x[1] for x in got.values()) > 400


def test_other_columns_stay_and_untouched_texts_are_unchanged(made_texts, made_documents):
    cut = substrings.cut_repeated_words(made_documents, buckets=3)
    rows = {r["doc_id"]: r for r in cut.collect()}
    assert set(cut.columns) == {*made_documents.columns, "n_removed"}
    for i, text in made_texts:
        if rows[i]["n_removed"] == 0:
            assert rows[i]["text"] == text
        assert rows[i]["spans"] == "own"


def test_few_documents_per_chunk_give_the_same(made_texts, made_documents, monkeypatch):
    runs = substrings._runs
    whole = [runs([i], [(t or "").encode()], 13, 5) for i, t in made_texts]
    import pyarrow as pa
    table = pa.Table.from_batches(whole)
    removed = {}
    for bucket in set(table["bucket"].to_pylist()):
        part = table.filter(pa.compute.equal(table["bucket"], bucket))
        for row in substrings._repeats(part, 13).to_pylist():
            removed.setdefault(row["doc_id"], []).append(row["spans"])
    want = brute_force(made_texts)
    from lessonlens.llm.spans import covered
    for i, (words, gone, _) in want.items():
        found = covered(removed.get(i), words)
        assert (0 if found is None else found.sum()) == gone


def test_empty_table_and_rows_without_id(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.cut_repeated_words(none).collect() == []
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in substrings.cut_repeated_words(rows).collect())
    assert got == [(0, 0), (1, 0), (2, 30), (2, 30)]


def test_a_repeated_row_without_a_smaller_copy_loses_nothing(spark):
    text, other = " ".join(map(str, range(30))), " ".join(map(str, range(50, 80)))
    rows = spark.createDataFrame([(1, other), (2, text), (2, text), (3, text)], "doc_id long, text string").coalesce(1)
    got = sorted((r["doc_id"], r["n_removed"]) for r in substrings.cut_repeated_words(rows).collect())
    assert got == [(1, 0), (2, 0), (2, 0), (3, 30)]


def test_lines_around_a_cut_passage_stay(spark):
    """Made-up code that copies a passage of another document."""
    passage = "\n".join(f"    value_{k} = load(name, {k})" for k in range(8))
    code = f"def first():\n\treturn 1\n\n\ndef second(name):\n{passage}\n    return  [value_0,\n             value_1]\n"
    table = spark.createDataFrame([(1, passage, 5, "a", "b"), (2, code, 5, "a", "b")], "doc_id long, text string, N_WORDS int, __doc string, __spans string")
    got = substrings.cut_repeated_words(table).where("doc_id = 2").first()
    assert got["text"] == "def first():\n\treturn 1\n\n\ndef second(name):\n    return  [value_0,\n             value_1]\n"
    assert got["n_removed"] == 32 and (got["__doc"], got["__spans"]) == ("a", "b")


def test_white_space_where_words_go():
    import numpy as np
    cut = lambda text, *gone: substrings.without_words(text.encode(), np.isin(np.arange(len(text.split())), gone)).decode()
    assert cut("a  b c\n d", 1) == "a c\n d"
    assert cut("a\n  b c", 1) == "a\n  c"
    assert cut("a b\n  c", 1) == "a\n  c"
    assert cut("a b c", 0, 2) == " b"
    assert cut(" a \n", 0) == " \n"
