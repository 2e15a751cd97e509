"""Ranked lexical search against scores worked out for all pairs."""

import math
import random
import re

import numpy as np
import pytest

from lessonlens.llm import lexical

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_search(documents, items, k):
    docs = [(i, plain_terms(t)) for i, t in documents]
    docs = [(i, t) for i, t in docs if t and i is not None]
    n, total = len(docs), sum(len(t) for _, t in docs)
    out = []
    for item, text in items:
        scores = []
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in own for _, own in docs) + 1))) for t in set(plain_terms(text))}
        for doc, own in docs:
            m = 50 + 50 * len(own) * n // total
            score = sum(w * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_equals_all_scores(spark, made_texts, made_documents):
    """Exact copies tie; items repeat terms, differ in case, or have no terms at all."""
    rng = random.Random(8)
    texts = [t for _, t in made_texts if t]
    items = [(k, " ".join(rng.choice(texts).split()[:12]).upper() if k % 3 else rng.choice(texts)) for k in range(25)] + [(90, None), (91, "?! .")]
    table = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, doc_id int").repartition(2)
    for k in (3, 50):
        got = lexical.ranked_search(made_documents, table, k).collect()
        assert sorted(map(tuple, got)) == plain_search(made_texts, items, k)


def test_blocks_of_items_and_small_ranges_change_nothing(spark, made_texts, made_documents, monkeypatch):
    items = [(k, t) for k, (_, t) in enumerate(made_texts[:12]) if t]
    monkeypatch.setattr(lexical, "ITEMS", 2000)
    got = lexical.ranked_search(made_documents.repartition(7), spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert sorted(map(tuple, got)) == plain_search(made_texts, items, 5)


def test_odd_rows(spark):
    """Repeated items and documents, rows without an id, very long texts, empty tables."""
    documents = [(1, "one two"), (1, "one two"), (None, "one"), (2, "Über über " + "two " * 200_000), (3, None), (4, "three")]
    table = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame([(7, "one"), (7, "one"), (7, "two"), (None, "two"), (8, "über")], "item_id long, text string")
    got = lexical.ranked_search(table, items).collect()
    assert sorted(map(tuple, got)) == plain_search(documents, [(7, "one two"), (8, "über")], 50)
    assert lexical.ranked_search(table.limit(0), items).collect() == [] == lexical.ranked_search(table, items.limit(0)).collect()


@pytest.mark.parametrize("rows,columns", [(1, 1), (3, 500), (900, 40)])
def test_treap_sums(rows, columns):
    """A grid with many equal values against its plain sums; few columns need summing up when some stand out."""
    rng = np.random.default_rng(rows)
    grid = rng.integers(0, 3, (rows, columns)) * rng.integers(0, 2, (rows, columns))
    grid[0, 0] = 1
    at = np.nonzero(grid)
    treap, ids = lexical.Treap(at[0], at[1], grid[at]), rng.permutation(columns)
    for k in (1, 7, 1000):
        asked = rng.choice(rows, min(rows, 9), replace=False)
        top, sums, _ = treap.best(asked, k, ids)
        want = grid[asked].sum(0)
        order = np.lexsort((ids, -want))[:k]
        order = order[want[order] > 0]
        assert top.tolist() == order.tolist() and sums.tolist() == want[order].tolist()


def test_most_documents_are_never_summed_up():
    """Columns of one kind stand together; items ask for rows of one kind."""
    rng = np.random.default_rng(5)
    kind = np.repeat(np.arange(16), 1024)
    rows, columns = kind * 8 + rng.integers(0, 8, len(kind)), np.arange(len(kind))
    treap = lexical.Treap(rows, columns, rng.integers(1, 1000, len(kind)))
    _, _, seen = treap.best(np.arange(24, 32), 10, columns)
    assert seen < len(kind) / 10
