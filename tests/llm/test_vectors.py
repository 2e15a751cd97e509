"""Top-k search and near-duplicate vectors against brute force, on made-up vectors."""

import numpy as np
import pytest

from lessonlens.llm import neargraph, topk
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def made_vectors():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 40, 260)] + rng.normal(size=(260, 16)) * 0.12
    crowd = base[7] + rng.normal(size=(90, 16)) * 0.05
    data = np.concatenate([base, near, crowd, base[:20]]).astype(np.float32)
    rows = [(3 * i, v.tolist(), int(i % 3) if i % 50 else None) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    return rows + [(10_000 + 20 * k, v, 1) for k, v in enumerate(odd)]


def usable(vector, zero=False):
    return bool(vector) and None not in vector and np.isfinite(vector).all() and (zero or np.any(vector))


def test_top_k_equals_brute_force(spark, made_vectors, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 300)
    monkeypatch.setattr(topk, "QUERIES", 20)
    table = spark.createDataFrame(made_vectors, "vec_id long, embedding array<float>, label int")
    got = {}
    for r in sorted(topk.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert got == plain_top_k(made_vectors, 7)
    assert topk.top_k(table.limit(0), F.lit(True)).collect() == []


def plain_top_k(rows, k):
    """Every query's scores with all vectors of its length."""
    data = {i: np.floor(64 * np.array(v, np.float64)).astype(int) for i, v, _ in rows if usable(v, True)}
    want = {}
    for q in [i for i in data if i % 20 == 0]:
        best = sorted((-int(v @ data[q]), i) for i, v in data.items() if i != q and len(v) == len(data[q]))[:k]
        if best:
            want[q] = [(rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return want


def test_each_length_is_searched_by_itself(spark, made_vectors):
    """Stray vectors of other lengths, some alone, some all zero, change nothing for the others."""
    rows = made_vectors + [(20_000, [1.0], 1), (20_020, [1.0, 2.0], 1), (20_021, [3.0, 0.5], 1), (20_040, [0.0] * 3, 1), (20_041, [0.0] * 3, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {}
    for r in sorted(topk.top_k(table.withColumn("score", F.lit(1)).withColumn("far", F.lit("x")), F.col("vec_id") % 20 == 0, k=5).collect()):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert got == plain_top_k(rows, 5)


def test_the_pivot_table_rules_out_most_candidates():
    """Vectors without any clusters: well under half of the scores are computed."""
    rng = np.random.default_rng(9)
    data = np.floor(64 * rng.normal(size=(4000, 64)) / 8)
    pivots, ids = topk.pick_pivots(data[:500], 0.75), np.arange(4000)
    given = ids, data, topk.distances(data, pivots)
    top, scores, seen = topk.best_of(tuple(x[:300] for x in given), given, pivots, 20)
    exact = data[:300] @ data.T
    exact[ids[:300], ids[:300]] = -np.inf
    assert (np.sort(scores, 1) == np.sort(exact, 1)[:, -20:]).all() and seen < 0.4 * exact.size


@pytest.mark.parametrize("part_size", [neargraph.PART, 25])
def test_near_vectors_equal_brute_force(spark, made_vectors, monkeypatch, part_size):
    monkeypatch.setattr(neargraph, "SHARD", 60)
    table = spark.createDataFrame(made_vectors, "vec_id long, embedding array<float>, label int")
    found = neargraph.near_vector_report(table, part_size)
    got = {r["vec_id"]: r for r in found.collect()}
    assert len(got) == len(made_vectors)
    unit = {i: (np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)), label) for i, v, label in made_vectors if usable(v) and label is not None}
    true = {i: {j for j, (w, m) in unit.items() if i != j and m == label and v @ w >= 0.93} for i, (v, label) in unit.items()}
    assert all(got[i]["n_links"] <= len(true.get(i, ())) for i in got)
    total = sum(map(len, true.values()))
    assert sum(r["n_links"] for r in got.values()) >= 0.97 * total > 1000
    least = {i: i for i in got}
    for _ in range(30):
        least = {i: min([least[i], *(least[j] for j in true.get(i, ()))]) for i in least}
    assert sum(got[i]["component_id"] == least[i] for i in got) >= 0.99 * len(got)
    assert neargraph.recall(table, found.drop("kept"), sample=50) >= 0.95
    assert neargraph.near_vectors(table.limit(0)).collect() == []


def test_small_groups_are_found_across_large_parts(spark, monkeypatch):
    monkeypatch.setattr(neargraph, "SHARD", 10_000)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(2500, 64))
    data = np.concatenate([base, base + rng.normal(size=base.shape) * 0.2])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    assert neargraph.recall(table, neargraph.near_vectors(table, part_size=2500)) >= 0.99


def test_vectors_of_other_lengths_link_among_themselves(spark):
    rows = [(1, [1.0, 0.0], 5), (2, [1.0, 0.01], 5), (3, [1.0, 0.0, 0.0], 5), (4, [2.0, 0.0, 0.1], 5), (5, [1.0], 5), (6, [1.0, 0.0], 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neargraph.near_vectors(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}


def crowd_and_pairs(n, size=64):
    """Made-up vectors: a third in one crowd, a sixth close to another one, the rest far from all."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(n * 2 // 3, size))
    base[: n // 6] = base[n // 6: n // 3] + rng.normal(size=(n // 6, size)) * 0.2
    return np.concatenate([base, rng.normal(size=size) + rng.normal(size=(n // 3, size)) * 0.15])


def test_balls_find_what_all_pairs_do():
    data = crowd_and_pairs(1500)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    middle = neargraph.balls(data)
    assert (middle[middle] == middle).all() and len(np.unique(middle[1000:])) < 100
    copies, asking = np.random.default_rng(2).integers(1, 4, len(data)), np.arange(0, len(data), 2)
    links, root = neargraph.search_balls(data, neargraph.prune(data), asking, copies, 0.93)
    near = data @ data.T >= 0.93
    assert (links[asking] == (near @ copies - copies)[asking]).all() and not links[1::2].any()
    near[1::2, 1::2] = False
    assert (root == neargraph._roots(*np.nonzero(near), len(data))).all()


def test_no_centre_cuts_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(neargraph, "SHARD", 100)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(crowd_and_pairs(1500))], "vec_id long, embedding array<double>, label int")
    assert neargraph.recall(table, neargraph.near_vectors(table)) >= 0.99
