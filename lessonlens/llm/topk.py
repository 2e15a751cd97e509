"""Exact top-k search: a table of distances to pivots bounds every score before it is computed.

A vector's length and its distances to independent pivots fix its place in the space that these
span, and how far off that space it lies. Two vectors can't be nearer to each other than these
say, which is the best lower bound that all distances together give.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.sampling import sample_per_key
from lessonlens.session import checkpoint_dir

#: Candidates and queries that one task compares, on average.
CANDIDATES, QUERIES = 8192, 8192
#: Queries bounded at once, and candidates evaluated for each before the bound is looked at again.
ROWS, STEP = 256, 64
#: Vectors of one length that its pivots are picked from.
SAMPLE = 2000

FOUND = "query_id long, vec_id long, score long"
FOUND_ARROW = pa.schema([(x.split()[0], pa.int64()) for x in FOUND.split(", ")])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten() if len(column) else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pick_pivots(sample: np.ndarray, share: float) -> np.ndarray:
    """Independent vectors of a sample, `share` as many as components: each the farthest from the span of those before."""
    rest, picked = sample.copy(), []
    for _ in range(max(1, int(share * sample.shape[1]))):
        sizes = (rest * rest).sum(1)
        far = int(sizes.argmax())
        if sizes[far] <= 1e-6 * (1 + (sample[far] * sample[far]).sum()):
            break
        picked.append(far)
        axis = rest[far] / np.sqrt(sizes[far])
        rest -= np.outer(rest @ axis, axis)
    return sample[picked]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivot table: each vector's distance to every pivot."""
    return np.sqrt(np.maximum((vectors * vectors).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * vectors @ pivots.T, 0))


def _places(vectors: np.ndarray, table: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's place in the pivots' span and, last, its distance from it, worked out from the table."""
    if not len(pivots):
        return np.sqrt((vectors * vectors).sum(1))[:, None]
    square = (vectors * vectors).sum(1)
    products = (square[:, None] + (pivots * pivots).sum(1) - table * table) / 2
    within = np.linalg.solve(np.linalg.cholesky(pivots @ pivots.T), products.T).T
    return np.column_stack([within, np.sqrt(np.maximum(square - (within * within).sum(1), 0))])


def best_of(asked: tuple[np.ndarray, ...], given: tuple[np.ndarray, ...], pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The `k` highest inner products of each asked vector with other given ones, ties to smaller ids.

    Both sides are ids, vectors and their pivot table. Returns ids and scores, one row for each asked
    vector and -inf where there are fewer, and how many scores were computed. Candidates are
    evaluated in the order of their bound until it is below the k-th score.
    """
    (own, queries, far), (ids, vectors, table) = asked, given
    there = _places(vectors, table, pivots)
    top, scores, seen = np.zeros((len(own), k), np.int64), np.full((len(own), k), -np.inf), 0
    for a in range(0, len(own), ROWS):
        rows = slice(a, a + ROWS)
        here = _places(queries[rows], far[rows], pivots)
        bound = here @ there.T
        # More than rounding can take away: scores are whole numbers.
        bound += 0.5 + 1e-9 * np.sqrt((here * here).sum(1))[:, None] * np.sqrt((there * there).sum(1))
        bound[own[rows, None] == ids] = -np.inf
        order = np.argsort(-bound, 1)
        live, at = np.arange(len(bound)), 0
        while at < len(ids):
            best = bound[live, order[live, at]]
            live = live[(best > -np.inf) & (best >= scores[a + live, -1])]
            if not len(live):
                break
            some = order[live, at:at + STEP]
            new = np.einsum("qcd,qd->qc", vectors[some], queries[a + live])
            new[bound[live[:, None], some] == -np.inf] = -np.inf
            seen, at = seen + some.size, at + STEP
            every, names = np.concatenate([scores[a + live], new], 1), np.concatenate([top[a + live], ids[some]], 1)
            first = np.lexsort((names, -every), 1)[:, :k]
            top[a + live], scores[a + live] = np.take_along_axis(names, first, 1), np.take_along_axis(every, first, 1)
    return top, scores, seen


def top_k(vectors: DataFrame, queries: Column, k: int = 20, pivots: float = 0.75) -> DataFrame:
    """For each query, the `k` other rows with the highest inner product: query_id, rank, vec_id, score.

    `vectors` needs vec_id (long) and embedding; each component x counts as floor(64 * x).
    `queries` says which rows are queries; all rows but the query's own are candidates. Equal
    scores go to the smaller vec_id. rank counts from 1.

    Vectors of different length have no inner product, so each length is searched by itself. Its
    pivots come from a sample, `pivots` as many as components. All rows are dealt to a grid of
    about CANDIDATES rows and QUERIES queries; each block pair gives at most k rows a query, so
    neither side is ever held whole. Vectors that are null, empty, or hold null or non-finite
    components take no part, nor do rows without vec_id. Rows that repeat a vec_id count once.
    Scores are exact up to 2^53.
    """
    checkpoint_dir(vectors.sparkSession)
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(x) > 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & whole).select(
        "vec_id", F.size(x).alias("size"), queries.alias("asks"), F.transform(x, lambda v: F.floor(v.cast("double") * 64).cast("double")).alias("vector")).dropDuplicates(["vec_id"]).checkpoint()
    sample: dict[int, list] = {}
    for r in sample_per_key(rows.select("vec_id", "size", "vector"), "size", F.xxhash64("vec_id"), SAMPLE).toLocalIterator():
        sample.setdefault(r["size"], []).append(r["vector"])
    picked = {size: pick_pivots(np.array(own), pivots) for size, own in sample.items()}
    n = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    across, down = max(1, -(-n[0] // CANDIDATES)), max(1, -(-n[1] // QUERIES))

    def far(batches):
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                table = distances(_matrix(pa.chunked_array([own["vector"]])), picked[int(size)])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * table.shape[1], pa.int32()), pa.array(table.ravel()))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], [*own.schema.names, "far"])

    rows = rows.mapInArrow(far, "vec_id long, size int, asks boolean, vector array<double>, far array<double>")
    side = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ("vec_id", "size", "vector", "far")
    candidates = rows.select(*columns, side(across).alias("across"), every(down).alias("down"))
    asked = rows.where("asks").select(*columns, every(across).alias("across"), side(down).alias("down"))

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not len(asked) or not len(given):
            return FOUND_ARROW.empty_table()
        sides = [(t["vec_id"].to_numpy(), _matrix(t["vector"]), _matrix(t["far"])) for t in (asked, given)]
        top, scores, _ = best_of(*sides, picked[asked["size"][0].as_py()], k)
        held = scores > -np.inf
        out = np.repeat(sides[0][0], held.sum(1)), top[held], scores[held].astype(np.int64)
        return pa.Table.from_arrays([pa.array(c) for c in out], schema=FOUND_ARROW)

    place = ("size", "across", "down")
    found = asked.groupBy(*place).cogroup(candidates.groupBy(*place)).applyInArrow(compare, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
