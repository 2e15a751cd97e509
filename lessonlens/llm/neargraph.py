"""Embedding near-duplicates: a pruned neighbour graph, built in shards and searched by range."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.components import connected_components
from lessonlens.llm.sampling import sample_per_key
from lessonlens.session import checkpoint_dir

#: Vectors in a shard, on average, and the most shards of one label.
SHARD, MOST_SHARDS = 2000, 256
#: Vectors that a graph is built over at once; a larger shard is dealt into parts.
PART = 10_000
#: Neighbours that a vector keeps, those considered, and how much nearer to a kept neighbour than
#: to the vector itself another must be to be left out.
DEGREE, POOL, SLACK = 24, 96, 1.2
#: Nodes that a search goes on from in each round, besides all those within range.
BEAM = 4
#: Nodes of a graph that every search starts from: the medoid and others far from it and each other.
ENTRIES = 8
#: Cosine with a ball's middle from which a vector belongs to the ball, and the share of pairs of two
#: cells that link from which the cells are one.
CLOSE, JOINED = 0.96, 0.1

_SHARD = "label long, shard int, id long, home boolean, vector array<double>"
_EDGES = "id long, neighbours array<long>"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def prune(vectors: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Each vector's neighbours in a robustly pruned graph over unit vectors.

    The pool of a vector is its nearest ones and a few at random. The nearest is kept, those much
    nearer to it than to the vector drop out, and so on; what stays leads in every direction.
    Links go both ways.
    """
    n, rng = len(vectors), np.random.default_rng(seed)
    pool = min(POOL, n - 1)
    if pool < 1:
        return [np.zeros(0, np.int64)] * n
    sources, targets = [], []
    for a in range(0, n, 256):
        block = vectors[a:a + 256]
        own = np.arange(a, a + len(block))
        near = block @ vectors.T
        near[np.arange(len(block)), own] = -2
        some = np.concatenate([np.argpartition(-near, pool - 1, 1)[:, :pool], rng.integers(0, n, (len(block), DEGREE))], 1)
        gap = 2 - 2 * np.take_along_axis(near, some, 1)
        order = np.argsort(gap, 1, kind="stable")
        some, gap = np.take_along_axis(some, order, 1), np.take_along_axis(gap, order, 1)
        alive = some != own[:, None]
        for _ in range(DEGREE):
            rows = np.flatnonzero(alive.any(1))
            if not len(rows):
                break
            best = some[rows, alive[rows].argmax(1)]
            sources.append(own[rows])
            targets.append(best)
            apart = 2 - 2 * np.einsum("rpd,rd->rp", vectors[some[rows]], vectors[best])
            alive[rows] &= (SLACK ** 2 * apart > gap[rows]) & (some[rows] != best[:, None])
    a, b = np.concatenate(sources), np.concatenate(targets)
    pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
    return np.split(pairs % n, np.searchsorted(pairs // n, np.arange(1, n)))


def search(vectors: np.ndarray, neighbours: list[np.ndarray], queries: np.ndarray, entries: np.ndarray, least: float,
           radius: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) of cosine `least` or more that a search of the graph meets.

    Where nodes are the middles of balls, `radius` holds each ball's angle, and two balls are in range
    if vectors of them can be. Each query starts from the entries and its own node. Each round goes on from the BEAM best nodes
    met last and from every node within range, whose neighbours may be in range, too.
    """
    sizes = np.array([len(x) for x in neighbours])
    flat = np.concatenate(neighbours) if len(neighbours) else np.zeros(0, np.int64)
    begins = np.cumsum(sizes) - sizes
    radius = np.zeros(len(vectors)) if radius is None else radius
    wide = 1 - 2 * (1 - least)  # a little beyond the range, to get across gaps
    within = lambda near, reach, cosine: near >= np.cos(np.minimum(np.arccos(cosine) + reach, np.pi)) - 1e-12
    found: list[np.ndarray] = []
    for a in range(0, len(queries), 128):
        own = queries[a:a + 128]
        met = np.zeros((len(own), len(vectors)), bool)
        who, node = np.repeat(np.arange(len(own)), len(entries) + 1), np.column_stack([np.tile(entries, (len(own), 1)), own]).ravel()
        best = np.full(len(own), -2.0)
        while len(who):
            key = np.unique(who * len(vectors) + node)
            who, node = key // len(vectors), key % len(vectors)
            new = ~met[who, node]
            who, node = who[new], node[new]
            met[who, node] = True
            if not len(who):
                break
            near = np.einsum("pd,pd->p", vectors[node], vectors[own[who]])
            reach = radius[node] + radius[own[who]]
            hit = within(near, reach, least) & (node != own[who])
            found.append(np.stack([own[who[hit]], node[hit]]))
            order = np.lexsort((-near, who))
            place = np.arange(len(order)) - np.searchsorted(who[order], who[order])
            go = np.zeros(len(who), bool)
            go[order] = (place < BEAM) & (near[order] > best[who[order]])
            go |= within(near, reach, wide)
            np.maximum.at(best, who, np.where(node == own[who], -2, near))
            who, node = who[go], node[go]
            count = sizes[node]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            who, node = np.repeat(who, count), flat[np.repeat(begins[node], count) + step]
    return tuple(np.concatenate(found, 1)) if found else (np.zeros(0, np.int64),) * 2


def _entries(vectors: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The medoid of the allowed nodes and those that lie farthest from the entries before them."""
    if not len(allowed):
        return allowed
    own = vectors[allowed]
    chosen = [int((own @ own.mean(0)).argmax())]
    near = own @ own[chosen[0]]
    for _ in range(min(ENTRIES, len(own)) - 1):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, own @ own[chosen[-1]])
    return allowed[chosen]


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of `n` nodes is linked to within one shard."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def balls(vectors: np.ndarray, close: float = CLOSE) -> np.ndarray:
    """For each vector the one in the middle of its ball; one without close neighbours is a ball by itself."""
    middle = np.full(len(vectors), -1)
    for a in range(0, len(vectors), 256):
        own = a + np.flatnonzero(middle[a:a + 256] < 0)
        near = vectors[own] @ vectors.T >= close
        for i, row in zip(own, near):
            if middle[i] < 0:
                middle[row & (middle < 0)] = i
                middle[i] = i
    return middle


def search_balls(vectors: np.ndarray, neighbours: list[np.ndarray], asking: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each asking node's number of links and the smallest node that every node is linked to.

    The graph is searched from ball to ball: a ball has the neighbours of all its vectors. Then the vectors of
    each two balls in range are compared. So a crowd of thousands costs a few steps of the search.
    """
    n = len(vectors)
    middles, ball = np.unique(balls(vectors), return_inverse=True)
    order = np.argsort(ball, kind="stable")
    members = np.split(order, np.searchsorted(ball[order], np.arange(1, len(middles))))
    cosine = np.einsum("nd,nd->n", vectors, vectors[middles[ball]])
    radius = np.zeros(len(middles))
    np.maximum.at(radius, ball, np.where(middles[ball] == np.arange(n), 0, np.arccos(np.clip(cosine, -1, 1))))
    sizes = np.array([len(x) for x in neighbours])
    edges = np.unique(np.repeat(ball, sizes) * len(middles) + ball[np.concatenate(neighbours).astype(np.int64)])
    lists = np.split(edges % len(middles), np.searchsorted(edges // len(middles), np.arange(1, len(middles))))
    asks = np.zeros(n, bool)
    asks[asking] = True
    centre, queries = vectors[middles], np.unique(ball[asking])
    a, b = search(centre, lists, queries, _entries(centre, np.arange(len(middles))), least, radius)
    a, b = np.append(a, queries), np.append(b, queries)  # a ball's own vectors are compared, too
    order = np.argsort(a, kind="stable")
    others = np.split(b[order], np.searchsorted(a[order], queries[1:]))
    links, root, waiting, held = np.zeros(n), np.arange(n), [], 0
    for query, found in zip(queries, others):
        mine, theirs = members[query][asks[members[query]]], np.concatenate([members[x] for x in found])
        for c in range(0, len(mine), 256):
            own = mine[c:c + 256]
            near = vectors[own] @ vectors[theirs].T >= least
            links[own] = near @ copies[theirs] - copies[own]
            who, node = np.nonzero(near)
            who, node = own[who], theirs[node]
            new = root[who] != root[node]
            waiting.append((who[new], node[new]))
            held += new.sum()
            if held > 1 << 20:
                root, waiting, held = _join(root, waiting), [], 0
    return links, _join(root, waiting)


def _join(root: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest linked nodes after further pairs are linked."""
    a, b = (np.concatenate(x) for x in zip((np.arange(len(root)), root), *pairs))
    return _roots(a, b, len(root))


def _compare(vectors: np.ndarray, asking: np.ndarray, targets: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each node's number of links and the smallest node they lead to, every asking node compared with every target."""
    n, given = len(vectors), vectors[targets].T
    links, root = np.zeros(n), np.arange(n)
    for a in range(0, len(asking), 256):
        own = asking[a:a + 256]
        near = vectors[own] @ given >= least
        if near.any():
            links[own] = near @ copies[targets]
            who, node = np.nonzero(near)
            root = _roots(np.append(np.arange(n), own[who]), np.append(root, targets[node]), n)
    return links, root


def _one_shard(own: np.ndarray, nearest: np.ndarray, cells: int, least: float) -> np.ndarray:
    """The shard of each cell: cells are one if many of their vectors link across, as in a crowd cut by centres."""
    pairs = np.zeros(cells * cells)
    for a in range(0, len(own), 512):
        i, j = np.nonzero(own[a:a + 512] @ own.T >= least)
        pairs += np.bincount(nearest[a + i] * cells + nearest[j], minlength=cells * cells)
    size = np.bincount(nearest, minlength=cells)
    return _roots(*np.nonzero(pairs.reshape(cells, cells) > JOINED * np.outer(size, size)), cells)


def _centres(rows: DataFrame, least: float, per_label: int = 4000) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Centres of each label's cells and the shards they belong to: k-means over about `per_label` of its vectors.

    As many as its rows need for shards of about SHARD, at most MOST_SHARDS.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    sample: dict[int, list] = {}
    for r in sample_per_key(rows.select("id", "label", "vector"), "label", F.xxhash64("id"), per_label).toLocalIterator():
        sample.setdefault(r["label"], []).append(r["vector"])
    centres = {}
    for label, own in sample.items():
        own = np.array(own)
        k = min(MOST_SHARDS, math.ceil(counts[label] / SHARD), len(own))
        centre = own[np.random.default_rng(0).choice(len(own), k, replace=False)]
        for _ in range(8):
            nearest = (own @ centre.T).argmax(1)
            for j in np.unique(nearest):
                mean = own[nearest == j].mean(0)
                centre[j] = mean / max(np.linalg.norm(mean), 1e-12)
        centres[label] = centre, _one_shard(own, (own @ centre.T).argmax(1), k, least)
    return centres


def _tasks() -> F.Column:
    """Where a vector takes part in the search of its shard: one part's vectors, asked by one part.

    It is a target in its own part, whichever part asks. If it asks, it asks every part.
    """
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    target = F.transform(parts, lambda k: F.struct(
        F.col("part").alias("graph"), k.alias("asker"), F.lit(True).alias("target"), (F.col("home") & (k == F.col("part"))).alias("asks")))
    abroad = F.transform(F.filter(parts, lambda k: F.col("home") & (k != F.col("part"))), lambda k: F.struct(
        k.alias("graph"), F.col("part").alias("asker"), F.lit(False).alias("target"), F.lit(True).alias("asks")))
    return F.inline(F.concat(target, abroad))


def near_vectors(vectors: DataFrame, least: float = 0.93, part_size: int = PART) -> DataFrame:
    """vec_id, n_links and component_id of every row, linked where the cosine is `least` or more.

    `vectors` needs vec_id, embedding and label. Rows are compared only within a label and length; a null
    label or a vector that is null, zero or holds null or non-finite components links with
    nothing. n_links counts other rows; component_id is the smallest vec_id that links lead to.

    Equal vectors become one. Each label is divided into shards around centres; a vector joins the
    two nearest. Every shard builds a robustly pruned graph, and the lists of a vector from its
    shards are joined. Then each vector looks for its range in the graph of its nearest shard,
    widened by the neighbours that lie outside. Vectors close together are searched for as one ball, and
    compared one by one only with those of balls in range. Cosines are computed in double precision, so no
    link is false; `recall` measures what share of the links is found.

    A tight cluster can hold a third of all vectors. Centres that would divide it make one shard. A shard of more than
    `part_size` vectors is therefore dealt into parts by a hash, each with a graph of its own. No
    links lead from one part's graph into another's, so the vectors of two parts are all compared,
    in blocks: for parts of this size that is quicker than a search that starts far away, and misses
    nothing. A task so holds about two parts at most, however large the shard. An empty table gives
    an empty one.
    """
    checkpoint_dir(vectors.sparkSession)
    x = F.col("embedding")
    square = F.aggregate(x, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    # The norm has a column of its own: written inside the lambda, it would be summed anew for each component.
    normed = vectors.select("vec_id", "label", "embedding", F.sqrt(square).alias("norm"))
    norm = F.col("norm")
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall(x, lambda v: v.isNotNull()) & (norm > 0) & (norm < float("inf"))
    unit = F.transform(x, lambda v: v.cast("double") / norm)
    # Only vectors of one length have a cosine, so the length is a part of the label from here on.
    kind = F.col("label").cast("long") * (1 << 24) + F.size(x)
    every = normed.select("vec_id", F.when(usable, kind).alias("label"), F.when(usable, unit).alias("vector")).checkpoint()
    rows = every.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies")).checkpoint()
    centres = _centres(rows, least)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for label, key, vector in zip(*(batch[c].to_pylist() for c in ("label", "id", "vector"))):
                centre, shard = centres[label]
                ranked = shard[np.argsort(-(centre @ vector), kind="stable")]
                out += [(label, int(s), key, s == ranked[0], vector) for s in (ranked[0], *ranked[ranked != ranked[0]][:1])]
            yield pa.RecordBatch.from_pylist([dict(zip(("label", "shard", "id", "home", "vector"), r)) for r in out], shards_arrow)

    shards_arrow = pa.schema([("label", pa.int64()), ("shard", pa.int32()), ("id", pa.int64()), ("home", pa.bool_()), ("vector", pa.list_(pa.float64()))])
    assigned = rows.select("label", "id", "vector").mapInArrow(assign, _SHARD).checkpoint()
    sizes = assigned.groupBy("label", "shard").agg(F.ceil(F.count("*") / part_size).cast("int").alias("parts"))
    shards = assigned.join(sizes, ["label", "shard"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        ids = shard["id"].to_numpy()
        lists = [ids[x] for x in prune(_matrix(shard["vector"]))]
        return pa.table({"id": ids, "neighbours": pa.array(lists, pa.list_(pa.int64()))})

    built = shards.groupBy("label", "shard", "part").applyInArrow(build, _EDGES)
    graph = built.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")).checkpoint()
    members = shards.join(graph, "id").select("label", "shard", "part", "parts", "id", "home", "vector", "neighbours")
    outside = (members.where("home").select("label", "shard", "part", "parts", F.explode("neighbours").alias("id"))
               .groupBy("label", "shard", "id").agg(F.min("part").alias("part"), F.first("parts").alias("parts"))
               .join(shards.select("label", "shard", "id"), ["label", "shard", "id"], "left_anti")
               .join(rows.select("id", "vector"), "id")
               .select("label", "shard", "part", "parts", "id", F.lit(False).alias("home"), "vector", F.array().cast("array<long>").alias("neighbours")))

    def look_inside(ids: np.ndarray, matrix: np.ndarray, shard: pa.Table, copies: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(ids)
        lists = []
        for own in shard["neighbours"].to_pylist():
            place = np.minimum(np.searchsorted(ids[order], own), len(ids) - 1)
            lists.append(order[place[ids[order][place] == own]] if own else np.zeros(0, np.int64))
        return search_balls(matrix, lists, asking, copies, least)

    def look(shard: pa.Table) -> pa.Table:
        ids, matrix = shard["id"].to_numpy(), _matrix(shard["vector"])
        copies, asks, target = (shard[c].to_numpy() for c in ("copies", "asks", "target"))
        if target.all():
            links, root = look_inside(ids, matrix, shard, copies, np.flatnonzero(asks))
        else:
            links, root = _compare(matrix, np.flatnonzero(asks), np.flatnonzero(target), copies, least)
        linked = (root != np.arange(len(ids))) | (links > 0)
        return pa.table({"id": ids[linked], "root": ids[root[linked]], "links": links[linked].astype(np.int64)})

    nodes = members.unionByName(outside).join(rows.select("id", "copies"), "id")
    tasks = nodes.select("label", "shard", "id", "vector", "neighbours", "copies", _tasks())
    found = tasks.groupBy("label", "shard", "graph", "asker").applyInArrow(look, "id long, root long, links long").checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (rows.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("group")))
    return every.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))


def recall(vectors: DataFrame, found: DataFrame, least: float = 0.93, sample: int = 200) -> float:
    """The share of true links that `found` (of near_vectors) counts, for a sample of rows.

    Each of up to `sample` rows, picked by a hash, is compared with every row by brute force.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    vectors = vectors.where(F.col("label").isNotNull() & finite)
    asked = vectors.orderBy(F.xxhash64("vec_id")).limit(sample)
    picked = {r["vec_id"]: (r["label"], np.array(r["embedding"], np.float64)) for r in asked.collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(picked, 0)
        for batch in batches:
            for key, label, vector in zip(*(batch[c].to_pylist() for c in ("vec_id", "label", "embedding"))):
                vector = np.array(vector, np.float64)
                for q, (own, asks) in picked.items():
                    if q != key and own == label and len(vector) == len(asks) and vector @ asks >= least * np.linalg.norm(vector) * np.linalg.norm(asks) > 0:
                        total[q] += 1
        yield pa.RecordBatch.from_pydict({"vec_id": list(total), "links": list(total.values())})

    true = vectors.select("vec_id", "label", "embedding").mapInArrow(count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    sums = true.join(found, "vec_id").agg(F.sum(F.least("links", "n_links")), F.sum("links")).first()
    return sums[0] / sums[1] if sums[1] else 1.0


def near_vector_report(vectors: DataFrame, part_size: int = PART) -> DataFrame:
    """Links and groups, and whether a row stays if one row of each group does."""
    return near_vectors(vectors, part_size=part_size).withColumn("kept", F.col("vec_id") == F.col("component_id"))
