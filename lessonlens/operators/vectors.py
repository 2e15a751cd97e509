"""Nearest-neighbour search of embedding vectors against a known set.

Exact search deals the probes into slices and the known vectors into blocks, and compares each
slice with each block in a task of its own. Sizes of slices and blocks are fixed, so a task's
memory is the same for any number of vectors, and none pass through the driver.

Approximate search joins on hash keys. Each key combines several random projections, so few
pairs share one; several keys for each vector keep the share of missed matches low.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

#: Vectors in a slice of the probes and, on average, in a block of the known ones.
BLOCK_ROWS = 4096
#: Differences held at once per task: 4M float64 values, 32 MiB.
TILE_ELEMENTS = 4 * 1024 * 1024
PROBE_TILE = 64


def _by_length(column: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Places and matrix of the vectors of each length; null elements become NaN."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    found = {}
    for size in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == size)
        values = pc.list_flatten(column.take(pa.array(places))).to_numpy()
        found[int(size)] = places, values.astype(np.float64).reshape(len(places), size)
    return found


def _nearest(probes: np.ndarray, known: np.ndarray, tile_elements: int) -> tuple[np.ndarray, np.ndarray]:
    """For each probe, the place of the closest known vector (first on ties) and its distance."""
    place, low = np.zeros(len(probes), np.int64), np.full(len(probes), np.inf)
    tile = max(1, tile_elements // (PROBE_TILE * known.shape[1]))
    for a in range(0, len(probes), PROBE_TILE):
        rows = slice(a, a + PROBE_TILE)
        for b in range(0, len(known), tile):
            apart = np.sqrt(((probes[rows, None, :] - known[None, b:b + tile, :]) ** 2).sum(axis=2))
            apart[np.isnan(apart)] = np.inf
            best = apart.argmin(axis=1)
            distance = apart[np.arange(len(best)), best]
            closer = distance < low[rows]
            place[rows] = np.where(closer, b + best, place[rows])
            low[rows] = np.where(closer, distance, low[rows])
    return place, low


def deal(rows: DataFrame, slices: int, blocks: int) -> DataFrame:
    """``rows`` in ``slices`` of equal size, a copy of each for every block: adds slice and block.

    Slices are dealt by row number, so rows that repeat one key spread over them, too. Rows are
    numbered before they are copied: numbers of copies would put them into few slices.
    """
    numbered = rows.withColumn("slice", F.monotonically_increasing_id() % slices)
    return numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))


def nearest_known(probes: DataFrame, keys: list[str], vec_col: str, known: DataFrame,
                  known_id: str, known_vec: str, block_rows: int = BLOCK_ROWS,
                  tile_elements: int = TILE_ELEMENTS) -> DataFrame:
    """For every probe key: the closest known id (smallest on ties) and its distance.

    Repeated probe rows give one row. Only vectors of one length are compared. Probes with a
    null vector, or one whose distance to every known vector is NaN, get null id and distance.
    """
    slices = max(1, math.ceil(probes.count() / block_rows))
    blocks = max(1, math.ceil(known.count() / block_rows))
    asked = deal(probes.select(*keys, F.col(vec_col).alias("vector")), slices, blocks)
    enrolled = known.where(F.col(known_vec).isNotNull()).select(
        F.col(known_id).cast("long").alias("id"), F.col(known_vec).alias("vector"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
        F.pmod(F.xxhash64(known_id), F.lit(blocks)).cast("int").alias("block"))

    def compare(asked: pa.Table, enrolled: pa.Table) -> pa.Table:
        enrolled = enrolled.sort_by("id")
        ids, others = enrolled["id"].to_numpy(), _by_length(enrolled["vector"])
        nearest, distance = np.zeros(len(asked), np.int64), np.full(len(asked), np.inf)
        for size, (places, vectors) in _by_length(asked["vector"]).items():
            if size in others:
                found, distance[places] = _nearest(vectors, others[size][1], tile_elements)
                nearest[places] = ids[others[size][0][found]]
        none = np.isinf(distance)
        return (asked.select(keys).append_column("nearest_id", pa.array(nearest, mask=none))
                .append_column("distance", pa.array(distance, mask=none)))

    schema = StructType([probes.schema[k] for k in keys]).add("nearest_id", LongType()).add("distance", DoubleType())
    found = asked.groupBy("slice", "block").cogroup(enrolled.groupBy("slice", "block")).applyInArrow(compare, schema)
    best = F.min(F.when(F.col("distance").isNotNull(), F.struct("distance", "nearest_id")))
    return (found.groupBy(*keys).agg(best.alias("best"))
            .select(*keys, F.col("best.nearest_id").alias("nearest_id"), F.col("best.distance").alias("distance")))


def euclidean(a: F.Column, b: F.Column) -> F.Column:
    """Euclidean distance of two equal-length numeric arrays, JVM-side."""
    squares = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))


def hash_candidates(probes: DataFrame, keys: list[str], vec_col: str, known: DataFrame, known_id: str,
                    known_vec: str, bucket_length: float = 0.5, projections: int = 10,
                    tables: int = 24, seed: int = 0) -> DataFrame:
    """Pairs (probe keys, known id, probe, other) of vectors that share a hash key.

    Each of the ``tables`` keys of a vector combines ``projections`` bucketed random projections.
    A pair of rows comes once, from the first key it shares. Vectors must have one length; null
    ones and those with null elements are left out.
    """
    whole = lambda c: F.col(c).isNotNull() & F.forall(c, lambda v: v.isNotNull())
    left = probes.where(whole(vec_col)).select(*keys, F.col(vec_col).alias("probe"), array_to_vector(vec_col).alias("features"))
    right = known.where(whole(known_vec)).select(known_id, F.col(known_vec).alias("other"), array_to_vector(known_vec).alias("features"))
    model = BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes", bucketLength=bucket_length,
                                        numHashTables=projections * tables, seed=seed).fit(right)
    # One expression for each key: inside a lambda, all projections would be computed anew each time.
    table_keys = F.array(*[F.xxhash64(F.slice("hashes", t * projections + 1, projections)) for t in range(tables)])

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        hashed = model.transform(rows).withColumn(name, table_keys).drop("features", "hashes")
        return hashed.select("*", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("hash_table")).withColumn("hash_key", F.get(name, F.col("hash_table")))

    shared = F.array_position(F.zip_with("probe_keys", "other_keys", lambda a, b: a == b), True) - 1
    return (keyed(left, "probe_keys").join(keyed(right, "other_keys"), ["hash_table", "hash_key"])
            .where(shared == F.col("hash_table")).select(*keys, known_id, "probe", "other"))


def approx_matches(probes: DataFrame, keys: list[str], vec_col: str, known: DataFrame,
                   known_id: str, known_vec: str, threshold: float, **hashing) -> DataFrame:
    """Pairs (probe keys, known id, distance) within ``threshold``, found through shared hash keys.

    Every reported pair is a true match with its exact distance; a few true matches may be
    missed (more hash tables miss fewer). ``hashing`` goes to ``hash_candidates``.
    """
    pairs = hash_candidates(probes, keys, vec_col, known, known_id, known_vec, **hashing)
    return (pairs.select(*keys, known_id, euclidean(F.col("probe"), F.col("other")).alias("distance"))
            .where(F.col("distance") <= threshold)
            .groupBy(*keys, known_id).agg(F.min("distance").alias("distance")))
