"""Face matching: exact search is the same for any block size; hashed pairs are true matches."""

import numpy as np
from pyspark.sql import functions as F

import pytest

from lessonlens.operators.vectors import deal, hash_candidates, nearest_known
from lessonlens.plans import faces
from lessonlens.sources.tables import read_table


def _brute_force_pairs(face_rows, enrolled_rows, threshold):
    ids = np.array([r.person_id for r in enrolled_rows])
    mat = np.array([r.embedding for r in enrolled_rows], dtype=float)
    pairs = {}
    for r in face_rows:
        if r.embedding is None:
            continue
        d = np.sqrt(((mat - np.asarray(r.embedding, dtype=float)) ** 2).sum(axis=1))
        for pid, dist in zip(ids[d <= threshold], d[d <= threshold]):
            pairs[(r.image_id, r.face_pos, int(pid))] = float(dist)
    return pairs


def test_search_in_many_blocks_equals_one_block(spark, sf_dir):
    probes = read_table(spark, sf_dir, "face_encodings").dropDuplicates(["image_id", "face_pos"])
    enrolled = read_table(spark, sf_dir, "enrolled_faces")
    args = (probes, ["image_id", "face_pos"], "embedding", enrolled, "person_id", "embedding")
    whole = {(r.image_id, r.face_pos): (r.nearest_id, r.distance) for r in nearest_known(*args).collect()}
    dealt = {(r.image_id, r.face_pos): (r.nearest_id, r.distance)
               for r in nearest_known(*args, block_rows=37).collect()}
    assert whole.keys() == dealt.keys()
    for k, (pid, dist) in whole.items():
        assert dealt[k][0] == pid
        assert (dist is None and dealt[k][1] is None) or abs(dealt[k][1] - dist) < 1e-12


@pytest.mark.parametrize("slices,blocks", [(4, 4), (6, 4), (5, 1)])
def test_slices_are_equal_whatever_the_number_of_blocks(spark, slices, blocks):
    counts = deal(spark.range(0, 1000, 1, 1), slices, blocks).groupBy("slice", "block").count().collect()
    assert len(counts) == slices * blocks and max(r["count"] for r in counts) <= -(-1000 // slices)


def test_approx_pairs_are_true_and_recall_is_high(spark, sf_dir):
    face_rows = read_table(spark, sf_dir, "face_encodings").dropDuplicates(["image_id", "face_pos"]).collect()
    enrolled_rows = read_table(spark, sf_dir, "enrolled_faces").collect()
    truth = _brute_force_pairs(face_rows, enrolled_rows, faces.MATCH_THRESHOLD)
    got = faces.face_match_approx(spark, sf_dir).collect()
    keys = [(r.image_id, r.face_pos, r.person_id) for r in got]
    assert len(keys) == len(set(keys))
    for r, k in zip(got, keys):
        assert k in truth
        assert abs(r.distance - truth[k]) <= 1e-5 * max(truth[k], 1e-9)
    assert truth, "the data should hold some matches"
    assert len(keys) >= 0.95 * len(truth)


def test_few_pairs_become_candidates(spark, sf_dir):
    face_rows = read_table(spark, sf_dir, "face_encodings").dropDuplicates(["image_id", "face_pos"])
    enrolled = read_table(spark, sf_dir, "enrolled_faces")
    pairs = hash_candidates(face_rows, ["image_id", "face_pos"], "embedding", enrolled, "person_id", "embedding")
    assert pairs.count() < 0.1 * face_rows.count() * enrolled.count()


def test_odd_vectors_match_nothing(spark):
    # Made-up encodings: of another length, with a null element, empty, and a repeated row.
    probes = spark.createDataFrame(
        [(1, 0, [0.0, 0.0, 0.0]), (2, 0, [None, 0.0]), (3, 0, []), (4, 0, [0.0, 1.0]), (4, 0, [0.0, 1.0])],
        "image_id bigint, face_pos int, embedding array<float>")
    known = spark.createDataFrame([(7, [0.0, 0.0]), (8, None)], "person_id bigint, embedding array<float>")
    search = lambda k: sorted(tuple(r) for r in nearest_known(
        probes, ["image_id", "face_pos"], "embedding", k, "person_id", "embedding", block_rows=1).collect())
    assert search(known) == [(1, 0, None, None), (2, 0, None, None), (3, 0, None, None), (4, 0, 7, 1.0)]
    assert [r[2] for r in search(known.limit(0))] == [None] * 4


def test_null_embedding_is_unmatched(spark):
    # Made-up 2-value encodings: one probe without an encoding.
    probes = spark.createDataFrame(
        [(1, 0, [0.0, 0.0]), (1, 1, None), (2, 0, [3.0, 4.0])],
        "image_id bigint, face_pos int, embedding array<float>")
    enrolled = spark.createDataFrame([(7, [0.0, 0.5]), (5, [0.0, -0.5])], "person_id bigint, embedding array<float>")
    rows = {(r.image_id, r.face_pos): r for r in faces.match_faces(probes, enrolled).collect()}
    assert rows[(1, 0)].person_id == 5 and rows[(1, 0)].matched  # a tie goes to the smaller id
    assert rows[(1, 1)].person_id is None and rows[(1, 1)].distance is None and not rows[(1, 1)].matched
    assert rows[(2, 0)].person_id is None and not rows[(2, 0)].matched
    assert abs(rows[(2, 0)].distance - np.hypot(3.0, 3.5)) < 1e-9


def test_tiled_search_equals_untiled(spark, sf_dir):
    probes = read_table(spark, sf_dir, "face_encodings").dropDuplicates(["image_id", "face_pos"])
    enrolled = read_table(spark, sf_dir, "enrolled_faces")
    args = (probes, ["image_id", "face_pos"], "embedding", enrolled, "person_id", "embedding")
    whole = {(r.image_id, r.face_pos): (r.nearest_id, r.distance) for r in nearest_known(*args).collect()}
    # One known row per tile: every comparison crosses a tile boundary.
    tiled = {(r.image_id, r.face_pos): (r.nearest_id, r.distance)
             for r in nearest_known(*args, tile_elements=1).collect()}
    assert whole == tiled


def test_ties_across_tiles_keep_smallest_id(spark):
    # Made-up 2-value encodings: ids 3 and 9 are equally close to the probe, id 4 holds a NaN.
    probes = spark.createDataFrame([(1, 0, [0.0, 0.0]), (2, 0, [float("nan"), 0.0])],
                                   "image_id bigint, face_pos int, embedding array<double>")
    known = spark.createDataFrame([(9, [0.0, 1.0]), (4, [float("nan"), 0.0]), (3, [1.0, 0.0]), (8, [2.0, 2.0])],
                                  "person_id bigint, embedding array<double>")
    for tile_elements in (1, 1 << 20):
        rows = {r.image_id: r for r in nearest_known(probes, ["image_id", "face_pos"], "embedding", known,
                                                     "person_id", "embedding", tile_elements=tile_elements).collect()}
        assert rows[1].nearest_id == 3 and abs(rows[1].distance - 1.0) < 1e-12
        assert rows[2].nearest_id is None and rows[2].distance is None
