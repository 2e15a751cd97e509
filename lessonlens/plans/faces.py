"""Face matching: detected face encodings against the enrolled people's encodings.

A face matches when its nearest enrolled encoding lies within a Euclidean distance of
0.6 (the usual threshold for 128-value face encodings). The exact job finds every
face's nearest enrolled person; the approximate job reports matching pairs through
locality-sensitive hashing, for known sets too large to compare with every face.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.operators.vectors import approx_matches, nearest_known
from lessonlens.sources.tables import read_table

MATCH_THRESHOLD = 0.6
FACE_KEY = ["image_id", "face_pos"]


def match_faces(faces: DataFrame, enrolled: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """One row per distinct face: nearest enrolled person if within ``threshold``."""
    nearest = nearest_known(faces, FACE_KEY, "embedding", enrolled, "person_id", "embedding")
    matched = F.coalesce(F.col("distance") <= F.lit(threshold), F.lit(False))
    return nearest.select(*FACE_KEY,
                          F.when(matched, F.col("nearest_id")).alias("person_id"),
                          "distance", matched.alias("matched"))


def face_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_faces(read_table(spark, data_dir, "face_encodings"),
                       read_table(spark, data_dir, "enrolled_faces"))


def face_match_approx(spark: SparkSession, data_dir: str, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    faces = read_table(spark, data_dir, "face_encodings")
    enrolled = read_table(spark, data_dir, "enrolled_faces")
    return approx_matches(faces, FACE_KEY, "embedding", enrolled, "person_id", "embedding", threshold)
