"""Bounded samples to fit models on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups that the rows of a key are dealt to, so a key with most rows isn't ranked in one task.
PARTS = 64


def sample_per_key(rows: DataFrame, key: str, mark: Column, most: int) -> DataFrame:
    """About `most` rows of each `key`, or all if there are fewer, as the hash `mark` decides.

    Each of PARTS groups of a key gives its share, so the sample is the same for any partitioning.
    """
    ranked = rows.withColumn("__mark", mark).withColumn("__part", F.pmod("__mark", F.lit(PARTS)))
    rank = F.row_number().over(Window.partitionBy(key, "__part").orderBy("__mark", *rows.columns))
    return ranked.withColumn("__rank", rank).where(F.col("__rank") <= math.ceil(most / PARTS)).select(rows.columns)
