"""Exact, seeded random splits that do not depend on partitioning.

Every row has a pseudo-random place: a 64-bit hash of the seed and its own values. The rows
with the smallest hashes are chosen, so a split only needs the hash at the cutoff. That one is
found by counting rows per range of hashes, then per range within the range that holds the
cutoff, and so on: a few passes that shuffle counts only. All rows are then flagged where they
lie. Only copies of the row at the cutoff itself are counted, to flag some of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Copies of one row that are written out at a time.
BLOCK = 10_000


def cutoff_hash(hashes: DataFrame, fraction: float, bits: int = 12) -> tuple[int, int]:
    """The hash ``h`` at the cutoff, and how many rows with exactly that hash are chosen.

    Rows below ``h`` are all chosen; together they are ``floor(fraction * n)``. Each pass
    returns at most ``2**bits`` counts.
    """
    shift, chosen, before, wanted = 64, None, 0, None
    while shift:
        step = min(bits, shift)
        rows = hashes if chosen is None else hashes.where(F.shiftright("_h", shift) == chosen)
        shift -= step
        counts = rows.groupBy(F.shiftright("_h", shift).alias("range")).count().orderBy("range").collect()
        if wanted is None:
            wanted = math.floor(fraction * sum(r["count"] for r in counts))
        for r in counts:
            if before + r["count"] > wanted:
                chosen = r["range"]
                break
            before += r["count"]
        else:  # every row is chosen
            return (1 << 63) - 1, wanted
        if before == wanted:
            return chosen << shift, 0
    return chosen, wanted - before


def exact_split(df: DataFrame, fraction: float = 0.8, seed: int = 0, bits: int = 12,
                flag_col: str = "is_train") -> DataFrame:
    """All rows of ``df`` with ``flag_col`` true on exactly ``floor(fraction * n)`` of them."""
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *cols))
    # Each pass counts the same hashes, so the rows are read and hashed once for all of them.
    hashes = hashed.select("_h").persist()
    try:
        cutoff, copies = cutoff_hash(hashes, fraction, bits)
    finally:
        hashes.unpersist()
    if not copies:
        return hashed.select(*cols, (F.col("_h") < cutoff).alias(flag_col))
    apart = hashed.where(F.col("_h") != cutoff).select(*cols, (F.col("_h") < cutoff).alias(flag_col))
    # Equal rows at the cutoff become one with a count; different rows share a hash only by chance.
    order = Window.orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    equal = (hashed.where(F.col("_h") == cutoff).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
             .withColumn("_chosen", F.lit(copies) - F.coalesce(F.sum("_copies").over(order), F.lit(0)))
             .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / BLOCK))))
             .repartition("_block")
             .withColumn("_copy", F.explode(F.sequence(F.col("_block") * BLOCK + 1,
                                                       F.least((F.col("_block") + 1) * BLOCK, F.col("_copies"))))))
    return apart.unionByName(equal.select(*cols, (F.col("_copy") <= F.col("_chosen")).alias(flag_col)))


def complement(rows: DataFrame, chosen: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` whose keys are not among ``chosen``'s."""
    return rows.join(chosen.select(*keys).distinct(), keys, "left_anti")
