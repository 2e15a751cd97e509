"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked node, the smallest node that links lead to: (node, component).

    `links` has long columns a and b; direction, repeats, links to oneself and null ends don't
    matter. Nodes without a link to another give no row.

    Large-star and small-star steps take turns: each node's neighbours are linked to the
    smallest of them, until nothing changes and every node links to its component's smallest.
    The number of links never grows, and a node with very many is counted before it is joined.
    Each round is kept with checkpoint(), so a lost executor costs one round at most.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = small.union(least).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
