"""Joins with tables that are usually small but have no fixed size, and tasks of a bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few narrow columns that every executor can hold: some 10 MB.
BROADCAST_ROWS = 200_000
#: Rows that one task sorts or groups.
TASK_ROWS = 200_000
#: Parts that the rows of one key are dealt to in a shuffled join.
KEY_PARTS = 32


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it is counted to hold at most ``rows`` rows.

    Spark's own estimate of a filtered or aggregated table is often far too high, so the other
    side would be shuffled by a skewed key. Larger tables are left to the planner.
    """
    return F.broadcast(df) if is_small(df, rows) else df


def is_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` is counted to hold at most ``rows`` rows."""
    return df.limit(rows + 1).count() <= rows


def spread_join(df: DataFrame, table: DataFrame, keys: list[str], by: str, tasks: int) -> DataFrame:
    """``df`` joined on ``keys`` with a table too large to broadcast, in ``tasks`` tasks of similar size.

    A key that a tenth of all rows share would fill one task. So the rows of each key are dealt to
    ``KEY_PARTS`` parts by their ``by``, and each part has its own copy of the table's rows. The
    table is dealt to the tasks first: its few partitions would each hold all copies of their rows.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))
    dealt = df.withColumn("_part", F.pmod(F.hash(by), F.lit(KEY_PARTS))).repartition(tasks, *keys, "_part")
    copies = table.repartition(tasks).withColumn("_part", parts)
    return dealt.join(copies, [*keys, "_part"]).drop("_part")


def task_count(df: DataFrame, rows: int = TASK_ROWS) -> int:
    """Tasks to deal ``df`` to so that each gets about ``rows`` rows at most.

    Left to itself, adaptive execution merges shuffled partitions until there are as many as cores,
    so the memory and time of a task would grow with the table.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / rows))
