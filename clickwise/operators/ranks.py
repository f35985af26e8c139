"""Exact quantiles of very large groups, without gathering a group anywhere.

A value is found by its leading bits first: rows are counted by the value's
upper part, the part that has the wanted rank is picked, and the search goes
on within it. So no task sees more than a few thousand counts of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits that are left out in each round; the last round has the exact values.
ROUNDS = (36, 24, 12, 0)


def lowest_covering(rows: DataFrame, keys: list[str], value: str, share: tuple[int, int]) -> DataFrame:
    """For each group, the smallest value that at least ``share`` of its rows don't exceed.

    ``value`` is a whole number, ``share`` a fraction such as (99, 100). Null
    values don't count, and keys must not be null. Returns the keys and ``value``.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("long").alias("value")).agg(F.count("*").alias("n"))
    part, total = share
    wanted = counts.groupBy(*keys).agg(((F.sum("n") * part + (total - 1)) / total).cast("long").alias("rank"))
    inside = counts
    for k, bits in enumerate(ROUNDS):
        if k:
            inside = counts.join(wanted, keys).where(F.shiftright("value", ROUNDS[k - 1]) == F.col("part")).select(*counts.columns)
        up_to = F.sum("n").over(Window.partitionBy(*keys).orderBy("part"))
        parts = inside.groupBy(*keys, F.shiftright("value", bits).alias("part")).agg(F.sum("n").alias("n")).withColumn("up_to", up_to)
        wanted = (parts.join(wanted.select(*keys, "rank"), keys).where(F.col("up_to") >= F.col("rank"))
                  .groupBy(*keys).agg(F.min(F.struct("part", (F.col("rank") - F.col("up_to") + F.col("n")).alias("rank"))).alias("found"))
                  .select(*keys, "found.part", "found.rank"))
    return wanted.select(*keys, F.col("part").alias(value))
