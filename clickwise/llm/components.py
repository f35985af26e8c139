"""Connected groups in a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.sources.tables import write_table


def components(links: DataFrame, folder: str) -> DataFrame:
    """Find the groups that ``links`` (columns ``a`` and ``b``) connect.

    Returns ``node`` and ``root``, the smallest node of its group, for each
    node but the roots. Every round ties nodes to the smallest neighbour they
    know of (first the larger ones around each node, then the smaller ones),
    until each group is a star around its root; the number of rounds grows
    with the logarithm of the longest path. Each round is a table in
    ``folder``, so a lost executor repeats one round at the most. Links from a
    node to itself and repeated ones are fine; a null end is no link.
    """
    links = write_table(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a < b and a is not null").distinct(), f"{folder}/links-0")
    before, turn = None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before, turn = state, turn + 1
        ends = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = ends.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b").distinct()
        lowest = larger.groupBy("b").agg(F.min("a").alias("low"))
        smaller = larger.join(lowest, "b")
        links = write_table(smaller.select(F.col("low").alias("a"), "b")
                            .unionAll(smaller.where("low < a").select(F.col("low").alias("a"), F.col("a").alias("b")))
                            .distinct(), f"{folder}/links-{turn}")
