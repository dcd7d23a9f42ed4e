"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqlens.llm.corpus import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))


def components(links: DataFrame) -> DataFrame:
    """``_node`` and ``_component``, its smallest reachable node, for the nodes of ``links`` (``_a``, ``_b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, and then itself and its smaller ones, to the smallest
    neighbour. The number of rounds grows with the logarithm of the longest
    chain; a node's neighbours are never gathered in one row.
    """
    links = stored(links.filter("_a != _b").select(F.greatest("_a", "_b").alias("_a"), F.least("_a", "_b").alias("_b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("_a", "_b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("_a").alias("_node")).agg(F.min("_b").alias("_component"))
        before = state
        all_ways = _both_ways(links)
        least = all_ways.groupBy("_a").agg(F.least(F.col("_a"), F.min("_b")).alias("_m"))
        large = all_ways.join(least, "_a").filter("_b > _a").select(F.col("_b").alias("_a"), F.col("_m").alias("_b"))
        large = stored(large.filter("_a != _b").distinct())
        least = large.groupBy("_a").agg(F.min("_b").alias("_m"))
        small = large.join(least, "_a").select(F.col("_b").alias("_a"), F.col("_m").alias("_b"))
        own = least.select("_a", F.col("_m").alias("_b"))
        links = stored(small.unionAll(own).filter("_a != _b").distinct())
