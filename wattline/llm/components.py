"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.staging import stored


def connected(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has a link.

    ``links`` holds pairs of ids in columns ``a`` and ``b``; direction, order,
    repeats and self-links do not matter.  Returns (id, component).  Every
    round hangs each id's neighbours on its smallest neighbour, so long chains
    halve and the count of rounds grows with the logarithm of their length.
    Ids with very many links are reduced before the shuffle.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = (both.join(nearest, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        joined = hung.join(lowest, "a")
        edges = stored(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
