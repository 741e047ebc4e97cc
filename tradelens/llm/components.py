"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import stored


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns a and b, long).

    Returns node and component, the smallest node reachable.  Rounds of two steps
    (every larger neighbour is linked to the smallest one, then every smaller one
    is) halve the distances until each node is linked to its component alone.
    Minima are taken before rows are joined back, so a node with very many links
    sends one row per task.  Links with a null end take no part.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        # Larger neighbours of a node are linked to the smallest of its neighbourhood.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        # Then its smaller neighbours, and itself, are linked to the smallest of them.
        large = large.distinct()
        small = (large.join(_smallest(large), "a")
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                           F.struct(F.col("a"), F.col("low").alias("b")))).alias("link"))
                 .select("link.a", "link.b").where("a <> b").distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
