"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is linked with over any number of ``links`` (a, b).

    Nodes are hung on ever smaller neighbours, in turn from above and from below, so
    the rounds grow with the logarithm of the longest chain.  A node with very many
    links is reduced to one minimum before its rows are joined.  Nodes without a link
    to another one are not listed.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = stored(edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
                       .union(least).distinct(), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
