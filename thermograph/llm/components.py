"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.text import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (id, root): every node of an edge and the smallest id it is connected to.

    ``edges`` has two bigint columns, a and b. Alternating star steps link each
    node's neighbours to the smallest one until only stars remain; the number of
    steps grows with the logarithm of the longest path. Every step is written
    out, so a lost executor repeats one step at most.
    """
    smaller = lambda frame: frame.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(smaller(edges).distinct(), "edges")
    state = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = smaller(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(lowest.select("a", F.col("m").alias("b")))
        edges = saved(smaller(small).distinct(), "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")) \
        .union(edges.select("b", "b").distinct())
