"""Connected components of an edge list of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .scratch import keep


def component_roots(links: DataFrame) -> DataFrame:
    """The least node that each node of ``links`` (columns ``a`` and ``b``) can reach, as ``node`` and ``root``.

    Each round hangs every neighbour of a node on the least one around it, first the larger neighbours, then the
    smaller ones, until only stars are left. Rounds grow with the logarithm of the number of nodes, and a table
    never has more rows than the one before. Rows with a null are left out; repeated rows and loops do no harm.
    """
    edges = keep(links.select("a", "b").dropna().where("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a != b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        after = keep(small.union(least.select("a", "m")).distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after
