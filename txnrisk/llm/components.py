"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.sinks.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; a component is named by its least node.

    `edges` has long columns a and b. Every round ties the neighbours of a node to the least
    of them, first those above the node and then those below it, until nothing changes. The
    number of rounds grows with the logarithm of the components' size, and each is written to
    the shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession

    def measure(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # a > b in every row
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = stage(spark, current, "edges")
    before = measure(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        above = above.distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        tied = above.join(least, "a")
        below = tied.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = stage(spark, below.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        after = measure(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node")).distinct()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
