"""Connected components of a graph given as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossload.sources.checkpoints import checkpointed


def _with_least(pairs: DataFrame) -> DataFrame:
    """Adds to (u, v) the smallest of u and all its v, as m."""
    least = pairs.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("least"))
    return pairs.join(least, F.col("u") == F.col("of")).withColumn("m", F.least("u", "least")).drop("of", "least")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge down, or only edges up."""
    down = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    up = edges.select(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    roles = down.unionByName(up).groupBy("node").agg((F.sum("down") + F.max("up")).alias("n"))
    return (roles.agg(F.max("n")).first()[0] or 0) <= 1


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (u, v); a component is named by its smallest node.

    Large and small stars alternate: each turn ties neighbours to the smallest node known
    nearby, until every node hangs on its component's smallest. Takes about as many turns as
    the logarithm of the longest path.
    """
    edges = checkpointed(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        starred = _with_least(large)
        small = starred.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            starred.select("u", F.col("m").alias("v"))
        )
        edges = checkpointed(small.filter("u != v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
