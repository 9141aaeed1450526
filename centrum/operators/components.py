"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.sources.sinks import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    ``larger_only``: only neighbours larger than the node are moved.  The smallest
    ones are written first, so a node with very many links can be split over tasks.
    """
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), "smallest")
    met = links.join(smallest, "a")
    if larger_only:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(smallest.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is linked to, for every linked node.

    ``links`` has the long columns a and b.  Large-star and small-star steps alternate
    until every node is linked to its component's smallest node alone, which takes
    about as many rounds as the number of nodes has binary digits, mostly fewer.  A
    node linked only to itself, or to none, is not returned.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_to_smallest(both, larger_only=True), "links")
        links = stored(_to_smallest(large, larger_only=False), "links")
        inner = links.select(F.col("b").alias("a")).distinct()
        several = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if several.isEmpty() and links.join(inner, "a", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(inner.select(F.col("a").alias("node"), F.col("a").alias("component")))
