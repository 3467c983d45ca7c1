"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for each node of ``links`` (a, b).

    Each round ties every node's larger neighbours to its smallest one, and then its smaller
    neighbours to the smallest of them, until all links lead to a component's smallest node.
    A node with very many neighbours only passes through a minimum and a join, both of which
    Spark splits. Rounds grow with the logarithm of the graph's size.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _print(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = stored(small.select("link.*").where("a != b").distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def _print(links: DataFrame) -> tuple:
    """Tells two sets of links apart: their number and the sum of their hashes."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
