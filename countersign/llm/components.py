"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``node`` (as ``component``) that each node of the links ``a``, ``b`` reaches.

    Each round links every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours likewise, until only stars are left.
    The number of rounds grows with the logarithm of the longest path.
    """
    links = stored(_ordered(links), "links")
    while True:
        before = links
        links = stored(_small_star(stored(_large_star(links), "links")), "links")
        if links.count() == before.count() and links.join(before, ["a", "b"], "left_anti").isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    return _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.unionByName(least.select("a", F.col("least").alias("b"))))
