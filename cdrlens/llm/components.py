"""Connected components of a graph of links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlens.llm.storage import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Point every neighbour of ``a``, and ``a`` itself, at the smallest node among them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest node of the component (``root``) for each ``node`` of the links ``a``-``b``.

    Alternating large-star and small-star steps turn every component into a star around its
    smallest node, in about log(n) steps. Each step keeps one link per node at most beyond
    those it replaces, and is written out, so a lost executor costs one step. Links of a node
    to itself are dropped; nodes without a link do not appear.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        pointed = _towards_smallest(large)
        small = pointed.select(F.col("b").alias("a"), F.col("least").alias("b")).union(pointed.select("a", F.col("least").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
