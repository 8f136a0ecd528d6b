"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import stored


def _to_smallest(links: DataFrame, whole: bool) -> DataFrame:
    """Ties neighbours of each node to the smallest of them instead of to the node.

    ``links`` are (a, b) with a > b.  With ``whole``, a node's larger neighbours move to the
    smallest node around it, itself included; else its smaller ones, and itself, do.
    """
    around = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if whole:
        around = around.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    if whole:
        moved = links.select(F.col("b").alias("node"), F.col("a").alias("other")).join(least, "node").select(
            F.col("other").alias("a"), F.col("least").alias("b"))
        # A node that is not the smallest around it is itself a larger neighbour of that one.
        own = least.where("least < node").select(F.col("node").alias("a"), F.col("least").alias("b"))
    else:
        moved = around.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.union(own).where("a > b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    Each step moves links towards the smallest nodes without adding any, until every node is
    tied to the smallest of its component.  Steps grow with the logarithm of the longest chain.
    """
    now = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = stored(_to_smallest(_to_smallest(now, True), False), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
