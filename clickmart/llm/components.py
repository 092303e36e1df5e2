"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.text import kept


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's least node.

    Each pass links a node's larger neighbours, then its smaller ones, to the least node it
    knows of. Components become stars in about as many passes as the logarithm of their
    diameter, and the number of links never grows.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low")
    links, state = kept(links.distinct(), "components"), None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        links = kept(_to_least(both, larger=True), "components")
        links = kept(_to_least(links, larger=False), "components")
        before, state = state, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return nodes.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours ``low`` of each node ``high`` to the least of them and the node."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    least = kept(least.select(F.col("high").alias("node"), F.least("high", "least").alias("least")), "components")
    moved = links.join(least, links["high"] == least["node"])
    if larger:
        moved = moved.where("low > node").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()
