"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.staging import staged


def _toward_least(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours to the least node around it.

    ``edges`` has (node, other). The least neighbours are written before the links
    are joined to them: a join with an aggregate at hand isn't split, but one with a
    table is, so the links of a node with very many neighbours go to several tasks."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return edges.join(staged(least), "node")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b): the component is
    the smallest node that can be reached.

    Alternates two steps until nothing changes: larger neighbours of a node move
    to its least neighbour, then smaller ones do. Both keep components intact,
    and the number of turns grows with the logarithm of the longest path."""
    edges = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .where("node <> other").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_toward_least(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        moved = _toward_least(large)
        small = (moved.select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(moved.select("node", F.col("least").alias("other")))
                 .where("node <> other").distinct())
        edges = staged(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
