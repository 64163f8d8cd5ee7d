"""Connected components of a link table, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import RunFolder


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie every node's neighbours, and the node, to the smallest among them.

    ``links`` has both directions of each link. The minimum is aggregated before the shuffle
    and joined back, so a node with very many neighbours isn't gathered anywhere.
    """
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return links.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
        smallest.select("a", F.col("root").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """The component of each linked node: (node, component), its smallest node.

    ``links`` has columns a and b of ordered values, in either direction. Each round ties
    nodes to smaller ones near them, which shortens all paths; it ends when every node hangs
    on the smallest of its component.
    """
    links = folder.save(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    turn = 0
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        after = folder.save(_towards_smallest(both), f"{name}-{turn + 1}")
        roots = after.select(F.col("b").alias("a")).distinct()
        # Done when each node has one link and no root hangs on another node.
        open_ends = after.join(roots, "a", "left_semi").limit(1).count()
        if not open_ends and not after.groupBy("a").count().where("count > 1").limit(1).count():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("a", "a"))
        folder.drop(f"{name}-{turn}")
        links, turn = after, turn + 1
