"""Connected components of a graph given as a table of links.

Links are rewritten in rounds until every node points straight at the smallest node it can
reach. A round has two halves: first the larger neighbours of each node are linked to its
smallest neighbour, then the smaller ones are. Each round is written to the shared work folder,
so plans stay short and a lost executor costs one round at most. Work per round is linear in the
number of links, and the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.storage import written


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.min("other").alias("lowest"))


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = _smallest_neighbour(both).select("node", F.least("node", "lowest").alias("lowest"))
    return (both.join(lowest, "node").where("other > node")
                .select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    lowest = _smallest_neighbour(links)
    moved = (links.join(lowest, "node").where("other > lowest")
                  .select(F.col("other").alias("node"), F.col("lowest").alias("other")))
    return moved.union(lowest.select("node", F.col("lowest").alias("other"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable from it.

    Nodes are integers. Only nodes with a link to another node appear; links that are null on a
    side or join a node to itself are ignored, and an empty table gives an empty result.
    """
    current = written(
        links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).cast("long").alias("node"),
                     F.least(left, right).cast("long").alias("other")).distinct(), "components")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select("node", F.col("other").alias("component")).union(
                current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        current = written(_link_smaller(_link_larger(current)), "components")
