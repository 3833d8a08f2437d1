"""Connected components of a graph given as an edge table.

Alternates two star steps (every node links its larger neighbours, then its
smaller ones, to the smallest node it knows) until nothing changes. Each step
is a grouped minimum, sent back to the edges by a join that leaves the edges
of much-linked nodes where they are, so no task gets all neighbours of such a
node. The number of steps grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.joins import join_values


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    both = edges.select("hi", "lo").union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("least"), F.count(F.lit(1)).alias("n"))
    # Seen from its smaller end, each edge has its larger end in `lo`.
    return join_values(both.where("lo > hi"), least, "hi", 2 * size).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"), F.count(F.lit(1)).alias("n"))
    moved = join_values(edges, least, "hi", size).where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.select("hi", F.col("least").alias("lo")))


def connected_components(edges: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map every node of `edges` (two columns of one comparable type) to its component's smallest node.

    `save` writes a frame to shared storage and reads it back. Self-links and
    repeated or reversed edges are allowed; an edge with a NULL end is ignored.
    Returns columns node and root; roots are listed with themselves.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    now = save(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        larger = save(_large_star(now, state[0]).distinct())
        now = save(_small_star(larger, larger.count()).distinct())
    members = now.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return members.union(now.select("lo", F.col("lo").alias("root")).distinct())
