"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.storage import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Per edge ``(node, other)``: the least node around ``node``, itself included.

    The minimum is aggregated before it is joined back, so a hub's edges needn't meet in one task.
    """
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return edges.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``): the least node that it
    can reach. Nodes without links don't occur; null ends and links to oneself are ignored.

    Each round moves edges towards the least node in reach; the number of rounds grows with the
    logarithm of the graph's size. The driver sees two numbers per round.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("root")).union(edges.select("other", "other").distinct())
        before = state
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.filter("node <> other").distinct()
        near = _to_least(large)
        small = near.select(F.explode(F.array(
            F.struct(F.col("node"), F.col("least").alias("other")),
            F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("edge")).select("edge.*")
        edges = stored(small.filter("node <> other").distinct(), "links")
