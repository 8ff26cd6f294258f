"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = written(edges.groupBy("high").agg(F.min("low").alias("least")))
    tied = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return tied.where("high <> low").union(least.toDF("high", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    ``links`` holds two bigint columns, in any order and with repeats. Links
    to oneself or to null are left out. Each step writes its links, so no
    lineage grows, and the number of steps grows with the logarithm of the
    longest path.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = state
        edges = written(_small_star(written(_large_star(edges))))
