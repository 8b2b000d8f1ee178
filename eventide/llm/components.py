"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node in ``edges`` (a, b; bigint): ``node`` and ``root``, the smallest
    node of its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each node's
    larger neighbours, then its smaller ones, are tied to its smallest neighbour,
    until every component is one star. Both steps group edges by a node, with partial
    minima, and each pair of steps ends in a stored table.
    """
    pairs = edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    pairs, before = stored(pairs.distinct(), "edges"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).head()
        if state == before or state[0] == 0:
            return pairs.union(pairs.select("root", "root").distinct())
        before = state
        turned = pairs.select(F.col("root").alias("node"), F.col("node").alias("root"))
        lowest = pairs.union(turned).groupBy("node").agg(F.min("root").alias("low"))
        large = turned.join(lowest, "node").select(
            F.col("root").alias("node"), F.least("node", "low").alias("root")
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root <> low").select(
            F.col("root").alias("node"), F.col("low").alias("root")
        )
        pairs = stored(small.union(lowest).distinct(), "edges")
