"""Connected components of a graph that is never held in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcost.config import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the least of its neighbours, then itself and its smaller
    ones. The number of steps grows with the logarithm of the longest path.
    """

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        if large:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        joined = pairs.join(least, "a")
        if large:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    pairs = cut_lineage(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = (0, None)  # of a graph without edges
    while True:
        new = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = new
        pairs = cut_lineage(star(star(pairs, large=True), large=False))
