"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadlake.llm.storage import store


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, root`` for edges ``node, other``.

    Direction, repeats and self-links of the edges don't matter. Nodes are BIGINT; roots
    point to themselves and are not returned. A large-star step links a node's larger
    neighbours to its smallest one, a small-star step its smaller ones; both keep the
    components and flatten them into stars in a few rounds. Each round is stored, so lost
    executors cost no more than one round.
    """
    a, b = F.col("node"), F.col("other")
    edges = store(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("root"))
        state = now
        both = edges.unionByName(edges.select(b.alias("node"), a.alias("other")))
        large = (both.join(_least_neighbour(both), "node").where(b > a)
                 .select(b.alias("node"), F.least("node", "least").alias("other")).distinct())
        least = _least_neighbour(large)
        small = large.join(least, "node").where(b != F.col("least")).select(b.alias("node"), F.col("least").alias("other"))
        edges = store(small.unionByName(least.withColumnRenamed("least", "other")).distinct(), "edges")
