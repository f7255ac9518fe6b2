"""Connected components of a graph that is too large for one machine.

Alternates two steps until nothing changes: every node hands its larger neighbours to
the smallest node around it, then its smaller ones. Paths halve with each round, so a
few rounds suffice. A node with very many neighbours costs one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) of longs -> (node, root): the smallest node of each node's component.

    Nodes without edges to others don't appear. Edges may repeat, in either direction.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(
            small.select("a", F.col("m").alias("b"))
            .unionByName(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct(),
            "edges",
        )
