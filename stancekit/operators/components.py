"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.sources.files import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the links ``(a, b)``.

    The component is named by its smallest node. Each round merges every node into
    its first neighbour in a random order and keeps only links between different
    groups. The order is drawn anew every second round, so the number of rounds
    grows with the logarithm of the graph and not with its longest chain, while
    a star, whose first leaf becomes its new centre, ends in two. A node with
    many links is handled by aggregation, never gathered. NULL ends are ignored.
    """
    links = settled(links.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL").distinct())
    groups = settled(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                     .select("node", F.col("node").alias("group")))
    links = links.filter("a <> b")
    turn = 0
    while not links.isEmpty():
        draw = F.lit(turn // 2)
        turn += 1
        order = F.struct(F.xxhash64("b", draw).alias("h"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64("a", draw).alias("h"), F.col("a").alias("to"))
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = settled(both.groupBy("a").agg(F.min(order).alias("first"))
                         .select(F.col("a").alias("old"), F.least("first", own).getField("to").alias("new")))
        left, right = (merged.select(F.col("old").alias(f"old_{s}"), F.col("new").alias(s)) for s in ("x", "y"))
        links = settled(links.join(left, F.col("a") == F.col("old_x")).join(right, F.col("b") == F.col("old_y"))
                        .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        groups = settled(groups.join(merged, F.col("group") == F.col("old"), "left")
                         .select("node", F.coalesce("new", "group").alias("group")))
    names = groups.groupBy("group").agg(F.min("node").alias("component"))
    return groups.join(names, "group").select("node", "component")
