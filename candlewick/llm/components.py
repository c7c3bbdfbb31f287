"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.workspace import written


def join_hot(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table that holds each key once, where a few keys may have most of the rows.

    Both sides meet on a derived key. That keeps Spark from reusing the partitioning of the aggregation
    behind ``per_key``, and only a join whose sides are both exchanged for it can have its hot
    partitions split at run time.
    """
    left = rows.withColumn("_at", F.xxhash64(*keys))
    right = per_key.withColumn("_at", F.xxhash64(*keys))
    return left.join(right, ["_at", *keys], how).drop("_at")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node long, root long) for every node of ``edges`` (a long, b long); the root is the component's least node.

    Alternating large-star and small-star steps: every node hands its neighbours to the least node it
    knows, until the edges form stars. The number of edges never grows, and no component is ever
    gathered in one task. Loops and nulls are ignored; repeated and reversed edges change nothing.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, seen = written(pairs, "component_edges"), None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = join_hot(both, least, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = written(large, "component_edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_hot(large, least, ["a"])
        stars = written(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(least.select("a", F.col("m").alias("b"))).distinct(), "component_edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
