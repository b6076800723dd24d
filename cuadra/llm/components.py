"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); ``root`` is the smallest node
    reachable.

    Each edge is kept as (higher, lower). A pass first ties every node to the smallest
    neighbour of its own lower neighbour, then ties all lower neighbours of a node to the
    smallest of them, so paths shrink to stars in about log(length) passes. Only minima are
    grouped, and the joins have one row per key on one side, so a node with very many
    neighbours is reduced before the shuffle or split by adaptive execution. Passes are cut
    off from each other with checkpoints in the shared folder.
    """
    now = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")) \
        .filter("high > low").distinct().checkpoint()
    before = None
    while (state := _state(now)) != before:
        before = state
        bent = now.join(_lowest(now).withColumnRenamed("high", "low"), "low", "left") \
            .select("high", F.coalesce("lowest", "low").alias("low")).distinct()
        joined = bent.join(_lowest(bent), "high")
        now = joined.select(F.explode(F.array(F.struct("high", F.col("lowest").alias("low")),
                                              F.struct(F.col("low").alias("high"), F.col("lowest").alias("low"))))
                            .alias("e")).select("e.*").filter("high > low").distinct().checkpoint()
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free sum that change whenever the edges do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
