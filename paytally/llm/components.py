"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the edges ``(a, b)`` to the smallest node it is linked with.

    Returns ``(node, component)``, with a row for every node that an edge names.  Edges are
    rewired in turns: all larger neighbours of a node to its smallest neighbour, then all smaller
    ones.  Every turn keeps the components, and the graph ends as stars around the smallest nodes
    after a logarithmic number of turns.  Neighbours are reduced to their minimum before they are
    shuffled, so a node with very many links is no burden to one task.
    """
    spark = edges.sparkSession
    links = (
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct().checkpoint()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("near")).select("u", F.least("u", "near").alias("near"))
        large = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("near").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("near"))
        small = large.join(lowest, "u")
        links = (
            small.select("u", F.col("near").alias("v"))
            .unionByName(small.filter("v > near").select(F.col("v").alias("u"), F.col("near").alias("v")))
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
