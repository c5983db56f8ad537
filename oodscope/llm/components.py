"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oodscope.config import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b): root is the component's smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller ones likewise. Both
    take a map-side minimum and one join, so that a node with very many
    neighbours is never gathered in one task. Each round is checkpointed, since
    the next one reads it twice. Edges with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        links = _to_smallest(_to_smallest(links, both_ways=True), both_ways=False).checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the larger (or else all) neighbours of each node to the smallest node it knows."""
    near = links.union(links.select("v", "u")).toDF("u", "v") if both_ways else links
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = near.join(least, "u").where("v > u" if both_ways else "v != m").select("v", "m")
    return (moved if both_ways else moved.union(least)).toDF("u", "v").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
