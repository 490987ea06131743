"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varcove.workspace import materialize


def _linked_to_smallest(edges: DataFrame, take_larger: bool) -> DataFrame:
    """One step: neighbours of every vertex are linked to the smallest id around it."""
    if take_larger:
        edges = edges.union(edges.select("b", "a"))
    around = edges.groupBy("a").agg(F.min("b").alias("least"))
    around = around.select("a", F.least("a", "least").alias("least"))
    moved = edges.join(around, "a")
    if take_larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            around.select("a", F.col("least").alias("b"))
        )
    return out.where("a > b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``vertex`` and ``component`` (its smallest reachable id) for every linked vertex.

    Two steps alternate until the links stop changing: first every larger neighbour
    of a vertex is linked to the smallest id among the vertex and its neighbours,
    then the vertex and its smaller neighbours are. Long chains shorten quickly, so
    the number of rounds grows with the logarithm of their length. Vertices without
    a link to another one are left out.
    """
    pairs = links.select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    ).where("a > b").distinct()
    edges = materialize(pairs, "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now
        edges = materialize(_linked_to_smallest(_linked_to_smallest(edges, True), False), "links")
