"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import discard, stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the larger (or smaller) neighbours of every node on the smallest node around it."""
    if large:
        links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    hung = links.join(smallest, "a")
    if large:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    moved = hung.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(smallest.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every linked node.

    ``links`` has two columns of comparable node ids; links may repeat, point either
    way or join a node to itself. Nodes without a link to another node have no row.

    Each round hangs neighbours on the smallest node around them, first the larger
    and then the smaller ones, so that every component turns into one star; the number
    of rounds grows with the logarithm of the longest chain. Minima are combined before
    the shuffle, so a node with very many links is no burden to one task. Each round is
    written to the shared folder and the one before it removed.
    """
    a, b = links.columns
    oriented = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b")
    current, seen = stored(oriented.distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        following = stored(_star(_star(current, large=True), large=False), "links")
        discard(current)
        current = following
