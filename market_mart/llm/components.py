"""Connected components of a link table by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_mart.llm.staging import save


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (``a``, ``b``): ``node`` and the smallest node it reaches, ``component``.

    Each round every node moves to the neighbour, or itself, that is first in a random
    order, which removes a constant share of the nodes; the links follow until none is
    left. Minima are combined before the shuffle, so a node with many links is no burden.
    """
    edges = save(links.where("a <> b").select("a", "b").distinct(), "component-links")
    places, number = None, 0
    while not edges.isEmpty():
        number += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(number), c).alias("rank"), F.col(c).alias("node"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = save(
            both.groupBy("a").agg(F.least(F.min(rank("b")), F.min(rank("a")))["node"].alias("to")).withColumnRenamed("a", "at"),
            "component-moves",
        )
        if places is None:
            places = moves.select(F.col("at").alias("node"), F.col("to").alias("place"))
        else:
            places = places.join(moves, F.col("place") == F.col("at"), "left").select(
                "node", F.coalesce("to", "place").alias("place")
            )
        moved = edges.join(moves, F.col("a") == F.col("at")).select(F.col("to").alias("a"), "b")
        moved = moved.join(moves, F.col("b") == F.col("at")).select("a", F.col("to").alias("b"))
        edges = save(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "component-links")
    if places is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = places.groupBy(F.col("place").alias("root")).agg(F.min("node").alias("component"))
    return places.join(smallest, F.col("place") == F.col("root")).select("node", "component")
