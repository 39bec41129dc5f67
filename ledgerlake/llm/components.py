"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

MAX_ROUNDS = 60


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b) but the smallest of each component, which names it.

    Alternates two steps until each component is a star around its smallest id: each node ties its larger
    neighbours to its smallest one, then its smaller neighbours. Every path halves about each round, and a node's links are never gathered in one place.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    for _ in range(MAX_ROUNDS):
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up")).unionByName(edges.select(F.col("v").alias("id"), F.lit(0).alias("up")))
        ties = ends.groupBy("id").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
        if ties.where("up > 0 and n > 1").isEmpty():  # each id has one smaller neighbour alone, or only larger ones
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        edges = stored(small, "edges")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
