"""Connected components of a graph whose links may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotrust.session import materialise


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with, from links ``a``, ``b`` (long).

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest of its neighbourhood.
    That takes few rounds even for long chains, and no task holds a node's
    neighbours.  Nodes without a link to another one are left out.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialise(edges, "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        edges = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = materialise(edges.where("a <> b").distinct(), "links")
        previous, state = state, _state(edges)
        if state == previous:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
