"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingpaths.config import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Every node sends its larger neighbours to the smallest id it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest id reachable, for every id in columns `a` and `b` of `links`.

    Links with a null side and links of an id to itself are left out. Stars replace the links until
    nothing changes, in a number of steps that grows with the logarithm of the graph's size; each
    step only aggregates and joins, so a node with very many links is pre-aggregated and split.
    """
    links = checkpointed(links.where("a <> b").select("a", "b").distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")),
                          F.sum(F.hash("b", "a", "a").cast("long"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = checkpointed(_small_star(_large_star(links)))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
