"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_of(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, component)``: the least node reachable from every node in ``links`` (two columns, any direction).

    Nodes may be of any type that sorts. Each round hangs a node's greater neighbours,
    then its smaller ones, on the least node around it. A component turns into a star in
    a number of rounds that grows with the logarithm of its size. ``store`` writes a
    round's links to a shared place and reads them back, which keeps plans short and lets
    a lost executor cost one round at most.
    """
    first, second = links.columns
    tied = store(links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("hub")).where("node <> hub").distinct())
    while True:
        ways = tied.union(tied.select("hub", "node"))
        least = ways.groupBy("node").agg(F.min("hub").alias("least")).select("node", F.least("node", "least").alias("least"))
        outward = ways.where("hub > node").join(least, "node").select(F.col("hub").alias("node"), F.col("least").alias("hub")).distinct()
        least = outward.groupBy("node").agg(F.min("hub").alias("least"))
        inward = outward.join(least, "node").where("hub <> least").select(F.col("hub").alias("node"), F.col("least").alias("hub"))
        after = store(inward.union(least).distinct())
        settled = after.count() == tied.count() and after.exceptAll(tied).isEmpty()
        tied = after
        if settled:
            break
    return tied.select("node", F.col("hub").alias("component")).union(tied.select("hub", "hub").distinct())
