"""Connected components of a graph given as links, for groups of near-duplicates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridespark.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``(id, component_id)``.

    ``links`` has two id columns; direction, repeats and self-links don't matter.
    Alternating star rounds hang every node on the smallest id among its
    neighbours until each component is a star around its smallest id. The number
    of rounds grows with the logarithm of the graph, the links never outgrow
    the input, and each round is a stored table.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = stored(small.union(low).distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = pairs.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return ends.union(pairs.select("v", "v").distinct())


def spanning_links(nodes: int, neighbours) -> list[tuple[int, int]]:
    """Links that join the same nodes as all links do, one fewer than nodes in each component.

    ``neighbours(node, others)`` tells which of the node numbers ``others`` it links to.
    """
    found, left = [], np.arange(nodes)
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            linked = neighbours(reached.pop(), left)
            new = left[linked]
            left = left[~linked]
            reached += new.tolist()
            found += [(int(root), int(x)) for x in new]
    return found
