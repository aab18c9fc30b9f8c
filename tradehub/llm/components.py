"""Connected components of a graph held in a DataFrame: distributed union-find by large and small stars.

In turns, every node hands its larger neighbours, then its smaller ones, to its smallest neighbour, until each
component is a star around its smallest node (Kiveris et al., Connected Components in MapReduce and Beyond).  A node's
neighbours are only ever reduced to their minimum, so a hub with millions of links costs no task more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradehub.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "low")


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    ``links`` has two columns of one orderable type.  Links with a null and links of a node to itself count for nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = materialize(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()[:]
        if state == before or state[0] == 0:
            break
        before = state
        stars = materialize(_small_star(_large_star(stars)).distinct())
    lows = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).union(lows)
