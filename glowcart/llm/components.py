"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart.session import cut_lineage


def _point_to_least(links: DataFrame) -> DataFrame:
    """(node, near) with each node's least neighbour or itself as ``least``."""
    least = links.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    return links.join(least, "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its least node.

    Nodes are moved to their least neighbour in alternating steps, first the greater neighbours of each
    node, then the smaller ones and the node itself, until each component is a star around its least
    node. The number of steps grows with the logarithm of the nodes. Each step is written to the
    shared checkpoint folder; only counts reach the driver. Links with a null end are ignored.
    """
    links = cut_lineage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if tuple(mark) == state or not mark[0]:
            return links.select("node", F.col("near").alias("component")).union(links.select("near", "near")).distinct()
        state = tuple(mark)
        both = links.union(links.select("near", "node"))
        greater = _point_to_least(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        smaller = _point_to_least(greater.distinct())
        smaller = (smaller.select("node", "least").union(smaller.select("near", "least")).where("node != least")
                   .select("node", F.col("least").alias("near")))
        links = cut_lineage(smaller.distinct())
