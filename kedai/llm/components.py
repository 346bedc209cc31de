"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(pairs: DataFrame, key: str, other: str) -> DataFrame:
    """Smallest neighbour of each node; stored, so that Spark can split the join on a node with many links."""
    return pairs.groupBy(key).agg(F.min(other).alias("root")).checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` (the smallest node reachable) for every node but the roots themselves.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a
    node to itself do not matter.  Each round first joins the larger neighbours
    of every node to the smallest node it knows, then the smaller ones, until
    every component is a star around its smallest node.
    """
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(edges.select("low", "high"))
        known = _nearest(both, "node", "near").withColumn("root", F.least("root", "node"))
        larger = both.join(known, "node").where("near > node").select(F.col("near").alias("high"), F.col("root").alias("low"))
        larger = larger.distinct().checkpoint()
        joined = larger.join(_nearest(larger, "high", "low"), "high")
        edges = (
            joined.select("high", F.col("root").alias("low"))
            .union(joined.where("low <> root").select("low", "root"))
            .distinct()
            .checkpoint()
        )
