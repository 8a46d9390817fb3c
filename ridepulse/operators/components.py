"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.sources import fs
from ridepulse.sources.steps import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Nodes hook onto the smallest node around them, in turns from above and from below, until
    each component is a star around its smallest node. The number of turns grows with the
    logarithm of a component's length. Every turn is aggregations and equi-joins against one row
    for each node; no component is ever gathered in a task. Repeated links, links in both
    directions and links of a node to itself change nothing; links with a null are left out.
    """
    spark = links.sparkSession
    edges, path = saved(
        links.where("a is not null and b is not null").select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    nodes = edges.select(F.col("high").alias("node")).union(edges.select("low")).distinct()
    state = _state(edges)
    stars, old = edges.where("high != low"), None
    while True:
        stars, new = saved(_hook_below(_hook_above(stars)), "stars")
        if old:
            fs.delete_own(spark, old)
        old, before, state = new, state, _state(stars)
        if state == before:
            break
    return nodes.join(stars.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first())


def _hook_above(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("low", "high"))
    around = both.groupBy("high").agg(F.min("low").alias("smallest"))
    return both.where("low > high").join(around, "high").select(
        F.col("low").alias("high"), F.least("smallest", "high").alias("low")).distinct()


def _hook_below(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    around = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = edges.join(around, "high").where("low != smallest").select(F.col("low").alias("high"), "smallest")
    return moved.union(around).distinct().withColumnRenamed("smallest", "low")
