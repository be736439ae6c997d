"""Connected components of a graph that is spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``: the smallest node that it can reach.

    Links are replaced step by step until each node has one link, to its
    component's smallest node: first every node's larger neighbours, then its
    smaller ones, are tied to the smallest of all. Each step is written out,
    so that no step depends on lost executors. Nodes without a link to another
    node are not returned; repeated and null links are ignored.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = written(pairs.distinct())
    before = None
    while (now := state(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        tied = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tied = tied.union(pairs.join(lowest, "u").where("m <> v").select("u", "m")).distinct()
        lowest = tied.groupBy("u").agg(F.min("v").alias("m"))
        moved = tied.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = written(moved.union(lowest).distinct())
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select("v", "v").distinct()
    )


def smallest_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every row of ``nodes (node, id)``: the smallest id that it reaches by links.

    It is null if no node of the component has an id. Nodes are numbers of
    their own, so an id may have any value. The ids of components are written
    before they meet the nodes, so that adaptive execution can split a large one.
    """
    grouped = nodes.join(components(links), "node", "left")
    grouped = written(grouped.select("node", "id", F.coalesce("component", "node").alias("component")))
    lowest = written(grouped.groupBy("component").agg(F.min("id").alias("component_id")))
    return grouped.join(lowest, "component").select("node", "component_id")


def state(pairs: DataFrame) -> tuple:
    """A checksum of the rows, whatever their order."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
