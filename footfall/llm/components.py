"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_tools import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    With ``both_ways`` all larger neighbours move; otherwise the smaller ones do,
    and the node itself.
    """
    around = edges.union(edges.select("b", "a")) if both_ways else edges
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = around.join(least, "a")
    if both_ways:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.toDF("a", "b"))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id, group`` of every node in ``links`` (``a, b``); the group is its smallest node.

    Alternates two ways of linking neighbours to their smallest one until no edge
    changes, which takes a number of steps that grows with the logarithm of the
    largest component. Each step's edges are written to the shared folder.
    """
    edges = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = None
    while True:
        check = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if check == state:
            break
        state = check
        edges = stored(_stars(_stars(edges, both_ways=True), both_ways=False), "edges")
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("group")).union(
        edges.select("b", "b").distinct()
    )
