"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from factloom.storage.scratch import LoopState


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Hook each node's other parents to its minimum parent, and point the node at its minimum grandparent.

    Both steps preserve the components. High-degree nodes only go through a partially aggregated minimum and joins
    whose skewed partitions Spark can split.
    """
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = edges.join(min_parents, "node").join(
        min_parents.toDF("parent", "grandparent"), "parent", "left"
    )
    should_hook = col("parent") != col("lowest")
    updated_edges = joined.select(
        when(should_hook, col("parent")).otherwise(col("node")).alias("node"),
        when(should_hook, col("lowest"))
        .otherwise(coalesce("grandparent", "parent"))
        .alias("parent"),
        (should_hook | col("grandparent").isNotNull()).alias("moved"),
    )
    return updated_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the links ``(a, b)``. A root is its component's minimum."""
    edges = links.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    state = LoopState()
    while True:
        edges = state.save(_hook_and_shortcut(edges))
        if not edges.filter("moved").count():
            return edges.select("node", col("parent").alias("root"))
