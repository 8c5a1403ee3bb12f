"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from mailtide.llm.cluster import stage


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``graph_df`` is an edge list with two node columns. Roots themselves have no output row.

    Each iteration links a node's smaller neighbours to the smallest of them, then points every edge
    at its grandparent: the star steps of Kiveris et al. (2014). Path lengths halve per iteration,
    and the edges of a high-degree node are never collected in one place, only joined to one row.
    """
    node_cols = graph_df.columns
    edges_df = stage(
        graph_df.select(
            greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
        ).filter("node > root")
    )
    while True:
        parents_df = stage(
            edges_df.groupBy("node").agg(
                F.min("root").alias("parent"), F.max("root").alias("other")
            )
        )
        grandparents_df = parents_df.select(
            col("node").alias("parent"), col("parent").alias("top")
        )
        ancestors_df = parents_df.join(grandparents_df, "parent", "left")
        if not ancestors_df.filter("other > parent OR top IS NOT NULL").count():
            return parents_df.select("node", col("parent").alias("root"))
        new_node = when(col("root") == col("parent"), col("node")).otherwise(
            col("root")
        )
        edges_df = stage(
            edges_df.join(ancestors_df, "node")
            .select(new_node.alias("node"), coalesce("top", "parent").alias("root"))
            .distinct()
        )


def relabel_with_roots(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with the root of its component."""
    joined_df = df.join(components_df.toDF(column, "root"), column, "left")
    return joined_df.withColumn(column, coalesce("root", column)).drop("root")
