"""Connected components via hooking and pointer jumping, in O(log diameter) iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.frames import materialize_and_release_shuffles
from meterworks.scratch import SizedFrame


def connected_components(edge_list: DataFrame) -> SizedFrame:
    """Return ``(node, component)`` for each linked node, given an edge list with two integer columns.

    The component ID is its smallest node ID. Each iteration points every node at its minimum neighbor's minimum
    neighbor and moves its other edges to those nodes, until only star graphs remain. Edges are partially
    aggregated per node before the shuffle, and joins run on materialized tables, which lets Spark split the
    skewed partition of a large star. Each iteration is materialized in the shared scratch directory.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("child"),
        F.least(*edge_list.columns).alias("parent"),
    )
    edge_count = None
    while True:
        edges, edge_count = materialize_and_release_shuffles(
            edges.where("child != parent").distinct(), rows_at_most=edge_count
        )
        endpoints = edges.select(F.col("child").alias("node"), "parent").union(
            edges.select("parent", F.lit(None))
        )
        nodes = materialize_and_release_shuffles(
            endpoints.groupBy("node").agg(
                F.coalesce(F.min("parent"), F.col("node")).alias("component"),
                ((F.count("parent") > 0) & (F.count("*") > 1)).alias("in_between"),
            ),
            rows_at_most=2 * edge_count,
        )
        min_neighbors = nodes.frame.drop("in_between")
        if nodes.frame.where("in_between").isEmpty():
            return SizedFrame(min_neighbors, nodes.rows)

        labeled_edges = edges.join(
            min_neighbors.toDF("child", "above_child"), "child"
        ).join(min_neighbors.toDF("parent", "above"), "parent")
        source_node = F.when(
            F.col("parent") == F.col("above_child"), F.col("child")
        ).otherwise(F.col("above_child"))
        edges = labeled_edges.select(
            F.greatest(source_node, "above").alias("child"),
            F.least(source_node, "above").alias("parent"),
        )
