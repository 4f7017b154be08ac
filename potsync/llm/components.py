"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from potsync.llm.frames import store


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Takes (``node``, ``parent``) edges with ``parent < node`` and returns the same columns, with no
    row for the roots themselves. Each iteration links a node and all its parents to the smallest
    parent, then moves every edge up one level (pointer jumping). This preserves the components and
    flattens them to stars in a logarithmic number of iterations. Both sides of every join are
    materialized so that adaptive query execution can split partitions skewed by a large star.
    """
    edges_df = store(edges_df.select("node", "parent").distinct(), "links")
    while True:
        min_parents_df = store(
            edges_df.groupBy("node").agg(F.min("parent").alias("smallest")), "parents"
        )
        is_extra_parent = col("parent") != col("smallest")
        relinked_df = edges_df.join(min_parents_df, "node").select(
            when(is_extra_parent, col("parent")).otherwise(col("node")).alias("node"),
            col("smallest").alias("parent"),
            is_extra_parent.alias("moved"),
        )
        compressed_df = (
            relinked_df.join(
                min_parents_df.toDF("parent", "grandparent"), "parent", "left"
            )
            .groupBy("node", coalesce("grandparent", "parent").alias("parent"))
            .agg(F.max(col("moved") | col("grandparent").isNotNull()).alias("moved"))
        )
        compressed_df = store(compressed_df, "links")
        edges_df = compressed_df.drop("moved")
        if compressed_df.filter("moved").isEmpty():
            return edges_df
