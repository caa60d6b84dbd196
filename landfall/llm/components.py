"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from landfall.llm.frames import stage


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two node columns. In each iteration, every node takes its smallest neighbour as its
    parent. The parent edge is redirected to the grandparent, and other edges to their endpoints'
    parents (Liu and Tarjan, 2019). Path lengths halve until only star graphs remain. Each iteration
    is materialized, and both join sides are plain tables, so AQE can handle high-degree node skew.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "lower"
    )
    current_edges = stage(edges.select(*endpoints).where("node != lower").distinct())
    while True:
        parents = stage(_find_parents(current_edges))
        lower_parents = parents.toDF("lower", "above")
        joined = current_edges.join(parents, "node").join(
            lower_parents, "lower", "left"
        )
        src = when(col("lower") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("above", "lower")
        new_edges = joined.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("lower"),
            ((src != col("node")) | (dst != col("lower"))).alias("moved"),
        )
        merged = stage(
            new_edges.groupBy("node", "lower").agg(bool_or("moved").alias("moved"))
        )
        current_edges = merged.where("node != lower").drop("moved")
        if not merged.where("moved").count():
            return current_edges.withColumnRenamed("lower", "root")
