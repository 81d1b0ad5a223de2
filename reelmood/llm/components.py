"""Connected components for graphs too large for a single task (algorithm A of Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from reelmood.llm.joins import materialize_lookup_table
from reelmood.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, map each non-root ``node`` to ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent and is connected to its grandparent, while
    its other edges move to the parents of their endpoints. The edge count never grows and path lengths halve.
    Every iteration is materialized, so losing an executor recomputes at most part of one iteration.
    """
    edges = _materialize_edges(input_edges.withColumn("has_moved", lit(True)))
    while not edges.where("has_moved").isEmpty():
        parents = materialize_lookup_table(
            edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "other_parent"), "other", "left"
        )
        is_parent_edge = col("other") == col("parent")
        edges = _materialize_edges(
            with_parents.select(
                when(is_parent_edge, col("node"))
                .otherwise(col("parent"))
                .alias("node"),
                coalesce("other_parent", "other").alias("other"),
                (~is_parent_edge | col("other_parent").isNotNull()).alias("has_moved"),
            )
        )
    return edges.select("node", col("other").alias("root"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from its larger to its smaller endpoint, deduplicate and materialize."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    directed = edges.where(col("node") != col("other")).select(*endpoints, "has_moved")
    return materialize(
        directed.groupBy("node", "other").agg(F.max("has_moved").alias("has_moved")),
        "edges",
    )
