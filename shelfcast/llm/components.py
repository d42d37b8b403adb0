"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and a node's neighbours are only aggregated with ``min``, so high-degree
nodes do not become hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcast.operators.joins import join_aggregate
from shelfcast.sources.scratch import materialize


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    return join_aggregate(edges, grandparents, ["parent"]).select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    joined_df = join_aggregate(edges, _min_parent_per_node(edges), ["node"], "inner")
    return joined_df.select(child_node.alias("node"), col("smallest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.filter("is_child = 1 AND degree > 1").isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes are omitted from the output. Each iteration is materialized to shared storage to truncate the lineage.
    """
    edges = pairs_df.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.withColumnRenamed("parent", "root")
