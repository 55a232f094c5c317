"""Compute the connected components of an edge list using iterative joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from spendsift.workspace import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each vertex (``member``) to the minimum id reachable from it (``component``), omitting component roots.

    ``edges`` must have two id columns. In each iteration, a vertex takes its smallest neighbour as its parent. The
    edge to the parent is shortcut to the grandparent, and every other edge moves to the parents of its endpoints
    (Liu and Tarjan, 2019). Path lengths halve in each iteration, and the edge count never grows.

    Adjacency lists are never collected: parents are computed by partial aggregation. Both sides of each join are
    materialized, which lets adaptive query execution split a high-degree vertex's edges across tasks.
    """
    edges = store(_orient_edges(edges, *map(col, edges.columns)))
    while True:
        parents = store(
            edges.groupBy("high").agg(
                F.min("low").alias("parent"), F.max("low").alias("rival")
            )
        )
        if _is_star_forest(parents):
            return parents.select(
                col("high").alias("member"), col("parent").alias("component")
            )
        low_parents = parents.select(
            col("high").alias("low"), col("parent").alias("low_parent")
        )
        joined = edges.join(parents, "high").join(low_parents, "low", "left")
        new_src = when(col("low") == col("parent"), col("high")).otherwise(
            col("parent")
        )
        edges = store(_orient_edges(joined, new_src, coalesce("low_parent", "low")))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its component id."""
    id_mapping = components.toDF(column, "moved_to")
    return (
        df.join(id_mapping, column, "left")
        .withColumn(column, coalesce("moved_to", column))
        .drop("moved_to")
    )


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    return df.where(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )


def _is_star_forest(parents: DataFrame) -> bool:
    """Check for convergence: every vertex has at most one smaller neighbour, and that neighbour is a root."""
    multi_parent_vertices = parents.where(col("parent") != col("rival"))
    internal_vertices = parents.join(
        parents.select(col("parent").alias("high")).distinct(), "high", "left_semi"
    )
    return multi_parent_vertices.unionByName(internal_vertices).count() == 0
