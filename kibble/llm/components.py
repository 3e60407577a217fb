"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.session import materialize


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest ``b`` of their ``a`` beside them. The minimum is
    combined before the shuffle, so a hub costs one row per task."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) for every node that has an edge to another; ``component``
    is the smallest node reachable.

    ``edges`` has two columns of one orderable type. Repeated edges, loops and NULLs are
    allowed and add nothing. Each round ties the larger neighbours of a node to its smallest
    one, then the smaller ones, until every node points at the smallest of its component;
    the number of rounds grows with the logarithm of a component's diameter. Every round is
    written to the checkpoint folder, so a lost executor costs at most one round.
    """
    a, b = (F.col(c) for c in edges.columns)
    spark = edges.sparkSession
    stars = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    stars = materialize(stars, spark, "component_edges")
    while not _is_done(stars):
        both = stars.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        large = (_smallest_neighbour(both).where("b > a OR b = least")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = (_smallest_neighbour(large)
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct())
        stars = materialize(small, spark, "component_edges")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _is_done(stars: DataFrame) -> bool:
    """Whether every node points at one other, which points at none."""
    parents = stars.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("parent"))
    mixed = parents.groupBy("node").agg((F.min("parent") != F.max("parent")).alias("mixed"))
    return not mixed.agg(F.bool_or("mixed")).first()[0]
