"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _star(edges: DataFrame, links: DataFrame, keep_node: bool) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` in ``links`` to the least of them
    and ``a``.  The least ones are written first, so that the join can split a
    node with very many links over tasks."""
    least = materialize(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                        .withColumn("m", F.least("node", "m")))
    moved = links.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if keep_node:
        moved = moved.unionByName(least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one edge and is no ``b``."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count("*").alias("n")).where(
        (F.col("up") > 0) & (F.col("n") > 1)).count() == 0


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node with an
    edge to another.  ``edges`` has the columns ``a`` and ``b``.

    Alternates between linking each node's larger neighbours and its smaller ones
    to the least neighbour until only stars are left: a number of rounds that grows
    with the logarithm of the longest path."""
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where(F.col("a") > F.col("b")).distinct())
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(_star(edges, both, keep_node=False))
        edges = materialize(_star(large, large, keep_node=True))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
