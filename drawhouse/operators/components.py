"""Distributed connected components for graphs too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from drawhouse.operators.joins import salted_join
from drawhouse.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(node, parent)`` with ``parent < node`` to one star graph per component.

    Every node except its component's minimum appears once in the result, with that minimum as its
    parent. Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014): each iteration shortens paths by a factor, and the edge count never grows.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not all_stars(edges):
        with Scratch(edges.sparkSession) as scratch:
            edges = materialize(large_star(scratch.keep(_small_star(edges))))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _min_parents(edges), ["node"], spread_by="parent")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], spread_by="node", how="left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def all_stars(edges: DataFrame) -> bool:
    """Return whether all components are stars, meaning every child node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    unconverged = (F.max("is_child") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
