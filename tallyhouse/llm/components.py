"""Connected components using the alternating large-star/small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Both steps need only each
node's minimum neighbour, which allows partial aggregation, so no task collects an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return one (`node`, `root`) row per non-root node of the graph with edges (`a`, `b`).

    The root is the smallest node in its component. Self-loops and null endpoints are ignored.
    """
    edges = raw_edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, _min_neighbours(edges), "high", "inner")
        .select(source_node.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )
