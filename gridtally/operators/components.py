"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter, and the
number of edges never grows. Each step is a partial aggregate and a join, so a node's neighbours
are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from gridtally.operators.skew import aggregate_for_skew_join
from gridtally.store.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the components of ``(node, other)`` edges as ``(node, leader)`` rows.

    The leader is the component's minimum node and has no row of its own.
    """
    directed_edges = edges.filter("node != other").select(
        greatest("node", "other").alias("node"), least("node", "other").alias("leader")
    )
    directed_edges = materialise(directed_edges.distinct())
    while True:
        updated_edges = materialise(_small_star(_large_star(directed_edges)))
        directed_edges = updated_edges.drop("changed")
        if updated_edges.filter("changed").isEmpty():
            return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "leader")
    return edges.join(min_neighbours, "leader", "left").select(
        "node",
        coalesce("least", "leader").alias("leader"),
        isnotnull("least").alias("changed"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    is_not_min = col("leader") != col("least")
    return (
        edges.join(_min_neighbours(edges), "node")
        .groupBy(
            when(is_not_min, col("leader")).otherwise(col("node")).alias("node"),
            col("least").alias("leader"),
        )
        .agg(bool_or(is_not_min | col("changed")).alias("changed"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("leader").alias("least"))
