"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and the number of iterations is logarithmic in the path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyport.operators.skew import shuffled, with_group_aggregates
from tallyport.steps import Steps


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node as ``parent``. Roots have no row.

    ``edges`` has the same two columns, with the smaller endpoint as ``parent``. Each step is
    checkpointed to the shared folder, so losing an executor costs at most one step. Checkpoints
    are deleted once superseded.
    """
    checkpoints = Steps()
    while True:
        edges = checkpoints.advance(edges.distinct())
        observation = Observation()
        min_neighbours = checkpoints.advance(
            edges.selectExpr(
                "stack(2, node, parent, parent, node) AS (node, neighbour)"
            )
            .groupBy("node")
            .agg(F.min("neighbour").alias("low"), F.max("neighbour").alias("high"))
            .where("low < node")
            .observe(observation, expr("count_if(low != high) AS n_unsettled"))
            .selectExpr("node AS parent", "low"),
            keep=[edges],
        )
        if not observation.get["n_unsettled"]:
            return edges
        edges = _small_star(_large_star(edges, min_neighbours))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's ``parent`` with that node's minimum neighbour, if smaller."""
    joined = edges.join(shuffled(min_neighbours), "parent", "left")
    return joined.selectExpr("node", "coalesce(low, parent) parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its parents to the smallest of those parents."""
    return with_group_aggregates(
        shuffled(edges), ["node"], F.min("parent").alias("low")
    ).selectExpr("if(parent = low, node, parent) AS node", "low AS parent")
