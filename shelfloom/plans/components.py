"""Connected components using the alternating large-star/small-star algorithm.

This follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge
list never grows, and the number of iterations is logarithmic even on long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.joins import skew_join
from shelfloom.plans.staging import stage_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the two-column edge list ``edges``.

    Each component is labelled with its minimum node, which has no row of its own.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    state = stage_with_metrics(oriented_edges)
    while True:
        state = state.replaced_by(_large_star(state.compact()))
        state = state.replaced_by(
            _small_star(state.compact()), moved=F.count_if("moved")
        )
        if not state.metrics["moved"]:
            return state.rows.select("high", "low").toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high",
        F.ifnull("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    is_min_neighbour = F.col("low") == F.col("least")
    return (
        skew_join(edges, _min_neighbours(edges), "high")
        .groupBy(
            F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")), "least"
        )
        .agg(F.bool_or(F.col("moved") | ~is_min_neighbour))
        .toDF("high", "low", "moved")
    )
