"""Multi-source shortest paths in an undirected graph, with no depth limit.

Most nodes lie within a few hops of a source and are covered by breadth-first search. The remainder
is mostly sparse, so its chains are first contracted by pointer doubling, letting each iteration
cross a whole chain regardless of length. Query plans do not grow with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.joins import skew_join, union_all
from shelfloom.plans.staging import stage, stage_with_metrics

# Number of BFS levels to search before contracting the remaining graph. Does not affect results.
NEAR_LEVELS = 8


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node, hops, source`` for each reachable node, breaking ties by smallest source.

    ``edges`` must be distinct ``node, target`` rows containing every edge in both directions.
    """
    seeds = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    frontier = stage_with_metrics(seeds)
    levels = [frontier.rows]
    while frontier.count and len(levels) <= NEAR_LEVELS:
        # Edges are undirected, so a new level can only revisit nodes from the previous two.
        candidates = _extend_routes(
            edges.withColumn("length", F.lit(1)), frontier.as_lookup()
        )
        nearest = (
            union_all([candidates, *levels[-2:]])
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("source").alias("source"))
        )
        frontier = stage_with_metrics(nearest.filter(F.col("hops") == len(levels)))
        levels.append(frontier.rows)
    if not frontier.count:
        return union_all(levels)
    settled = stage(union_all(levels[:-1]))
    for endpoint in ("node", "target"):
        edges = skew_join(
            edges, settled.select(F.col("node").alias(endpoint)), endpoint, "left_anti"
        )
    return settled.unionByName(_relax_across_chains(stage(edges), frontier.rows))


def _extend_routes(edges: DataFrame, routes: DataFrame) -> DataFrame:
    hops = (F.col("hops") + F.col("length")).alias("hops")
    return skew_join(edges, routes, "node").select(
        F.col("target").alias("node"), hops, "source"
    )


def _shortest_routes(routes: DataFrame, *extra_columns: str) -> DataFrame:
    shortest = F.min(F.struct("hops", "source", *extra_columns)).alias("best")
    return routes.groupBy("node").agg(shortest).select("node", "best.*")


def _relax_across_chains(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Relax junction distances until convergence, then propagate them to the chain nodes."""
    chain_nodes = stage(
        edges.groupBy("node")
        .agg(F.count("*"), F.min("target"), F.max("target"))
        .toDF("node", "degree", "one", "other")
        .filter(F.col("degree") == 2)
        .join(seeds, "node", "left_anti")
    )
    shortcuts = _contract_chains(edges, chain_nodes)
    junction_edges = stage(
        shortcuts.join(
            chain_nodes.select(F.col("node").alias("target")), "target", "left_anti"
        )
    )
    improved_count = F.count_if("improved")
    state = stage_with_metrics(
        seeds.withColumn("improved", F.lit(True)), improved=improved_count
    )
    while state.metrics["improved"]:
        candidates = _extend_routes(
            junction_edges, state.rows.filter("improved")
        ).withColumn("improved", F.lit(True))
        current = state.rows.withColumn("improved", F.lit(False))
        state = state.replaced_by(
            _shortest_routes(current.union(candidates), "improved"),
            improved=improved_count,
        )
    junctions = state.rows.drop("improved")
    return _shortest_routes(junctions.union(_extend_routes(shortcuts, junctions)))


def _contract_chains(edges: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Return ``node, target, length`` shortcuts from each junction to every node along its chains.

    One walk starts on each edge. ``end`` is its current node and ``onward`` its next hop, or null
    at a junction. Each iteration appends the walk that starts on that next edge (pointer doubling).
    Walks on a cycle with no junction never terminate.
    """
    next_hop = F.when(F.col("one") == F.col("node"), F.col("other")).otherwise(
        F.col("one")
    )
    initial_walks = skew_join(
        edges, chain_nodes.withColumnRenamed("node", "target"), "target", "left"
    ).select(
        *("node", "target", F.col("target").alias("end")),
        *(next_hop.alias("onward"), F.lit(1).alias("length")),
    )
    active_count = F.count("onward")
    walks = stage_with_metrics(initial_walks, moving=active_count)
    prev_active_count = None
    while walks.metrics["moving"] not in (0, prev_active_count):
        prev_active_count = walks.metrics["moving"]
        suffixes = walks.rows.toDF("end", "onward", "far_end", "far_onward", "further")
        extended = walks.rows.join(suffixes, ["end", "onward"]).select(
            "node",
            "target",
            "far_end",
            "far_onward",
            F.col("length") + F.col("further"),
        )
        walks = walks.replaced_by(
            walks.rows.filter(F.isnull("onward")).union(extended), moving=active_count
        )
    completed = walks.rows.filter(F.isnull("onward"))
    return completed.select("end", "node", "length").toDF("node", "target", "length")
