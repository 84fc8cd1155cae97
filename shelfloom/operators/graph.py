"""The product similarity graph, with products as nodes and related pairs as undirected edges."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.operators import reports
from shelfloom.plans.components import connected_components
from shelfloom.plans.distances import nearest_sources
from shelfloom.plans.joins import skew_join, union_all
from shelfloom.plans.ordering import top_k
from shelfloom.plans.staging import stage, stage_with_metrics

# Number of iterations chained into one query plan before the result is staged.
STEPS_PER_STAGE = 6


@dataclass(frozen=True)
class SimilarityGraph:
    """An undirected graph of ``nodes`` (``node, asin``) and distinct ``links`` (``low < high``).

    Node ids increase in ASIN order, so iterations shuffle and compare integers instead of strings.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def build(cls, products: DataFrame, related: DataFrame) -> SimilarityGraph:
        sorted_asins = products.select("asin").orderBy("asin")
        nodes = stage(
            sorted_asins.select(F.monotonically_increasing_id().alias("node"), "asin")
        )
        pairs = related
        for node_col, asin_col in (
            ("one", "product1_asin"),
            ("other", "product2_asin"),
        ):
            pairs = skew_join(pairs, nodes.toDF(node_col, asin_col), asin_col)
        links = pairs.filter(F.col("one") != F.col("other")).select(
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
        )
        return cls(nodes, stage(links.distinct()))

    @property
    def arcs(self) -> DataFrame:
        """Each edge in both directions, from ``node`` to ``target``."""
        return self.links.union(self.links.select("high", "low")).toDF("node", "target")

    @property
    def degrees(self) -> DataFrame:
        """The ``degree`` of each node with at least one edge."""
        return self.arcs.groupBy("node").agg(F.count("*").alias("degree"))

    def spread(self, state: DataFrame) -> DataFrame:
        """Propagate each node's ``state`` row to every ``target``: its neighbours and itself.

        The self-loops let an iteration reference ``state`` only once, so iterations can be chained
        without doubling the query plan.
        """
        self_loops = self.nodes.select("node", F.col("node").alias("target"))
        return skew_join(self.arcs.union(self_loops), state, "node")

    def named(self, df: DataFrame, node_col: str, asin_col: str) -> DataFrame:
        """Look up the ASIN for the node id in ``node_col`` and add it as ``asin_col``."""
        return skew_join(df, self.nodes.toDF(node_col, asin_col), node_col)


def _with_group_sizes(
    graph: SimilarityGraph, labels: DataFrame, name: str, size: str
) -> DataFrame:
    """Map ``asin, label`` rows to each product's group, identified by an ASIN, and its size."""
    sizes = labels.groupBy("label").agg(F.count("*").alias(size))
    return skew_join(labels, graph.named(sizes, "label", name), "label").select(
        "asin", name, size
    )


def components(graph: SimilarityGraph) -> DataFrame:
    """Return each product's connected component, identified by its smallest ASIN."""
    labels = graph.nodes.join(connected_components(graph.links), "node", "left").select(
        "asin", F.ifnull("component", "node").alias("label")
    )
    return _with_group_sizes(graph, labels, "component_asin", "component_size")


def detect_communities(graph: SimilarityGraph, iterations: int = 10) -> DataFrame:
    """Detect communities using synchronous label propagation.

    In each iteration, every product takes the most frequent label among itself and its neighbours.
    Ties are broken by the smallest label.
    """
    labels = graph.nodes.select("node", F.col("node").alias("label"))
    for iteration in range(1, iterations + 1):
        label_counts = graph.spread(labels).groupBy("target", "label").count()
        top_label = F.min(F.struct((-F.col("count")).alias("against"), "label"))[
            "label"
        ]
        labels = label_counts.groupBy(F.col("target").alias("node")).agg(
            top_label.alias("label")
        )
        if iteration % STEPS_PER_STAGE == 0 or iteration == iterations:
            labels = stage(labels)
    labelled_nodes = graph.nodes.join(labels, "node")
    return _with_group_sizes(graph, labelled_nodes, "community_label", "community_size")


def pagerank(
    graph: SimilarityGraph, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each product's PageRank, scaled to a mean of 1, within relative error ``tolerance``.

    Isolated nodes redistribute their score uniformly, which only scales the solution of
    ``score = 1 + damping * (sum of the neighbours' score / degree)``. That system is solved by
    Chebyshev iteration, in about a third of the steps of power iteration.

    The convergence check combines two bounds, each using half of the tolerance. Residuals up to
    ``r`` cause a relative error of at most ``r``. Residuals up to ``r * degree`` cause an error of
    at most ``r * degree / (1 - damping)``, since the degrees are a fixed point of the random walk.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    degree = F.col("degree")
    state = stage_with_metrics(graph.degrees, mean=F.avg(degree))
    # Scores are roughly proportional to degree, so this initial guess saves several iterations.
    initial_score = 1 + damping / (1 - damping) * degree / (state.metrics["mean"] or 1)
    scores = state.rows.withColumns({"score": initial_score, "previous": initial_score})
    weights = _chebyshev_weights(damping)
    converged = state.count == 0
    while not converged:
        for _ in range(STEPS_PER_STAGE):
            scores = _pagerank_step(graph, scores, damping, next(weights))
        state = state.replaced_by(
            scores,
            excess=F.max((F.abs("residual") - tolerance / 2) / degree) / (1 - damping),
            allowed=F.min(F.col("previous") / degree) * (tolerance / 2),
        )
        scores = state.rows
        converged = state.metrics["excess"] <= state.metrics["allowed"]
    isolated_fraction = 1 - state.count / max(graph.nodes.count(), 1)
    scale = (1 - damping) / (1 - damping * isolated_fraction)
    return graph.nodes.join(scores, "node", "left").select(
        "asin",
        F.zeroifnull(degree).alias("degree"),
        (F.ifnull("previous", F.lit(1.0)) * scale).alias("score"),
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _pagerank_step(
    graph: SimilarityGraph, state: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Update ``score``, keeping the old value as ``previous`` along with its ``residual``."""
    is_self_loop = F.col("node") == F.col("target")
    aggregated_messages = (
        graph.spread(state)
        .groupBy("target")
        .agg(
            F.sum(F.when(~is_self_loop, F.col("score") / F.col("degree"))).alias(
                "inflow"
            ),
            F.count_if(~is_self_loop).alias("degree"),
            F.max(F.when(is_self_loop, F.col("score"))).alias("current"),
            F.max(F.when(is_self_loop, F.col("previous"))).alias("older"),
        )
    )
    unaccelerated_score = 1 + damping * F.col("inflow")
    return aggregated_messages.select(
        F.col("target").alias("node"),
        "degree",
        (weight * unaccelerated_score + (1 - weight) * F.col("older")).alias("score"),
        F.col("current").alias("previous"),
        (unaccelerated_score - F.col("current")).alias("residual"),
    )


def triangles(graph: SimilarityGraph) -> DataFrame:
    """Compute each product's exact triangle count and local clustering coefficient.

    Each edge is oriented toward its higher-degree endpoint, so a triangle is found once, at the
    edge whose endpoints share an out-neighbour. Out-degree is at most ``sqrt(2 * links)``, so a
    hub's full neighbour list is never collected or expanded into pairs.
    """
    degrees = stage(graph.degrees)
    edges = graph.links
    for endpoint in ("low", "high"):
        edges = skew_join(edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    is_low_to_high = F.col("low_degree") <= F.col("high_degree")
    adjacency = stage(
        edges.select(
            F.when(is_low_to_high, F.col("low")).otherwise(F.col("high")).alias("tail"),
            F.when(is_low_to_high, F.col("high")).otherwise(F.col("low")).alias("head"),
        )
        .groupBy("tail")
        .agg(F.collect_list("head").alias("heads"))
    )
    out_edges = adjacency.select("tail", "heads", F.explode("heads").alias("head"))
    closed_triplets = skew_join(
        out_edges, adjacency.toDF("head", "onward"), "head"
    ).select(
        "tail", "head", F.explode(F.array_intersect("heads", "onward")).alias("apex")
    )
    vertices = closed_triplets.select(
        F.explode(F.array("tail", "head", "apex")).alias("node")
    )
    triangle_counts = vertices.groupBy("node").agg(F.count("*").alias("triangles"))
    degree = F.col("degree").cast("double")
    clustering = F.when(degree >= 2, 2 * F.col("triangles") / (degree * (degree - 1)))
    return (
        graph.nodes.join(degrees, "node", "left")
        .join(triangle_counts, "node", "left")
        .fillna(0, ["degree", "triangles"])
        .select("asin", "degree", "triangles", clustering.alias("clustering"))
    )


def hops_to_top_seller(
    graph: SimilarityGraph, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return each product's nearest top-``k`` seller of any group, and the hop count to it."""
    top_sellers = graph.nodes.join(
        reports.top_sellers(products, k), "asin", "left_semi"
    )
    distances = graph.named(
        nearest_sources(graph.arcs, top_sellers), "source", "top_seller_asin"
    )
    return graph.nodes.join(distances, "node", "left").select(
        "asin", "hops", "top_seller_asin"
    )


def better_seller_chain(products: DataFrame, related: DataFrame) -> DataFrame:
    """Follow each ranked product's chain of top better-selling neighbours to its final product.

    Uses pointer jumping: each iteration replaces a product's endpoint with that endpoint's own
    endpoint, doubling the distance covered.
    """
    successors = top_k(
        reports.better_selling_neighbours(products, related),
        1,
        within=["product_asin"],
        order=["salesrank", "asin"],
        rank="place",
    ).select(
        F.col("product_asin").alias("asin"), F.struct("asin", "salesrank").alias("next")
    )
    initial_chains = (
        reports.filter_ranked_products(products)
        .join(successors, "asin", "left")
        .select(
            "asin",
            F.ifnull("next.asin", "asin").alias("end_asin"),
            F.ifnull("next.salesrank", "salesrank").alias("end_salesrank"),
            F.isnotnull("next").cast("int").alias("hops"),
        )
    )
    max_hops = F.max("hops")
    state = stage_with_metrics(initial_chains, longest=max_hops)
    hop_limit = 1
    while state.metrics["longest"] == hop_limit:
        active_chains = state.rows.filter(F.col("hops") == hop_limit).select(
            "asin", F.col("end_asin").alias("via")
        )
        jumps = skew_join(
            active_chains, state.rows.withColumnRenamed("asin", "via"), "via"
        )
        extended_chains = jumps.withColumn("hops", F.col("hops") + hop_limit).drop(
            "via"
        )
        finished_chains = state.rows.filter(F.col("hops") < hop_limit)
        state = state.replaced_by(
            finished_chains.unionByName(extended_chains), longest=max_hops
        )
        hop_limit *= 2
    return state.rows


def two_hop_better_sellers(
    products: DataFrame, related: DataFrame, k: int = 5
) -> DataFrame:
    """For each product, return the top ``k`` products within two hops that outsell it.

    Any top-``k`` result reached through an intermediate product is also among that product's ``k``
    best-selling neighbours. A hub therefore emits only ``k`` rows per edge, and the result is exact.
    """
    ranks = reports.filter_ranked_products(products).select("asin", "salesrank")
    order = ["salesrank", "asin"]
    arcs = reports.to_bidirectional_pairs(related)
    neighbours = skew_join(arcs.distinct(), ranks, "asin")
    one_hop = stage(
        top_k(neighbours, k, within=["product_asin"], order=order, rank="place")
    )
    two_hop = skew_join(
        arcs.withColumnRenamed("asin", "via"),
        one_hop.withColumnRenamed("product_asin", "via"),
        "via",
    )
    paths = union_all(
        [one_hop.withColumn("hops", F.lit(1)), two_hop.withColumn("hops", F.lit(2))]
    )
    candidates = (
        skew_join(paths, ranks.toDF("product_asin", "own_rank"), "product_asin")
        .filter(F.col("salesrank") < F.col("own_rank"))
        .groupBy("product_asin", "asin", "salesrank")
        .agg(F.min("hops").alias("hops"))
    )
    top_candidates = top_k(
        candidates, k, within=["product_asin"], order=order, rank="similar_rank"
    )
    return top_candidates.select(
        "product_asin", "similar_rank", "asin", "salesrank", "hops"
    )
