"""Product graph and similarity queries based on related pairs, shared reviews and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfloom.jobs.summaries import PRODUCT_WORKS, WORK_REVIEWS, refresh_works
from shelfloom.operators import associations, editions, graph, similarity
from shelfloom.queries.common import create_scratch_store
from shelfloom.schema import Catalog
from shelfloom.sources.tables import open_catalog


def _build_graph(catalog: Catalog) -> graph.SimilarityGraph:
    return graph.SimilarityGraph.build(catalog.products, catalog.related_products)


def related_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the similarity graph.

    Returns one row per product, with its component's smallest ASIN and size.
    """
    return graph.components(_build_graph(open_catalog(spark, data_dir)))


def related_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of similar products using ten iterations of label propagation.

    This splits the giant component into clusters small enough to browse.
    """
    return graph.detect_communities(_build_graph(open_catalog(spark, data_dir)))


def related_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the similarity graph.

    Uses a damping factor of 0.85. Scores are scaled to a mean of 1 and accurate to within 0.05%.
    """
    return graph.pagerank(_build_graph(open_catalog(spark, data_dir)))


def related_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's local clustering coefficient.

    ``clustering`` is the fraction of its neighbour pairs that are connected, or null if it has
    fewer than two neighbours.
    """
    return graph.triangles(_build_graph(open_catalog(spark, data_dir)))


def hops_to_top_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each product to the nearest top seller.

    Targets are the ten best sellers of every group. Both columns are null if none is reachable.
    """
    catalog = open_catalog(spark, data_dir)
    return graph.hops_to_top_seller(_build_graph(catalog), catalog.products)


def better_seller_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product reached by repeatedly following the best-selling neighbour.

    Each step must improve the sales rank, so every ranked product ends at a local best seller.
    """
    catalog = open_catalog(spark, data_dir)
    return graph.better_seller_chain(catalog.products, catalog.related_products)


def two_hop_better_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five better-selling products within two hops of each product.

    This finds alternatives for products with no better-selling direct neighbour.
    """
    catalog = open_catalog(spark, data_dir)
    return graph.two_hop_better_sellers(catalog.products, catalog.related_products)


def products_sharing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that share at least three reviews, indicating editions of the same work.

    ``containment`` is the fraction of reviews shared, relative to the product with fewer reviews.
    """
    return similarity.products_sharing_reviews(open_catalog(spark, data_dir).reviews)


def consolidate_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editions into works, deduplicate their reviews and return each product with its work.

    Two products are editions if they share at least three reviews that make up at least half of
    either one's reviews. Matches are transitive. A work is named after its best-selling edition.
    """
    snapshot = refresh_works(create_scratch_store(spark), open_catalog(spark, data_dir))
    return editions.compute_work_stats(
        snapshot.read(PRODUCT_WORKS), snapshot.read(WORK_REVIEWS)
    )


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-reviewed products by number of shared customers.

    Requires at least three shared customers. A false ``is_related`` may indicate a missing link.
    """
    catalog = open_catalog(spark, data_dir)
    return similarity.co_reviewed_products(catalog.reviews, catalog.related_products)


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs reviewed by mostly the same customers.

    Requires at least five customers per product and a Jaccard similarity of at least 0.5.
    Candidate pruning introduces no false negatives.
    """
    return similarity.similar_audiences(open_catalog(spark, data_dir).reviews)


def related_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category and customer overlap of each related pair.

    Low Jaccard similarities indicate links that no other catalog data supports.
    """
    catalog = open_catalog(spark, data_dir)
    return similarity.related_pair_overlap(
        catalog.related_products, catalog.product_category, catalog.reviews
    )


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from product itemsets reviewed by at least ten customers.

    Itemsets have no size limit. Each yields one rule per item, with support, confidence and lift.
    """
    return associations.association_rules(open_catalog(spark, data_dir).reviews)
