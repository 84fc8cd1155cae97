"""Category hierarchies of any depth. A category has at most one parent; cycles are tolerated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.numbers import rounded_ratio
from shelfloom.operators.reports import positive_totals
from shelfloom.plans.joins import skew_join
from shelfloom.plans.staging import stage_with_metrics

_CLOSURE_KEY = ["ancestor_id", "descendant_id"]


def transitive_closure(categories: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return all ancestor-descendant pairs, including self-pairs, with their minimum ``distance``.

    Each iteration doubles the distance covered, so a depth of n takes about log2(n) iterations.
    """
    ids = categories.select("category_id")
    self_pairs = ids.select("category_id", "category_id", F.lit(0))
    all_edges = hierarchy.select("parent_category_id", "child_category_id", F.lit(1))
    edges = all_edges.filter(F.col("parent_category_id") != F.col("child_category_id"))
    max_distance = F.max("distance")
    closure = stage_with_metrics(
        self_pairs.union(edges).toDF(*_CLOSURE_KEY, "distance"), longest=max_distance
    )
    hop_limit = 1
    while closure.metrics["longest"] == hop_limit:
        frontier = closure.rows.filter(F.col("distance") == hop_limit).select(
            "descendant_id", F.col("ancestor_id").alias("via")
        )
        extensions = closure.rows.filter(F.col("distance") > 0).select(
            F.col("descendant_id").alias("via"),
            "ancestor_id",
            (F.col("distance") + hop_limit).alias("distance"),
        )
        paths = closure.rows.unionByName(
            skew_join(frontier, extensions, "via").drop("via")
        )
        shortest_paths = paths.groupBy(*_CLOSURE_KEY).agg(
            F.min("distance").alias("distance")
        )
        closure = closure.replaced_by(shortest_paths, longest=max_distance)
        hop_limit *= 2
    pairs = closure.rows
    for key_col in _CLOSURE_KEY:
        pairs = skew_join(pairs, ids.toDF(key_col), key_col, "left_semi")
    return pairs.select(*_CLOSURE_KEY, "distance")


def build_full_paths(categories: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return each category's root, depth and full name path; all are null if it has no root."""
    children = hierarchy.select(
        F.col("child_category_id").alias("category_id"), F.lit(True).alias("has_parent")
    )
    ancestors = categories.join(children, "category_id", "left").select(
        F.col("category_id").alias("ancestor_id"), "category_name", "has_parent"
    )
    path_segments = F.sort_array(
        F.collect_list(F.struct("distance", "category_name")), asc=False
    )
    rooted_paths = (
        skew_join(transitive_closure(categories, hierarchy), ancestors, "ancestor_id")
        .groupBy(F.col("descendant_id").alias("category_id"))
        .agg(
            F.max(F.when(F.isnull("has_parent"), F.col("ancestor_id"))).alias(
                "root_category_id"
            ),
            F.count("*").cast("int").alias("depth"),
            F.array_join(path_segments["category_name"], "|").alias("full_path"),
        )
        .filter(F.isnotnull("root_category_id"))
    )
    parents = hierarchy.select(
        F.col("parent_category_id").alias("category_id"), F.lit(False).alias("is_leaf")
    )
    return (
        categories.select("category_id")
        .join(rooted_paths, "category_id", "left")
        .join(parents.distinct(), "category_id", "left")
        .fillna(True, ["is_leaf"])
    )


def find_missing_links(hierarchy: DataFrame, links: DataFrame) -> DataFrame:
    """Return implied ancestor links missing from ``links``, with ``distance`` to the nearest link.

    Ancestors are expanded only where a parent link is missing, so complete paths cost one lookup.
    """
    join_keys = ["product_asin", "category_id"]
    parents = hierarchy.withColumnRenamed("child_category_id", "category_id")
    parent_links = skew_join(links, parents, "category_id").select(
        "product_asin", "parent_category_id"
    )
    missing_parent_links = parent_links.toDF(*join_keys).join(
        links, join_keys, "left_anti"
    )
    parent_ids = hierarchy.select(
        F.col("parent_category_id").alias("category_id")
    ).distinct()
    ancestors = transitive_closure(parent_ids, hierarchy).withColumnRenamed(
        "descendant_id", "category_id"
    )
    return (
        skew_join(missing_parent_links, ancestors, "category_id")
        .groupBy("product_asin", F.col("ancestor_id").alias("category_id"))
        .agg((F.min("distance") + 1).alias("distance"))
        .join(links, join_keys, "left_anti")
    )


def subtree_products(
    categories: DataFrame, hierarchy: DataFrame, links: DataFrame
) -> DataFrame:
    """Return distinct product-category pairs for the linked categories and all their ancestors."""
    ancestors = transitive_closure(categories, hierarchy).withColumnRenamed(
        "descendant_id", "category_id"
    )
    ancestor_links = skew_join(links, ancestors, "category_id")
    return ancestor_links.select(
        "product_asin", F.col("ancestor_id").alias("category_id")
    ).distinct()


def subtree_helpfulness(
    categories: DataFrame, hierarchy: DataFrame, links: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the mean helpful count of positive reviews over each category's subtree.

    A product counts once per category, even if it has several links within that subtree.
    """
    subtree_links = subtree_products(categories, hierarchy, links)
    totals = (
        skew_join(subtree_links, positive_totals(reviews), "product_asin", "left")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("positive_reviews").alias("positive_reviews"),
            rounded_ratio(F.sum("helpful_sum"), F.sum("positive_reviews")).alias(
                "avg_helpful"
            ),
        )
    )
    all_categories = categories.select("category_id").join(
        totals, "category_id", "left"
    )
    return all_categories.fillna(0, ["product_count", "positive_reviews"])
