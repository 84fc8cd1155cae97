"""Category hierarchy queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfloom.jobs import merge, repair
from shelfloom.operators import hierarchy
from shelfloom.queries.common import create_scratch_store
from shelfloom.schema import CATEGORY_HIERARCHY, PRODUCT_CATEGORY
from shelfloom.sources.tables import open_catalog


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the category hierarchy, with each ancestor's distance.

    Each category is its own ancestor at distance 0, so one join covers a whole subtree.
    """
    catalog = open_catalog(spark, data_dir)
    return hierarchy.transitive_closure(catalog.categories, catalog.category_hierarchy)


def category_full_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each category's path from its root to disambiguate categories with the same name.

    Paths are pipe-delimited. Root, depth and path are null for a category in or below a cycle.
    """
    catalog = open_catalog(spark, data_dir)
    return hierarchy.build_full_paths(catalog.categories, catalog.category_hierarchy)


def category_subtree_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean helpfulness of positive reviews over each category's entire subtree.

    Unlike ``top_categories_by_helpfulness``, it covers all descendants and counts each review once.
    """
    catalog = open_catalog(spark, data_dir)
    return hierarchy.subtree_helpfulness(
        catalog.categories,
        catalog.category_hierarchy,
        catalog.product_category,
        catalog.reviews,
    )


def repair_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing links to ancestor categories and return all distinct category links.

    ``distance`` is 0 for an existing link, otherwise the number of edges up from the nearest
    category the product was already linked to.
    """
    store = create_scratch_store(spark)
    merge.link_catalog(data_dir, store, [PRODUCT_CATEGORY, CATEGORY_HIERARCHY])
    added_links = repair.repair_category_links(store)
    all_links = store.published().read(PRODUCT_CATEGORY)
    return all_links.join(added_links, PRODUCT_CATEGORY.columns, "left").fillna(
        0, ["distance"]
    )
