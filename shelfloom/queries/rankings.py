"""Catalog report queries. Product-level reports cover all products unless ``asin`` is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators import reports
from shelfloom.plans.staging import stage
from shelfloom.sources.tables import open_catalog


def helpful_reviews_high(
    spark: SparkSession, data_dir: str, asin: str | None = None
) -> DataFrame:
    """Return a product's five most helpful reviews, breaking ties by higher rating.

    Remaining ties are broken by more votes, then earlier date, then smaller customer id.
    """
    return reports.helpful_reviews(open_catalog(spark, data_dir).reviews, asin)


def helpful_reviews_low(
    spark: SparkSession, data_dir: str, asin: str | None = None
) -> DataFrame:
    """Return a product's five most helpful reviews, breaking ties by lower rating.

    Reviews are not filtered by rating, so the result can match ``helpful_reviews_high``.
    """
    reviews = open_catalog(spark, data_dir).reviews
    return reports.helpful_reviews(reviews, asin, high_rating_first=False)


def better_selling_similar(
    spark: SparkSession, data_dir: str, asin: str | None = None
) -> DataFrame:
    """Return all similar products that outsell a product, best sales rank first.

    Similarity links are treated as undirected. Unranked products have no results.
    """
    catalog = open_catalog(spark, data_dir)
    return reports.better_selling_similar(
        catalog.products, catalog.related_products, asin
    )


def daily_rating_trend(
    spark: SparkSession, data_dir: str, asin: str | None = None
) -> DataFrame:
    """Compute a product's daily review count and mean rating.

    The mean is not cumulative, and days without reviews are omitted.
    """
    return reports.daily_rating_trend(open_catalog(spark, data_dir).reviews, asin)


def top_sellers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best sellers in each product group.

    A lower sales rank is better, and null or 0 means unranked. Ties are broken by smaller ASIN.
    """
    return reports.top_sellers_by_group(open_catalog(spark, data_dir).products)


def top_sellers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best sellers in each category.

    Only direct product-category links are used, and a product can rank in multiple categories.
    """
    catalog = open_catalog(spark, data_dir)
    return reports.top_sellers_by_category(
        catalog.products, catalog.product_category, catalog.categories
    )


def top_products_by_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products whose positive reviews have the highest mean helpful count.

    A positive review has at least three stars. A product needs only one to be ranked.
    """
    catalog = open_catalog(spark, data_dir)
    totals = stage(reports.positive_totals(catalog.reviews))
    return reports.top_products_by_helpfulness(catalog.products, totals)


def top_products_by_helpful_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top ten products by the helpful vote ratio of their positive reviews.

    A product needs at least 50 votes, which keeps small samples from dominating the ranking.
    """
    catalog = open_catalog(spark, data_dir)
    return reports.top_products_by_helpful_share(catalog.products, catalog.reviews)


def top_categories_by_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by positive review helpfulness, including direct children.

    A review counts for a category and again for each child that its product is linked to.
    """
    catalog = open_catalog(spark, data_dir)
    totals = stage(reports.positive_totals(catalog.reviews))
    return reports.top_categories_by_helpfulness(
        totals, catalog.product_category, catalog.categories, catalog.category_hierarchy
    )


def top_reviewers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most reviews in each product group.

    All reviews are counted, regardless of rating. Ties are broken by smaller customer id.
    """
    catalog = open_catalog(spark, data_dir)
    return reports.top_reviewers_by_group(catalog.products, catalog.reviews)
