"""Queries for exact and approximate review statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfloom.jobs.summaries import refresh_review_summary
from shelfloom.operators import feeds, review_analytics, sketches
from shelfloom.queries.common import create_scratch_store
from shelfloom.schema import PRODUCT_FEED, REVIEW_FEED
from shelfloom.sources.tables import open_catalog, read_table


def running_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cumulative and 30-day rolling mean rating for every day with reviews.

    Both means are taken over individual reviews, not daily means, and include the current day.
    """
    return review_analytics.running_rating_trend(open_catalog(spark, data_dir).reviews)


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each product's daily review count.

    A burst has at least five reviews and ten times the daily mean of the preceding 30 days.
    Comparing the burst and baseline mean ratings shows whether it raised or lowered the rating.
    """
    return review_analytics.review_bursts(open_catalog(spark, data_dir).reviews)


def salesrank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sales rank changes between consecutive crawl dates in the feed.

    Each change is joined to the valid feed reviews from its start date (inclusive) to its end date
    (exclusive).
    """
    product_feed, review_feed = (
        read_table(spark, data_dir, feed) for feed in (PRODUCT_FEED, REVIEW_FEED)
    )
    return feeds.compute_salesrank_changes(product_feed, review_feed)


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review count, reviewer count and mean rating by group and year, with all subtotals.

    ``grain`` identifies the aggregation level. Distinct customer and product counts are exact at
    every level.
    """
    catalog = open_catalog(spark, data_dir)
    return review_analytics.rating_rollup(catalog.products, catalog.reviews)


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the review summary table, with one row per product.

    The summary is precomputed so that product pages need not scan the reviews. It is derived from
    the stored reviews, links and pairs rather than the declared counts.
    """
    return refresh_review_summary(
        create_scratch_store(spark), open_catalog(spark, data_dir)
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's activity, mean rating and main product group.

    The catalog has no customer table; this derives one from the reviews.
    """
    catalog = open_catalog(spark, data_dir)
    return review_analytics.customer_profiles(catalog.products, catalog.reviews)


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reviews, which the load keeps and every report double-counts.

    Returns one row per duplicate, treating the lowest id in each group as the original. The
    duplicates can be removed without losing information.
    """
    return review_analytics.duplicate_reviews(open_catalog(spark, data_dir).reviews)


def approx_reviewers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per category.

    HyperLogLog sketches keep the error within a few percent without joining reviews to categories.
    """
    catalog = open_catalog(spark, data_dir)
    return sketches.reviewers_by_category(catalog.reviews, catalog.product_category)


def approx_rolling_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per group and month over a trailing 12-month window.

    Twelve monthly HyperLogLog sketches are merged for each row; the review count is exact.
    """
    catalog = open_catalog(spark, data_dir)
    return sketches.rolling_reviewers(catalog.products, catalog.reviews)


def approx_helpful_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of helpful counts per group and rating.

    Helpful counts have a long-tailed distribution that the mean does not capture.
    """
    catalog = open_catalog(spark, data_dir)
    return sketches.helpful_quantiles(catalog.products, catalog.reviews)


def approx_heavy_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who wrote over 0.1% of a group's reviews, with estimated counts.

    There are no false negatives, and customers below half that threshold are never reported.
    """
    catalog = open_catalog(spark, data_dir)
    return sketches.heavy_reviewers(catalog.products, catalog.reviews)


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first review.

    ``retention`` is the active share of the cohort, and ``remaining_customers`` counts those who
    review in that month or any later one.
    """
    return review_analytics.reviewer_retention(open_catalog(spark, data_dir).reviews)
