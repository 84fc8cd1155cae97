"""Worklist for the next crawl: products that are referenced but not provided by any source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.operators import feeds
from shelfloom.plans.joins import skew_join, union_all
from shelfloom.plans.staging import stage, stage_with_metrics
from shelfloom.schema import MAX_CODE_LENGTH


def find_missing_products(
    products: DataFrame,
    validated_records: DataFrame,
    product_feed: DataFrame,
    review_feed: DataFrame,
    category_feed: DataFrame,
) -> DataFrame:
    """Return ``asin, listed_by, feed_reviews, feed_categories, was_crawled`` per missing product.

    An ASIN of valid length is missing if it matches neither a stored product nor a *loadable*
    record, i.e. a dump or feed record that passes validation. The counts are the loadable products
    that list it as similar, its feed reviews, and its distinct feed categories.
    ``was_crawled`` is true if a record exists for the ASIN but is rejected on load.
    """
    sources = (validated_records, F.col("sound")), (
        product_feed,
        feeds.product_rejection_reason().isNull(),
    )
    records = stage(
        union_all(
            df.select("asin", "similar_asins", is_valid.alias("loads"))
            for df, is_valid in sources
        )
    )
    available_asins = products.select("asin").union(
        records.filter("loads").select("asin")
    )
    known_asins = stage_with_metrics(available_asins.distinct())
    references = {
        "listed_by": records.filter("loads").select(F.explode("similar_asins"), "asin"),
        "feed_reviews": review_feed.select("product_asin", "feed_seq"),
        "feed_categories": category_feed.select("product_asin", "category_source_id"),
    }
    all_references = union_all(
        df.toDF("asin", "by").select(
            "asin", F.col("by").cast("string"), F.lit(kind).alias("as")
        )
        for kind, df in references.items()
    ).filter(F.length("asin").between(1, MAX_CODE_LENGTH))
    unmatched = skew_join(
        all_references, known_asins.as_lookup(), "asin", "left_anti"
    ).distinct()
    counts = (F.count_if(F.col("as") == kind).alias(kind) for kind in references)
    rejected = (
        records.filter("NOT loads")
        .select("asin", F.lit(True).alias("was_crawled"))
        .distinct()
    )
    return (
        unmatched.groupBy("asin")
        .agg(*counts)
        .join(rejected, "asin", "left")
        .fillna(False)
    )
