"""Product similarity based on shared customers, reviews and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.operators.reports import to_bidirectional_pairs
from shelfloom.plans.joins import find_duplicate_candidates
from shelfloom.plans.overlap import (
    PAIR_KEY,
    top_k_partners,
    with_pair_overlap,
    overlapping_pairs,
    with_sizes,
)
from shelfloom.plans.parallel import run_concurrently_ordered
from shelfloom.plans.staging import stage
from shelfloom.schema import RELATED_PRODUCTS, REVIEW_CONTENT_COLUMNS


def _stage_audiences(reviews: DataFrame) -> DataFrame:
    return stage(
        reviews.select("product_asin", "customer_id").toDF("owner", "item").distinct()
    )


def _ordered_pair() -> list[Column]:
    return [
        F.least(*PAIR_KEY).alias("product1_asin"),
        F.greatest(*PAIR_KEY).alias("product2_asin"),
    ]


def _jaccard() -> Column:
    return F.try_divide("shared", F.col("size1") + F.col("size2") - F.col("shared"))


def products_sharing_reviews(reviews: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find product pairs that share identical reviews, such as editions of the same work.

    Most reviews are unique and cannot be shared, so they only count towards a product's set size.
    """
    item = F.struct(*REVIEW_CONTENT_COLUMNS).alias("item")
    candidates = find_duplicate_candidates(reviews, REVIEW_CONTENT_COLUMNS)
    content_counts = stage(
        candidates.groupBy(F.col("product_asin").alias("owner"), item).count()
    )
    duplicate_counts = content_counts.groupBy("owner").agg(
        F.sum(F.col("count") - 1).alias("surplus")
    )
    set_sizes = (
        reviews.groupBy(F.col("product_asin").alias("owner"))
        .count()
        .join(duplicate_counts, "owner")
        .select("owner", F.col("count") - F.col("surplus"))
    )
    pairs = overlapping_pairs(content_counts, min_shared=min_shared).select(
        *PAIR_KEY, "shared"
    )
    return with_sizes(pairs, set_sizes).select(
        *_ordered_pair(),
        F.col("shared").alias("shared_reviews"),
        (F.col("shared") / F.least("size1", "size2")).alias("containment"),
    )


def similar_audiences(
    reviews: DataFrame, min_jaccard: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Find product pairs whose reviewer sets meet the Jaccard similarity threshold.

    Prefix filtering on each product's least active customers has no false negatives. MinHash would
    put all products of one very active customer into the same few buckets.
    """
    pairs = overlapping_pairs(
        _stage_audiences(reviews), min_jaccard=min_jaccard, min_size=min_audience
    )
    return pairs.select(
        *_ordered_pair(),
        F.col("shared").alias("shared_reviewers"),
        _jaccard().alias("jaccard"),
    )


def co_reviewed_products(
    reviews: DataFrame, related: DataFrame, k: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return each product's top ``k`` matches by shared reviewers, flagging related pairs."""
    columns = ["product_asin", "other_rank", "other_asin", "shared_reviewers"]
    top_pairs = top_k_partners(
        _stage_audiences(reviews), k, min_shared=min_shared
    ).toDF(*columns)
    join_key = ["product_asin", "other_asin"]
    related_pairs = (
        to_bidirectional_pairs(related)
        .toDF(*join_key)
        .distinct()
        .withColumn("is_related", F.lit(True))
    )
    flagged = top_pairs.join(related_pairs, join_key, "left").fillna(
        False, ["is_related"]
    )
    return flagged.select(*columns, "is_related")


def related_pair_overlap(
    related: DataFrame, links: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the category and reviewer overlap for each product pair in ``related``."""
    join_key = RELATED_PRODUCTS.columns
    pairs = stage(related.select(*join_key).toDF(*PAIR_KEY).distinct())

    def compute_overlap(
        members: DataFrame, count_alias: str, jaccard_alias: str
    ) -> DataFrame:
        overlap = with_pair_overlap(pairs, members)
        return overlap.select(*PAIR_KEY, "shared", _jaccard()).toDF(
            *join_key, count_alias, jaccard_alias
        )

    product_categories = (
        links.select("product_asin", "category_id").toDF("owner", "item").distinct()
    )
    by_category, by_customer = run_concurrently_ordered(
        related.sparkSession,
        lambda: compute_overlap(
            stage(product_categories), "shared_categories", "category_jaccard"
        ),
        lambda: compute_overlap(
            _stage_audiences(reviews), "shared_reviewers", "reviewer_jaccard"
        ),
    )
    metrics = [
        "shared_categories",
        "shared_reviewers",
        "category_jaccard",
        "reviewer_jaccard",
    ]
    return (
        related.join(by_category, join_key)
        .join(by_customer, join_key)
        .select(*join_key, *metrics)
    )
