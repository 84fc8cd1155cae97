"""Mergeable sketches for metrics whose exact computation would fan out the review rows.

Estimates use all rows, without sampling. Only fixed-size sketches are shuffled for each group.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.operators.reports import with_product_group
from shelfloom.plans.joins import skew_join

# HyperLogLog with 2**13 registers has a relative standard error of about 1.15%.
HLL_REGISTER_BITS = 13
# With few groups, pre-merge large sketches in this many buckets so no single task merges them all.
MERGE_BUCKETS = 256


def _customer_sketch() -> Column:
    # The sketch skips empty strings, so ids are hashed first.
    return F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_REGISTER_BITS).alias(
        "customers"
    )


def _approx_distinct_customers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_reviewers")


def reviewers_by_category(reviews: DataFrame, links: DataFrame) -> DataFrame:
    """Estimate the number of distinct reviewers per category.

    One sketch per product is joined to its categories, which avoids joining every review.
    """
    sketches = reviews.groupBy("product_asin").agg(_customer_sketch())
    joined = skew_join(links, sketches, "product_asin")
    return joined.groupBy("category_id").agg(_approx_distinct_customers())


def rolling_reviewers(
    products: DataFrame, reviews: DataFrame, months: int = 12
) -> DataFrame:
    """Estimate distinct reviewers in the trailing ``months``, per group and month with reviews."""
    monthly = (
        with_product_group(reviews, products)
        .groupBy("group_name", F.trunc("review_date", "month").alias("month"))
        .agg(F.count("*").alias("reviews"), _customer_sketch())
    )
    month_reviews = F.sum(F.when(F.col("later") == 0, F.col("reviews"))).alias(
        "month_reviews"
    )
    return (
        monthly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .groupBy("group_name", F.add_months("month", "later").alias("month_start"))
        .agg(month_reviews, _approx_distinct_customers())
        .filter(F.isnotnull("month_reviews"))
    )


def helpful_quantiles(
    products: DataFrame,
    reviews: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of the helpful count per group and rating, within ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("helpful", fractions, ceil(1 / rank_error))
    return (
        with_product_group(reviews, products)
        .groupBy("group_name", "rating")
        .agg(
            F.count("*").alias("review_count"),
            *(
                quantiles[i].alias(f"helpful_p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_reviewers(
    products: DataFrame, reviews: DataFrame, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: customers who wrote more than ``share`` of a group's reviews.

    No customer below half of ``share`` is returned. A frequent-items sketch with ``m`` counters
    has an error of at most ``3.5 / m`` of the row count. It is sized to keep the error below a
    quarter of ``share``, so the threshold can be set at three quarters of ``share``.
    """
    num_counters = ceil(12 / share)
    max_items = ceil(2 / share)
    sketch = F.expr(f"approx_top_k_accumulate(customer_id, {num_counters})")
    merge_sql = f"approx_top_k_combine(sketch, {num_counters})"
    frequent_items = F.expr(f"approx_top_k_estimate({merge_sql}, {max_items})")
    return (
        with_product_group(reviews, products)
        .withColumn("lot", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("group_name", "lot")
        .agg(F.count("*").alias("reviews"), sketch.alias("sketch"))
        .groupBy("group_name")
        .agg(F.sum("reviews").alias("group_reviews"), frequent_items.alias("frequent"))
        .select("group_name", "group_reviews", F.inline("frequent"))
        .filter(F.col("count") >= F.col("group_reviews") * (0.75 * share))
        .select("group_name", "item", "group_reviews", "count")
        .toDF("group_name", "customer_id", "group_reviews", "approx_reviews")
    )
