"""Review aggregations by time, product and customer.

Every window here runs over one row per calendar day, so its size does not grow with the number of
reviews that a product or customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfloom.functions.numbers import rounded_ratio
from shelfloom.operators.reports import (
    POSITIVE_RATING,
    daily_totals,
    with_product_group,
)
from shelfloom.plans.joins import find_duplicate_candidates, skew_join, union_all
from shelfloom.plans.staging import stage
from shelfloom.plans.tasks import Tasks
from shelfloom.schema import REVIEW_CONTENT_COLUMNS, Catalog


def _product_day_window(start: int, end: int) -> WindowSpec:
    window = Window.partitionBy("product_asin").orderBy(F.unix_date("review_date"))
    return window.rangeBetween(start, end)


def _window_totals(prefix: str, window: WindowSpec) -> dict[str, Column]:
    return {
        f"{prefix}_count": F.sum("review_count").over(window),
        f"{prefix}_sum": F.sum("rating_sum").over(window),
    }


def running_rating_trend(reviews: DataFrame, recent_days: int = 30) -> DataFrame:
    """Return cumulative and rolling ``recent_days`` mean ratings per product and review date."""
    window_columns = {
        **_window_totals("total", _product_day_window(Window.unboundedPreceding, 0)),
        **_window_totals("recent", _product_day_window(1 - recent_days, 0)),
    }
    return (
        daily_totals(reviews)
        .withColumns(window_columns)
        .select(
            "product_asin",
            "review_date",
            "total_count",
            rounded_ratio("total_sum", "total_count").alias("total_avg"),
            "recent_count",
            rounded_ratio("recent_sum", "recent_count").alias("recent_avg"),
        )
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 10, prior_days: int = 30
) -> DataFrame:
    """Find days when a product's review count reaches ``factor`` times its ``prior_days`` mean."""
    day_count = F.col("review_count")
    prior_count = F.zeroifnull("prior_count")
    return (
        daily_totals(reviews)
        .withColumns(_window_totals("prior", _product_day_window(-prior_days, -1)))
        .filter(
            (day_count >= min_reviews)
            & (day_count * prior_days >= prior_count * factor)
        )
        .select(
            "product_asin",
            "review_date",
            day_count.alias("day_count"),
            prior_count.alias("prior_count"),
            rounded_ratio("rating_sum", day_count).alias("day_avg"),
            rounded_ratio("prior_sum", prior_count).alias("prior_avg"),
        )
    )


def rating_rollup(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review, customer and product counts and mean rating by group and year.

    Subtotals are included. The two distinct counts are computed separately, each from rows that are
    pre-aggregated and partitioned by the counted key, so subtotals need no shuffle. A single cube
    over the reviews would make Spark expand every review into twelve rows.
    """
    dimensions = ["group_name", "review_year"]
    tasks = Tasks.of(reviews)
    year = F.year("review_date").alias("review_year")
    with_year = reviews.select("product_asin", "customer_id", "rating", year)
    with_groups = with_product_group(
        with_year, products, Tasks.of_join(reviews, products)
    )
    level = F.col("level")
    masked_dimensions = {
        "group_name": F.when(level < 2, F.col("group_name")),
        "review_year": F.when(level % 2 == 0, F.col("review_year")),
    }

    def aggregate_grouping_sets(
        key: str, count_alias: str, **measures: Column
    ) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in measures]
        return (
            tasks.sums(with_groups, key, *dimensions, **measures)
            .withColumn("level", F.explode(F.lit([0, 1, 2, 3])))
            .withColumns(masked_dimensions)
            .groupBy(key, "level", *dimensions)
            .agg(*sums)
            .groupBy("level", *dimensions)
            .agg(F.count(key).alias(count_alias), *sums)
        )

    review_measures = {"review_count": F.lit(1), "rating_sum": F.col("rating")}
    product_stats = aggregate_grouping_sets(
        "product_asin", "product_count", **review_measures
    )
    reviewer_stats = aggregate_grouping_sets(
        "customer_id", "reviewer_count", reviews=F.lit(1)
    ).drop("reviews")
    count_columns = ["review_count", "reviewer_count", "product_count"]
    merged = (
        union_all([product_stats, reviewer_stats])
        .groupBy("level", *dimensions)
        .agg(*(F.sum(name).alias(name) for name in (*count_columns, "rating_sum")))
    )
    grain = F.lit(["group_year", "group", "year", "total"])[F.col("level").cast("int")]
    avg_rating = rounded_ratio("rating_sum", "review_count")
    return merged.select(
        grain.alias("grain"),
        *dimensions,
        *count_columns,
        avg_rating.alias("avg_rating"),
    )


def product_review_summary(catalog: Catalog) -> DataFrame:
    """Return one row per product with metrics on its stored reviews, categories and neighbours."""
    product_key = F.col("product_asin").alias("asin")
    review_stats = catalog.reviews.groupBy(product_key).agg(
        F.count("*").alias("review_count"),
        F.count_if(F.col("rating") >= POSITIVE_RATING).alias("positive_reviews"),
        F.sum("helpful").alias("helpful_sum"),
        F.sum("votes").alias("votes_sum"),
        rounded_ratio(F.sum("rating"), F.count("*")).alias("avg_rating"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )
    reviewer_counts = catalog.reviews.groupBy(product_key).agg(
        F.count_distinct("customer_id").alias("reviewer_count")
    )
    category_counts = catalog.product_category.groupBy(product_key).agg(
        F.count("*").alias("category_count")
    )
    endpoints = F.explode(
        F.array("product1_asin", F.nullif("product2_asin", "product1_asin"))
    )
    neighbour_counts = (
        catalog.related_products.select(endpoints.alias("asin"))
        .groupBy("asin")
        .agg(F.count("*").alias("neighbour_count"))
    )
    summary = catalog.products.select("asin")
    for stats in (review_stats, reviewer_counts, category_counts, neighbour_counts):
        summary = summary.join(stats, "asin", "left")
    return summary.fillna(
        0, [name for name, dtype in summary.dtypes if dtype == "bigint"]
    )


def customer_profiles(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each customer's activity, mean rating, longest review gap and main product group."""
    daily = reviews.groupBy("customer_id", "review_date").agg(
        F.count("*").alias("reviews"),
        F.sum("rating").alias("ratings"),
        F.sum("helpful").alias("helpful"),
    )
    prev_date = F.lag("review_date").over(
        Window.partitionBy("customer_id").orderBy("review_date")
    )
    activity = (
        daily.withColumn("gap", F.datediff("review_date", prev_date))
        .groupBy("customer_id")
        .agg(
            F.sum("reviews").alias("review_count"),
            rounded_ratio(F.sum("ratings"), F.sum("reviews")).alias("avg_rating"),
            F.sum("helpful").alias("helpful_sum"),
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    per_product = reviews.groupBy("customer_id", "product_asin").count()
    groups = products.select("asin", "group_name").toDF("product_asin", "group_name")
    per_group = (
        skew_join(per_product, groups, "product_asin", "left")
        .groupBy("customer_id", "group_name")
        .agg(F.count("*").alias("products"), F.sum("count").alias("reviews"))
    )
    sort_key = F.when(
        F.isnotnull("group_name"), F.struct(-F.col("reviews"), "group_name")
    )
    product_stats = per_group.groupBy("customer_id").agg(
        F.sum("products").alias("product_count"),
        F.min_by("group_name", sort_key).alias("main_group"),
    )
    return activity.join(product_stats, "customer_id").select(
        "customer_id",
        "review_count",
        "product_count",
        "avg_rating",
        "helpful_sum",
        "first_review",
        "last_review",
        "longest_gap_days",
        "main_group",
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return duplicate reviews (identical except for id), taking the lowest id as the original."""
    dedup_key = ["product_asin", *REVIEW_CONTENT_COLUMNS]
    candidates = stage(find_duplicate_candidates(reviews, dedup_key))
    duplicate_groups = (
        candidates.groupBy(*dedup_key)
        .agg(
            F.min("review_id").alias("original_review_id"), F.count("*").alias("copies")
        )
        .filter(F.col("copies") > 1)
    )
    return (
        skew_join(candidates, duplicate_groups, dedup_key)
        .filter(F.col("review_id") != F.col("original_review_id"))
        .select("review_id", "product_asin", "original_review_id", "copies")
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of customers with the same first review month.

    ``active_customers`` reviewed in that month, and ``remaining_customers`` in that month or later.
    Months in which a cohort has no active customers are omitted.
    """
    month = F.col("month")
    customer_window = Window.partitionBy("customer_id")
    activity = reviews.groupBy(
        "customer_id", F.trunc("review_date", "month").alias("month")
    ).count()
    month_bounds = {
        "cohort_month": F.min(month).over(customer_window),
        "last": F.max(month).over(customer_window),
    }
    monthly = (
        activity.withColumns(month_bounds)
        .groupBy("cohort_month", month)
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(month == F.col("last")).alias("leaving"),
            F.sum("count").alias("review_count"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    cohort_size = F.sum("leaving").over(cohort_window)
    return monthly.select(
        "cohort_month",
        F.months_between(month, "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        F.sum("leaving")
        .over(cohort_window.orderBy(month.desc()))
        .alias("remaining_customers"),
        "review_count",
        (F.col("active_customers") / cohort_size).alias("retention"),
    )
