"""Catalog reports.

Product reports run for a single ``asin`` or, if it is omitted, for all products in one job. Every
sort is a total ordering, so results do not depend on partitioning. Reviews are aggregated per
product before being joined to other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.numbers import rounded_ratio
from shelfloom.plans.joins import lookup_join, skew_join
from shelfloom.plans.ordering import number_rows, top_k
from shelfloom.plans.tasks import Tasks

# A review with at least this rating is positive.
POSITIVE_RATING = 3

REVIEW_LIST_COLUMNS = ["rating", "helpful", "votes", "customer_id", "review_date"]


def _filter_by_product(df: DataFrame, asin: str | None) -> DataFrame:
    return df if asin is None else df.filter(F.col("product_asin") == asin)


def filter_ranked_products(products: DataFrame) -> DataFrame:
    """Return products that have a sales rank; null and 0 both mean unranked."""
    return products.filter(F.col("salesrank") > 0)


def to_bidirectional_pairs(related: DataFrame) -> DataFrame:
    """Return each related pair in both directions, as ``product_asin`` and neighbour ``asin``."""
    directions = [
        ("product1_asin", "product2_asin"),
        ("product2_asin", "product1_asin"),
    ]
    edges = [
        F.struct(F.col(a).alias("product_asin"), F.col(b).alias("asin"))
        for a, b in directions
    ]
    return related.select(F.inline(F.array(*edges)))


def with_product_group(
    reviews: DataFrame, products: DataFrame, tasks: Tasks = Tasks(1)
) -> DataFrame:
    """Add the product's ``group_name`` by joining on ``product_asin``."""
    groups = products.select(F.col("asin").alias("product_asin"), "group_name")
    return lookup_join(reviews, groups, "product_asin", tasks)


def helpful_review_order(high_rating_first: bool = True) -> list[Column]:
    """Return the sort order for ranking reviews by helpfulness. Rating only breaks ties."""
    rating = F.desc("rating") if high_rating_first else F.asc("rating")
    return [
        F.desc("helpful"),
        rating,
        F.desc("votes"),
        F.asc("review_date"),
        F.asc("customer_id"),
    ]


def helpful_reviews(
    reviews: DataFrame,
    asin: str | None = None,
    *,
    high_rating_first: bool = True,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` most helpful reviews per product, regardless of rating."""
    top_reviews = top_k(
        _filter_by_product(reviews, asin),
        k,
        within=["product_asin"],
        order=helpful_review_order(high_rating_first),
        rank="review_rank",
    )
    return top_reviews.select("product_asin", "review_rank", *REVIEW_LIST_COLUMNS)


def better_selling_neighbours(products: DataFrame, related: DataFrame) -> DataFrame:
    """Return the ASIN and sales rank of the neighbours that outsell each ``product_asin``."""
    own_ranks = (
        filter_ranked_products(products)
        .select("asin", "salesrank")
        .toDF("product_asin", "own_rank")
    )
    other_ranks = filter_ranked_products(products).select("asin", "salesrank")
    pairs = skew_join(
        skew_join(to_bidirectional_pairs(related), own_ranks, "product_asin"),
        other_ranks,
        "asin",
    )
    return pairs.filter(F.col("salesrank") < F.col("own_rank")).drop("own_rank")


def better_selling_similar(
    products: DataFrame, related: DataFrame, asin: str | None = None
) -> DataFrame:
    """Rank all similar products that outsell a product, best first, in either link direction."""
    if asin is not None:
        related = related.filter(
            (F.col("product1_asin") == asin) | (F.col("product2_asin") == asin)
        )
    better_sellers = _filter_by_product(
        better_selling_neighbours(products, related), asin
    ).distinct()
    ranked = number_rows(
        better_sellers,
        "similar_rank",
        within=["product_asin"],
        order=["salesrank", "asin"],
    )
    with_titles = skew_join(ranked, products.select("asin", "title"), "asin")
    return with_titles.select(
        "product_asin", "similar_rank", "asin", "title", "salesrank"
    )


def daily_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate ``review_count`` and ``rating_sum`` per product and day."""
    return reviews.groupBy("product_asin", "review_date").agg(
        F.count("*").alias("review_count"), F.sum("rating").alias("rating_sum")
    )


def daily_rating_trend(reviews: DataFrame, asin: str | None = None) -> DataFrame:
    """Return the review count and mean rating per product for each day with reviews."""
    avg_rating = rounded_ratio("rating_sum", "review_count").alias("avg_rating")
    daily = daily_totals(_filter_by_product(reviews, asin))
    return daily.select("product_asin", "review_date", "review_count", avg_rating)


def top_sellers(products: DataFrame, k: int = 10) -> DataFrame:
    """Return each group's ``k`` best-selling product rows, with ``rank_in_group`` added."""
    order = ["salesrank", "asin"]
    return top_k(
        filter_ranked_products(products),
        k,
        within=["group_name"],
        order=order,
        rank="rank_in_group",
    )


def top_sellers_by_group(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best-selling titles in each product group."""
    return top_sellers(products, k).select(
        "group_name", "rank_in_group", "title", "salesrank"
    )


def top_sellers_by_category(
    products: DataFrame, links: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` best sellers per category. Titles are joined after the top-k filter."""
    ranks = filter_ranked_products(products).select("asin", "salesrank")
    category_products = skew_join(
        links.withColumnRenamed("product_asin", "asin"), ranks, "asin"
    )
    order = ["salesrank", "asin"]
    top_products = top_k(
        category_products,
        k,
        within=["category_id"],
        order=order,
        rank="rank_in_category",
    )
    with_categories = top_products.join(categories, "category_id")
    return skew_join(with_categories, products.select("asin", "title"), "asin").select(
        "category_id", "category_name", "rank_in_category", "asin", "title", "salesrank"
    )


def positive_totals(reviews: DataFrame, min_rating: int = POSITIVE_RATING) -> DataFrame:
    """Return the number of ``positive_reviews`` and their ``helpful_sum`` per product."""
    return (
        reviews.filter(F.col("rating") >= min_rating)
        .groupBy("product_asin")
        .agg(
            F.count("*").alias("positive_reviews"),
            F.sum("helpful").alias("helpful_sum"),
        )
    )


def top_products_by_helpfulness(
    products: DataFrame, totals: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by mean helpful count, given staged ``positive_totals``."""
    totals = totals.withColumnRenamed("product_asin", "asin")
    avg_helpful = rounded_ratio("helpful_sum", "positive_reviews").alias("avg_helpful")
    titles = products.select("asin", "title")
    with_titles = lookup_join(titles, totals, "asin", Tasks.of_join(titles, totals))
    scored = with_titles.select("asin", "title", avg_helpful, "positive_reviews")
    return scored.orderBy(F.desc("avg_helpful"), "asin").limit(k)


def top_products_by_helpful_share(
    products: DataFrame, reviews: DataFrame, k: int = 10, min_votes: int = 50
) -> DataFrame:
    """Return each group's top ``k`` products by share of helpful votes on positive reviews.

    Reviews with more helpful votes than total votes are excluded as invalid.
    """
    has_valid_votes = F.col("helpful").between(0, F.col("votes"))
    shares = (
        reviews.filter((F.col("rating") >= POSITIVE_RATING) & has_valid_votes)
        .groupBy(F.col("product_asin").alias("asin"))
        .agg(F.sum("votes").alias("votes_sum"), F.sum("helpful").alias("helpful_sum"))
        .filter(F.col("votes_sum") >= min_votes)
        .withColumn(
            "helpful_share", rounded_ratio("helpful_sum", "votes_sum", places=4)
        )
    )
    order = [F.desc("helpful_share"), F.desc("votes_sum"), "asin"]
    with_groups = shares.join(products, "asin")
    return top_k(
        with_groups, k, within=["group_name"], order=order, rank="rank_in_group"
    ).select(
        "group_name",
        "rank_in_group",
        "asin",
        "votes_sum",
        "helpful_sum",
        "helpful_share",
    )


def pooled_category_totals(
    totals: DataFrame, links: DataFrame, hierarchy: DataFrame, tasks: Tasks = Tasks(1)
) -> DataFrame:
    """Sum ``positive_totals`` over the products of each category and its direct children.

    Products are linked to every node of their paths, so a review usually counts for a category
    and again for one of its children. ``hierarchy.subtree_helpfulness`` counts each review once.
    """
    sums = [F.sum(name).alias(name) for name in ("positive_reviews", "helpful_sum")]
    joined = lookup_join(links, totals, "product_asin", tasks)
    category_totals = joined.groupBy("category_id").agg(*sums)
    parents = hierarchy.withColumnRenamed("child_category_id", "category_id")
    self_and_parent = F.explode(F.array("category_id", "parent_category_id"))
    return (
        category_totals.join(parents, "category_id", "left")
        .withColumn("category_id", self_and_parent)
        .filter(F.isnotnull("category_id"))
        .groupBy("category_id")
        .agg(*sums)
        .withColumnRenamed("positive_reviews", "pooled_reviews")
    )


def top_categories_by_helpfulness(
    totals: DataFrame,
    links: DataFrame,
    categories: DataFrame,
    hierarchy: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` categories sorted by pooled mean helpfulness from staged ``totals``."""
    return (
        pooled_category_totals(totals, links, hierarchy, Tasks.of_join(links, totals))
        .join(categories, "category_id")
        .withColumn("avg_helpful", rounded_ratio("helpful_sum", "pooled_reviews"))
        .orderBy(F.desc("avg_helpful"), "category_source_id")
        .limit(k)
        .select("category_name", "avg_helpful", "pooled_reviews")
    )


def top_customers_by_review_count(
    counts: DataFrame, within: list[str], k: int
) -> DataFrame:
    """Return the top ``k`` customers by ``review_count`` in each group of ``counts``."""
    order = [F.desc("review_count"), "customer_id"]
    top_customers = top_k(counts, k, within=within, order=order, rank="rank_in_group")
    return top_customers.select(*within, "rank_in_group", "customer_id", "review_count")


def top_reviewers_by_group(
    products: DataFrame, reviews: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` customers with the most reviews in each product group."""
    agg_tasks = Tasks.of(reviews)
    join_tasks = Tasks.of_join(reviews, products)
    with_groups = with_product_group(
        reviews.select("product_asin", "customer_id"), products, join_tasks
    )
    counts = agg_tasks.sums(
        with_groups, "customer_id", "group_name", review_count=F.lit(1)
    )
    return top_customers_by_review_count(counts, ["group_name"], k)
