"""Entity resolution for editions: products that share the same reviews belong to one work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.numbers import rounded_ratio
from shelfloom.plans.components import connected_components
from shelfloom.plans.joins import find_duplicate_candidates, skew_join
from shelfloom.plans.overlap import PAIR_KEY, containment_links, set_digest, set_sizes
from shelfloom.plans.staging import stage
from shelfloom.plans.tasks import Tasks
from shelfloom.schema import REVIEW_CONTENT_COLUMNS


def map_products_to_works(
    products: DataFrame,
    reviews: DataFrame,
    min_shared: int = 3,
    min_containment: float = 0.5,
) -> DataFrame:
    """Return ``asin, work_asin`` for every product, identifying each work by its best seller.

    Two products match if they share at least ``min_shared`` distinct reviews, covering at least
    ``min_containment`` of the smaller review set. A work is a connected component of matches.
    """
    tasks = Tasks.of(reviews)
    asins = tasks.lookup(products.select("asin").toDF("product_asin"))
    known_product_reviews = skew_join(reviews, asins, "product_asin", "semi")
    matches = _find_edition_matches(
        known_product_reviews, tasks, min_shared, min_containment
    )
    components = connected_components(matches).toDF("asin", "root")
    rank = F.when(F.col("salesrank") > 0, F.col("salesrank"))
    rank_sort_key = F.min(F.struct(rank.isNull(), rank, "asin")).alias("standing")
    editions = (
        products.groupBy("asin").agg(rank_sort_key).join(components, "asin", "left")
    )
    editions = stage(editions.withColumn("root", F.ifnull("root", "asin")))
    works = editions.groupBy("root").agg(F.min("standing").asin.alias("work_asin"))
    return skew_join(editions, works, "root").select("asin", "work_asin")


def deduplicate_work_reviews(works: DataFrame, reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by content within each ``work_asin``."""
    tasks = Tasks.of(reviews)
    columns = ["work_asin", *REVIEW_CONTENT_COLUMNS]
    work_lookup = tasks.lookup(works.withColumnRenamed("asin", "product_asin"))
    work_reviews = skew_join(reviews, work_lookup, "product_asin")
    return tasks.by(work_reviews.select(*columns), *columns).distinct()


def compute_work_stats(works: DataFrame, work_reviews: DataFrame) -> DataFrame:
    """Return every product with its work's edition count, review count and mean rating."""
    edition_counts = works.groupBy("work_asin").agg(F.count("*").alias("edition_count"))
    ratings = work_reviews.groupBy("work_asin").agg(
        F.count("*").alias("work_reviews"),
        rounded_ratio(F.sum("rating"), F.count("*")).alias("work_rating"),
    )
    stats = edition_counts.join(ratings, "work_asin", "left").fillna(
        0, ["work_reviews"]
    )
    return skew_join(works, stats, "work_asin").select("asin", *stats.columns)


def _find_edition_matches(
    reviews: DataFrame, tasks: Tasks, min_shared: int, min_containment: float
) -> DataFrame:
    """Return enough matching pairs to connect each work, without generating all edition pairs.

    Products are grouped by their set of shared reviews. The one with the fewest reviews matches
    anything its group matches, so only this representative is compared with other groups.
    """
    item = F.struct(*REVIEW_CONTENT_COLUMNS).alias("item")
    product_reviews = reviews.select(F.col("product_asin").alias("owner"), item)
    distinct_reviews = stage(tasks.by(product_reviews, "owner", "item").distinct())
    shared_reviews = stage(find_duplicate_candidates(distinct_reviews, ["item"], tasks))
    product_groups = stage(
        shared_reviews.groupBy("owner")
        .agg(set_digest().alias("kind"), F.count("*").alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .join(set_sizes(distinct_reviews), "owner")
    )
    smallest_product = F.min(F.struct("size", "owner", "shared")).alias("first")
    representatives = stage(
        product_groups.groupBy("kind").agg(smallest_product).select("kind", "first.*")
    )
    representative_reviews = stage(
        skew_join(shared_reviews, representatives, "owner", "semi")
    )
    thresholds = {"min_shared": min_shared, "min_containment": min_containment}
    cross_group_matches = stage(
        containment_links(
            representative_reviews,
            representatives.select("owner", "size"),
            **thresholds,
        )
    )

    # A representative that does not match its own group can only match a smaller product. That
    # product's reviews are mostly among the group's shared reviews, so it matches the whole group.
    own_group_matches = representatives.filter(
        F.col("shared") >= min_containment * F.col("size")
    ).select("owner")
    matched_products = own_group_matches.union(
        cross_group_matches.select(F.explode(F.array(*PAIR_KEY)))
    ).distinct()
    matched_groups = representatives.join(matched_products, "owner", "semi").select(
        "kind", F.col("owner").alias("first")
    )
    return (
        skew_join(product_groups, matched_groups, "kind")
        .select("owner", "first")
        .union(cross_group_matches)
    )
