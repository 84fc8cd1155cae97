"""Write semantics for incremental feeds: upsert, append and insert if absent.

Feeds are parsed but not validated. ``feed_seq`` is the order in which rows were written, and a
redelivered row keeps its original sequence number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfloom import schema
from shelfloom.functions.numbers import rounded_ratio
from shelfloom.functions.rules import (
    first_matching_condition,
    is_invalid_rating,
    is_blank,
    is_id_too_long,
)
from shelfloom.operators import normalize
from shelfloom.operators.quality import TRACKED_ATTRIBUTES
from shelfloom.plans.joins import find_new_rows, skew_join, semi_join_batch, union_all
from shelfloom.plans.ordering import (
    assign_range_blocks,
    running_totals,
    assign_sequential_ids,
    with_next,
    with_previous,
)
from shelfloom.plans.staging import stage
from shelfloom.schema import Catalog

REVIEW_VALUE_COLUMNS = ["product_asin", *schema.REVIEW_CONTENT_COLUMNS]


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop redelivered rows, which are exact duplicates of the original."""
    return feed.distinct()


def product_rejection_reason() -> Column:
    """Return the rejection reason for a product feed row, or null if it is valid."""
    return first_matching_condition(
        {
            "no_asin": is_blank("asin"),
            "long_asin": is_id_too_long("asin"),
            "no_title": is_blank("title"),
            "no_group": F.isnull("group_name"),
        }
    )


def filter_valid_products(feed: DataFrame) -> DataFrame:
    return feed.filter(product_rejection_reason().isNull())


def filter_rejected_products(feed: DataFrame) -> DataFrame:
    return feed.withColumn("refusal", product_rejection_reason()).filter(
        F.isnotnull("refusal")
    )


def review_rejection_reason() -> Column:
    """Return the rejection reason for a review feed row, or null if it passes row-level checks."""
    return first_matching_condition(
        {
            "null_value": F.greatest(*map(F.isnull, REVIEW_VALUE_COLUMNS)),
            "bad_rating": is_invalid_rating("rating"),
            "long_customer": is_id_too_long("customer_id"),
        }
    )


def _known_products(df: DataFrame, products: DataFrame) -> DataFrame:
    known_asins = products.select(
        F.col("asin").alias("product_asin"), F.lit(True).alias("known")
    )
    return semi_join_batch(known_asins, df, ["product_asin"])


def validate_reviews(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Add the rejection reason (``refusal``) to review feed rows; it is null for valid rows."""
    rejection_reason = F.coalesce(
        review_rejection_reason(), F.when(F.isnull("known"), "unknown_product")
    )
    joined = skew_join(feed, _known_products(feed, products), "product_asin", "left")
    return joined.select(*feed.columns, rejection_reason.alias("refusal"))


def filter_known_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose ``product_asin`` exists in ``products``."""
    return skew_join(df, _known_products(df, products), "product_asin", "left_semi")


def filter_unknown_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose ``product_asin`` does not exist in ``products``."""
    return skew_join(df, _known_products(df, products), "product_asin", "left_anti")


def preserve_stored_ids(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the stored ``source_id`` of existing products and flag the rest with ``is_new``."""
    stored_ids = products.select("asin", F.col("source_id").alias("stored_id"))
    matched_ids = stored_ids.join(changes, "asin", "left_semi")
    id_columns = {
        "source_id": F.ifnull("stored_id", "source_id"),
        "is_new": F.isnull("stored_id"),
    }
    return (
        changes.join(matched_ids, "asin", "left")
        .withColumns(id_columns)
        .drop("stored_id")
    )


def compute_product_upserts(
    products: DataFrame, applied_seqs: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the upserted state of each product in the feed, with ``id_seq`` and ``last_seq``.

    These identify the feed rows that supplied the id and the attributes; ``applied_seqs`` holds
    them for earlier batches. The lowest ``feed_seq`` sets the id and the highest sets the rest,
    regardless of batch order. A stored value that did not come from a feed row sorts lowest.
    """
    seq_bounds = F.min("feed_seq").alias("id_seq"), F.max("feed_seq").alias("last_seq")
    incoming = stage(
        normalize.collapse_versions(
            filter_valid_products(feed), F.col("feed_seq"), *seq_bounds
        )
    )
    stored, stored_seqs = (
        df.join(incoming, "asin", "left_semi") for df in (products, applied_seqs)
    )
    # In a struct, a null sequence number sorts first.
    earliest_id = F.min(F.struct("id_seq", "source_id")).alias("first")
    latest_attributes = F.max(F.struct("last_seq", *schema.PRODUCT_ATTRIBUTES)).alias(
        "last"
    )
    versions = union_all([incoming, stored.join(stored_seqs, "asin", "left")])
    return (
        versions.groupBy("asin")
        .agg(earliest_id, latest_attributes)
        .select("asin", "first.*", "last.*")
    )


def assign_review_ids(valid_reviews: DataFrame, last_id: int) -> DataFrame:
    """Convert valid feed rows to reviews, with ids starting at ``last_id + 1`` in feed order."""
    values = valid_reviews.select("feed_seq", *REVIEW_VALUE_COLUMNS)
    numbered = assign_sequential_ids(
        values, "review_id", order=["feed_seq"], after=last_id
    )
    return schema.REVIEWS.conform(numbered)


def find_unknown_categories(feed: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the first feed row of each new category, which determines its name and parent."""
    first_row = F.min_by(F.struct(*feed.columns), "feed_seq").alias("first")
    first_rows = feed.groupBy("category_source_id").agg(first_row)
    stored_ids = categories.select("category_source_id", "category_id")
    joined = first_rows.join(stored_ids, "category_source_id", "left")
    return joined.filter(F.isnull("category_id")).select("first.*")


def assign_category_ids(unknown_categories: DataFrame, last_id: int) -> DataFrame:
    """Assign ids from ``last_id + 1``, in feed order, to new categories with a non-blank name."""
    named_categories = unknown_categories.filter(~is_blank("category_name"))
    return assign_sequential_ids(
        named_categories, "category_id", order=["feed_seq"], after=last_id
    )


def validate_links(
    feed: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``category_id`` to feed rows, and a ``refusal`` if the category or product is unknown."""
    category_ids = categories.select("category_source_id", "category_id")
    with_category = skew_join(feed, category_ids, "category_source_id", "left")
    joined = skew_join(
        with_category, _known_products(feed, products), "product_asin", "left"
    )
    rejection_reason = first_matching_condition(
        {
            "unknown_category": F.isnull("category_id"),
            "unknown_product": F.isnull("known"),
        }
    )
    return joined.select(
        *feed.columns, "category_id", rejection_reason.alias("refusal")
    )


def find_new_related_pairs(
    stored_pairs: DataFrame, feed: DataFrame, products: DataFrame
) -> DataFrame:
    """Return pairs of known products from valid feed rows, unless stored in either direction."""
    valid_products = filter_valid_products(feed)
    similar_asins = valid_products.select(F.explode("similar_asins").alias("asin"))
    known_asins = semi_join_batch(
        products.select("asin"), similar_asins, ["asin"]
    ).union(valid_products.select("asin"))
    candidate_pairs = stage(normalize.related_pairs(valid_products, known_asins))
    pair_key = schema.RELATED_PRODUCTS.primary_key
    return find_new_rows(
        normalize.to_undirected_pairs(stored_pairs, *pair_key),
        candidate_pairs,
        pair_key,
    )


def product_history(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's tracked attributes.

    A version runs from ``from_seq`` (null for the stored row) to ``to_seq`` (null for the latest).
    """
    snapshots = union_all([products, filter_valid_products(feed)]).select(
        "asin",
        # A struct sorts the stored row, whose sequence number is null, before all feed rows.
        F.struct("feed_seq").alias("place"),
        F.struct(*TRACKED_ATTRIBUTES).alias("state"),
    )
    by_product = {"within": ["asin"], "order": "place"}
    with_previous_state = with_previous(
        assign_range_blocks(snapshots.distinct(), ["asin", "place"]),
        "before",
        F.col("state"),
        **by_product,
    )
    versions = stage(
        with_previous_state.filter(~F.equal_null("state", "before")).drop("before")
    )
    with_end_seq = with_next(versions, "to_seq", F.col("place.feed_seq"), **by_product)
    numbered = running_totals(
        with_end_seq, within=["asin"], order=["place"], version_no=F.lit(1)
    )
    return numbered.select(
        "asin",
        "version_no",
        "state.*",
        F.col("place.feed_seq").alias("from_seq"),
        "to_seq",
    )


def compute_salesrank_changes(
    product_feed: DataFrame, review_feed: DataFrame
) -> DataFrame:
    """Return each product's sales rank on consecutive crawl days, with review stats per interval.

    Each day uses its latest crawl. A review is attributed to the last crawl on or before its date.
    Both feeds are aggregated to one row per product and day before reviews are matched to crawls.
    """
    crawls = (
        filter_valid_products(product_feed)
        .filter(F.col("salesrank") > 0)
        .select(
            "asin",
            F.to_date("crawled_at").alias("day"),
            F.struct("crawled_at", "feed_seq", "salesrank").alias("crawl"),
        )
    )
    valid_reviews = review_feed.filter(review_rejection_reason().isNull())
    reviews = deduplicate_feed(
        valid_reviews.select("feed_seq", "product_asin", "review_date", "rating")
    )
    day_window = Window.partitionBy("asin").orderBy("day")
    crawl_day = F.when(F.isnotnull("rank"), F.col("day"))
    interval_window = Window.partitionBy("asin").orderBy("from_date")
    return (
        union_all([crawls, reviews.toDF("feed_seq", "asin", "day", "rating")])
        .groupBy("asin", "day")
        .agg(F.max("crawl").salesrank, F.count("rating"), F.sum("rating"))
        .toDF("asin", "day", "rank", "reviews", "ratings")
        .withColumn("from_date", F.max(crawl_day).over(day_window))
        .groupBy("asin", "from_date")
        .agg(F.max("rank"), F.sum("reviews"), F.sum("ratings"))
        .toDF("asin", "from_date", "from_rank", "review_count", "ratings")
        .select(
            *(
                "asin",
                "from_date",
                F.lead("from_date").over(interval_window).alias("to_date"),
            ),
            *("from_rank", F.lead("from_rank").over(interval_window).alias("to_rank")),
            *(
                "review_count",
                rounded_ratio("ratings", "review_count").alias("avg_rating"),
            ),
        )
        .dropna(subset=["from_date", "to_date"])
    )


def append_feeds_unvalidated(
    catalog: Catalog,
    product_feed: DataFrame,
    category_feed: DataFrame,
    review_feed: DataFrame,
) -> Catalog:
    """Return a catalog with unvalidated feed rows appended to products, reviews and categories."""
    category_columns = ["category_source_id", "category_name"]
    appended_tables = {
        schema.PRODUCTS: catalog.products.unionByName(
            schema.PRODUCTS.conform(deduplicate_feed(product_feed))
        ),
        schema.REVIEWS: union_all(
            df.select(*REVIEW_VALUE_COLUMNS)
            for df in (catalog.reviews, deduplicate_feed(review_feed))
        ),
        schema.CATEGORIES: union_all(
            df.select(*category_columns) for df in (catalog.categories, category_feed)
        ).distinct(),
    }
    return catalog.with_tables(appended_tables)


def append_links_unvalidated(
    catalog: Catalog,
    product_feed: DataFrame,
    category_feed: DataFrame,
    unknown_id: int = -1,
) -> Catalog:
    """Return a catalog with unvalidated feed rows appended to the three link tables."""
    nodes = deduplicate_feed(category_feed)
    for source_key, surrogate_key in (
        ("category_source_id", "own_id"),
        ("parent_source_id", "parent_id"),
    ):
        category_ids = catalog.categories.select(
            "category_source_id", "category_id"
        ).toDF(source_key, surrogate_key)
        nodes = skew_join(nodes, category_ids, source_key, "left").fillna(
            unknown_id, [surrogate_key]
        )
    new_links = {
        schema.CATEGORY_HIERARCHY: nodes.filter(F.isnotnull("parent_source_id")).select(
            "parent_id", "own_id"
        ),
        schema.PRODUCT_CATEGORY: nodes.select("product_asin", "own_id"),
        schema.RELATED_PRODUCTS: deduplicate_feed(product_feed).select(
            "asin", F.explode("similar_asins")
        ),
    }
    return catalog.with_tables(
        {table: catalog.read(table).union(df) for table, df in new_links.items()}
    )
