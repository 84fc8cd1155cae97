"""Streaming jobs for the product feed, whose rows may be out of order or duplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.operators import feeds, normalize
from shelfloom.plans.joins import skew_join, union_all
from shelfloom.plans.staging import stage
from shelfloom.schema import PRODUCTS, REVIEW_FEED, Table
from shelfloom.sources.store import Draft
from shelfloom.streaming.job import StreamJob

# The same table as PRODUCTS. ``last_feed_seq`` is null for rows not written by a stream.
CURRENT_PRODUCTS = PRODUCTS.extended(PRODUCTS.name, last_feed_seq="bigint")

# Only these IDs are stable. A streamed product's ID changes if an earlier row arrives late.
IDS_BEFORE_STREAM = Table.of(
    "ids_before_stream", ("asin",), asin="string", source_id="bigint"
)

HELD_REVIEWS = REVIEW_FEED.extended(
    "held_reviews", outcome="string", wait_seconds="bigint"
)

ANNOUNCEMENTS = Table.of(
    "announcements",
    ("product_asin",),
    product_asin="string",
    announced_at="timestamp_ntz",
)


def upsert_products(stream: DataFrame) -> StreamJob:
    """Upsert the stream into the store's products table.

    The state for each ASIN holds its minimum and maximum ``feed_seq`` so far, with their values.
    It is independent of arrival order, so late or duplicate rows need no special handling.
    """
    last_feed_seq = F.max("feed_seq").alias("last_feed_seq")
    versions_df = normalize.collapse_versions(
        feeds.filter_valid_products(stream), F.col("feed_seq"), last_feed_seq
    )

    def apply_batch(draft: Draft, updates_df: DataFrame) -> None:
        if IDS_BEFORE_STREAM not in draft:
            draft.replace(IDS_BEFORE_STREAM, draft.read_or_empty(PRODUCTS))
        stable_ids_df = draft.read(IDS_BEFORE_STREAM)
        draft.upsert(
            CURRENT_PRODUCTS, feeds.preserve_stored_ids(updates_df, stable_ids_df)
        )

    return StreamJob("upsert_products", versions_df, apply_batch, output_mode="update")


def reviews_await_product(
    review_stream: DataFrame,
    product_stream: DataFrame,
    products: DataFrame,
    patience: timedelta = timedelta(days=7),
) -> StreamJob:
    """Hold reviews of unknown products until those products appear in the product stream.

    A review is ``released`` if its product was first crawled at most ``patience`` after it, and
    ``orphaned`` otherwise. Announcements can arrive arbitrarily late, so a review is re-evaluated
    whenever its product's earliest announcement time changes.
    """
    reviews_df = review_stream.filter(F.isnotnull("product_asin"))
    announcements_df = feeds.filter_valid_products(product_stream).select(
        F.col("asin").alias("product_asin"), F.col("crawled_at").alias("announced_at")
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        unmatched_df = stage(feeds.filter_unknown_products(batch_df, products))
        updates_df = stage(
            _earlier_announcements(unmatched_df, draft.read_or_empty(ANNOUNCEMENTS))
        )
        draft.upsert(ANNOUNCEMENTS, updates_df)
        affected_df = skew_join(
            draft.read_or_empty(HELD_REVIEWS), updates_df, "product_asin", "left_semi"
        )
        pending_df = union_all(
            [unmatched_df.filter(F.isnotnull("feed_seq")), affected_df]
        )
        joined_df = skew_join(
            REVIEW_FEED.conform(pending_df).distinct(),
            draft.read(ANNOUNCEMENTS),
            "product_asin",
            "left",
        )
        draft.upsert(HELD_REVIEWS, _resolve_held_reviews(joined_df, patience))

    return StreamJob(
        "reviews_await_product", union_all([reviews_df, announcements_df]), apply_batch
    )


def _earlier_announcements(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each product's earliest announcement if it is new or predates the stored one."""
    earliest_df = (
        batch_df.filter(F.isnotnull("announced_at"))
        .groupBy("product_asin")
        .agg(F.min("announced_at").alias("announced_at"))
    )
    joined_df = earliest_df.join(
        stored_df.toDF("product_asin", "known_at"), "product_asin", "left"
    )
    is_earlier = F.isnull("known_at") | (F.col("announced_at") < F.col("known_at"))
    return joined_df.filter(is_earlier).drop("known_at")


def _resolve_held_reviews(reviews_df: DataFrame, patience: timedelta) -> DataFrame:
    wait_time = F.col("announced_at") - F.col("crawled_at")
    is_released = wait_time <= F.make_dt_interval(secs=F.lit(patience.total_seconds()))
    return reviews_df.withColumns(
        {
            "outcome": F.when(is_released, "released").otherwise("orphaned"),
            "wait_seconds": F.when(
                is_released, F.greatest(wait_time.cast("bigint"), F.lit(0))
            ),
        }
    )
