"""Derived tables that are stored alongside the catalog and rebuilt by full refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfloom.operators import (
    dump,
    editions,
    feeds,
    normalize,
    review_analytics,
    worklist,
)
from shelfloom.plans.staging import scratch_scope, stage
from shelfloom.schema import CATEGORY_FEED, PRODUCT_FEED, REVIEW_FEED, Catalog, Table
from shelfloom.sources.store import Snapshot, TableStore, refresh_table

PRODUCT_REVIEW_SUMMARY = Table.of(
    "product_review_summary",
    ("asin",),
    asin="string",
    review_count="bigint",
    reviewer_count="bigint",
    positive_reviews="bigint",
    helpful_sum="bigint",
    votes_sum="bigint",
    avg_rating="double",
    first_review="date",
    last_review="date",
    category_count="bigint",
    neighbour_count="bigint",
)

PRODUCT_HISTORY = Table.of(
    "product_history",
    ("asin", "version_no"),
    asin="string",
    version_no="bigint",
    title="string",
    group_name="string",
    salesrank="int",
    from_seq="bigint",
    to_seq="bigint",
)

PRODUCT_WORKS = Table.of("product_works", ("asin",), asin="string", work_asin="string")

WORK_REVIEWS = Table.of(
    "work_reviews",
    ("work_asin", "customer_id", "rating", "review_date", "votes", "helpful"),
    work_asin="string",
    customer_id="string",
    rating="smallint",
    review_date="date",
    votes="int",
    helpful="int",
)

CRAWL_WORKLIST = Table.of(
    "crawl_worklist",
    ("asin",),
    asin="string",
    listed_by="bigint",
    feed_reviews="bigint",
    feed_categories="bigint",
    was_crawled="boolean",
)


def refresh_review_summary(store: TableStore, catalog: Catalog) -> DataFrame:
    """Overwrite the summary table of each product's reviews, categories and neighbours."""
    summary_df = review_analytics.product_review_summary(catalog)
    return refresh_table(store, PRODUCT_REVIEW_SUMMARY, summary_df)


def refresh_product_history(
    store: TableStore, products: DataFrame, feed: DataFrame
) -> DataFrame:
    """Overwrite the history table with the versions from applying ``feed`` to ``products``."""
    return refresh_table(store, PRODUCT_HISTORY, feeds.product_history(products, feed))


def refresh_works(store: TableStore, catalog: Catalog) -> Snapshot:
    """Overwrite the product-to-work mapping and the work reviews in a single snapshot."""
    draft = store.draft()
    with scratch_scope():
        draft.replace(
            PRODUCT_WORKS,
            editions.map_products_to_works(catalog.products, catalog.reviews),
        )
        works_df = draft.read(PRODUCT_WORKS)
        draft.replace(
            WORK_REVIEWS, editions.deduplicate_work_reviews(works_df, catalog.reviews)
        )
        return draft.publish()


def refresh_worklist(
    store: TableStore,
    products: DataFrame,
    lines: DataFrame,
    batch: Mapping[Table, DataFrame],
) -> DataFrame:
    """Overwrite the worklist of missing products using numbered dump ``lines`` and all three feeds."""
    validated_df = normalize.validate_records(stage(dump.records(lines)))
    feed_dfs = (batch[feed] for feed in (PRODUCT_FEED, REVIEW_FEED, CATEGORY_FEED))
    missing_df = worklist.find_missing_products(products, validated_df, *feed_dfs)
    return refresh_table(store, CRAWL_WORKLIST, missing_df)
