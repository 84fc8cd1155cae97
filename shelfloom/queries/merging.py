"""Queries that merge feeds into, or retire products from, a copy of the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom import schema
from shelfloom.jobs import merge, retire, summaries
from shelfloom.operators.normalize import to_undirected_pairs
from shelfloom.operators.quality import row_counts
from shelfloom.plans.joins import union_all
from shelfloom.queries.common import (
    create_scratch_store,
    read_numbered_lines,
    with_float_rating,
    create_working_copy,
)
from shelfloom.schema import CATEGORIES, PRODUCTS, REVIEWS, Table
from shelfloom.sources.store import Snapshot
from shelfloom.sources.tables import read_table


def _merge(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[merge.MergeStep],
    *,
    copied: Sequence[Table] = (),
    linked: Sequence[Table] = (),
) -> tuple[Snapshot, Snapshot]:
    """Run ``steps`` in a new store and return the snapshots before and after the merge.

    Only tables that are appended to need to be copied.
    """
    before = merge.link_catalog(
        data_dir, create_working_copy(spark, data_dir, *copied).store, linked
    )
    batch = {
        feed: read_table(spark, data_dir, feed)
        for feed in {step.feed for step in steps}
    }
    return before, merge.merge_feeds(before.store, batch, steps)


def _with_is_new_flag(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    new_rows = after.appended_since(before, table).withColumn("is_new", F.lit(True))
    return before.read(table).withColumn("is_new", F.lit(False)).union(new_rows)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed by ASIN and return the resulting products.

    Each ASIN keeps its first id. Other columns come from its valid row with the highest
    ``feed_seq``.
    """
    _, after = _merge(spark, data_dir, [merge.UPSERT_PRODUCTS], linked=[PRODUCTS])
    return with_float_rating(after.read(PRODUCTS))


def append_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid rows of the review feed and return all reviews.

    New rows continue the id sequence in feed order. Reviews with identical content are kept, but
    redelivered feed rows are deduplicated.
    """
    _, after = _merge(
        spark, data_dir, [merge.APPEND_REVIEWS], copied=[REVIEWS], linked=[PRODUCTS]
    )
    return after.read(REVIEWS)


def insert_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new categories from the feed and return every category with its parent.

    The first feed row for a source id sets its name and parent. Existing categories are unchanged.
    """
    hierarchy = schema.CATEGORY_HIERARCHY
    before, after = _merge(
        spark, data_dir, [merge.INSERT_CATEGORIES], copied=[CATEGORIES, hierarchy]
    )
    parents = after.read(hierarchy).withColumnRenamed(
        "child_category_id", "category_id"
    )
    with_parents = _with_is_new_flag(before, after, CATEGORIES).join(
        parents, "category_id", "left"
    )
    return with_parents.select(*CATEGORIES.columns, "parent_category_id", "is_new")


def insert_new_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new product-category links from the feed and return all distinct links.

    Both the product and the category must already exist. ``is_new`` flags inserted rows.
    """
    links = schema.PRODUCT_CATEGORY
    before, after = _merge(
        spark,
        data_dir,
        [merge.INSERT_LINKS],
        copied=[links],
        linked=[PRODUCTS, CATEGORIES],
    )
    return _with_is_new_flag(before, after, links).distinct()


def insert_new_related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new related pairs from the feed and return all distinct pairs, smaller ASIN first.

    Both products must already exist or have a valid feed row. ``is_new`` flags inserted rows.
    """
    pairs = schema.RELATED_PRODUCTS
    before, after = _merge(
        spark, data_dir, [merge.INSERT_PAIRS], copied=[pairs], linked=[PRODUCTS]
    )
    undirected_pairs = to_undirected_pairs(
        _with_is_new_flag(before, after, pairs), *pairs.columns
    )
    return undirected_pairs.select(*pairs.columns, "is_new").distinct()


def merge_feeds_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three feeds and return each table's row counts before and after.

    Products and categories are merged first so that reviews and links can reference the new rows.
    """
    tables = schema.CATALOG_TABLES
    snapshots = _merge(spark, data_dir, merge.ALL_STEPS, copied=tables)
    before, after = (
        row_counts({t.name: snapshot.read(t) for t in tables}) for snapshot in snapshots
    )
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return (
        before.toDF("table_name", "rows_before")
        .join(after.toDF("table_name", "rows_after"), "table_name")
        .select("table_name", "rows_before", rows_added, "rows_after")
    )


def retire_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's retirement status and its remaining and deleted dependent row counts.

    A product is retired if it appears in the dump but none of its records has a title. The delete
    cascades to its reviews, category links and pairs. A deleted pair counts for both products.
    """
    before = merge.link_catalog(
        data_dir, create_scratch_store(spark), retire.AFFECTED_TABLES
    )
    withdrawn = retire.find_withdrawn_products(
        read_numbered_lines(spark, data_dir, *retire.REQUIRED_LINE_TYPES)
    )
    after = retire.retire_products(before.store, withdrawn)
    product_refs = union_all(
        snapshot.read(table).select(
            F.explode(F.array_distinct(F.array(*retire.product_columns(table)))).alias(
                "asin"
            ),
            F.lit(table.name).alias("table"),
            F.lit(is_remaining).alias("left"),
        )
        for snapshot, is_remaining in ((before, False), (after, True))
        for table in retire.AFFECTED_TABLES
    )

    def count_remaining(table: Table) -> Column:
        return F.count_if(F.col("left") & (F.col("table") == table.name))

    removed_delta = (
        F.when(F.col("table") == PRODUCTS.name, 0).when(F.col("left"), -1).otherwise(1)
    )
    counts = product_refs.groupBy("asin").agg(
        (count_remaining(PRODUCTS) == 0).alias("is_retired"),
        count_remaining(REVIEWS).alias("reviews_left"),
        count_remaining(schema.PRODUCT_CATEGORY).alias("links_left"),
        count_remaining(schema.RELATED_PRODUCTS).alias("pairs_left"),
        F.sum(removed_delta).alias("rows_removed"),
    )
    return counts.join(before.read(PRODUCTS), "asin", "left_semi")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of title, group and sales rank, which the upsert overwrites.

    Returns one row per product version, valid from ``from_seq`` until ``to_seq``. The originally
    stored version has no ``from_seq`` and the current version has no ``to_seq``.
    """
    products, feed = (
        read_table(spark, data_dir, t) for t in (PRODUCTS, schema.PRODUCT_FEED)
    )
    return summaries.refresh_product_history(
        create_scratch_store(spark), products, feed
    )
