"""Data quality checks for the stored tables, the feeds and the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfloom import schema
from shelfloom.jobs.summaries import refresh_worklist
from shelfloom.operators import dump, feeds, quality
from shelfloom.plans.joins import union_all
from shelfloom.queries.common import (
    read_archived_lines,
    load_table_from_dump,
    create_scratch_store,
    read_numbered_lines,
)
from shelfloom.sources.tables import open_catalog, read_table

# Feed rows have no surrogate key yet, so the rules on those keys do not apply to them.
_ENTITY_RULES = {
    schema.PRODUCTS: ["not_null", "max_length", "primary_key", "unique_source_id"],
    schema.REVIEWS: ["not_null", "max_length", "rating_range", "foreign_key"],
    schema.CATEGORIES: ["not_null", "unique_source_id"],
}
_LINK_TABLES = (
    schema.CATEGORY_HIERARCHY,
    schema.PRODUCT_CATEGORY,
    schema.RELATED_PRODUCTS,
)
_LINK_RULES = [
    "not_null",
    "primary_key",
    "first_foreign_key",
    "second_foreign_key",
    "check",
]


def table_scan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six stored tables.

    Computes exact row, null and distinct counts, and fails if a table lacks a declared column.
    """
    catalog = open_catalog(spark, data_dir)
    return union_all(
        quality.column_profile(catalog.read(t), t) for t in schema.CATALOG_TABLES
    )


def stored_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint.

    Parquet enforces no key or check constraints, so this audit verifies the catalog's integrity.
    """
    return quality.audit_catalog(open_catalog(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that unvalidated feeds would cause in products, reviews and categories.

    Shows how much write-time validation has to reject. A row counts under each rule it violates.
    """
    unvalidated = feeds.append_feeds_unvalidated(
        open_catalog(spark, data_dir),
        read_table(spark, data_dir, schema.PRODUCT_FEED),
        read_table(spark, data_dir, schema.CATEGORY_FEED),
        read_table(spark, data_dir, schema.REVIEW_FEED),
    )
    return union_all(
        quality.audit(unvalidated, t, rules) for t, rules in _ENTITY_RULES.items()
    )


def link_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that unvalidated feeds would cause in the three link tables.

    Feed rows are converted as is to edges, links and pairs; an unknown category maps to -1.
    """
    unvalidated = feeds.append_links_unvalidated(
        open_catalog(spark, data_dir),
        read_table(spark, data_dir, schema.PRODUCT_FEED),
        read_table(spark, data_dir, schema.CATEGORY_FEED),
    )
    return union_all(
        quality.audit(unvalidated, table, _LINK_RULES) for table in _LINK_TABLES
    )


def declared_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose declared review statistics do not match their stored reviews.

    Counts must match exactly and means within half a star. Mismatches suggest incomplete crawls.
    """
    catalog = open_catalog(spark, data_dir)
    return quality.declared_vs_stored(catalog.products, catalog.reviews)


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product inserts, deletes and updates that a full load of the dump would make.

    Use this to preview a refresh. A product is changed if its title, group or sales rank differs.
    """
    loaded = load_table_from_dump(spark, data_dir, schema.PRODUCTS)
    return quality.product_changes(open_catalog(spark, data_dir).products, loaded)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category's stored surrogate key to the one that a full load of the dump assigns.

    Consumers that store category IDs need this mapping after a refresh. A missing side is null.
    """
    loaded = load_table_from_dump(spark, data_dir, schema.CATEGORIES)
    return quality.category_id_map(open_catalog(spark, data_dir).categories, loaded)


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories with conflicting names or parents in the dump.

    A load silently keeps the first occurrence; ``overruled`` counts those that differ from it.
    """
    return quality.category_conflicts(read_archived_lines(spark, data_dir, "path"))


def missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next crawl's worklist: products that are referenced but missing from every source.

    Loading drops the similar-product links, reviews and category links of such a product. Each row
    counts them and indicates whether the product has a record that the load rejects.
    """
    feed_tables = schema.PRODUCT_FEED, schema.REVIEW_FEED, schema.CATEGORY_FEED
    batch = {feed: read_table(spark, data_dir, feed) for feed in feed_tables}
    lines = read_numbered_lines(spark, data_dir, *dump.RECORD_KINDS)
    return refresh_worklist(
        create_scratch_store(spark),
        open_catalog(spark, data_dir).products,
        lines,
        batch,
    )
