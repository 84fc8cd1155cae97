"""Queries that load individual tables or the full catalog from a dump."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom import schema
from shelfloom.jobs import load
from shelfloom.operators import dump, normalize, quality, review_analytics
from shelfloom.plans.staging import scratch_scope
from shelfloom.queries.common import (
    load_table_from_dump,
    create_scratch_store,
    restore_dump,
    with_float_rating,
    create_working_copy,
)
from shelfloom.schema import Catalog, Table
from shelfloom.sources.store import refresh_table

log = logging.getLogger(__name__)


def _build_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store = create_scratch_store(spark)
    with scratch_scope():
        return refresh_table(store, table, load_table_from_dump(spark, data_dir, table))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the products table, keeping the first id and latest attributes of each ASIN.

    Only valid records are used: those with an ASIN and a title that pass schema validation.
    """
    return with_float_rating(_build_table(spark, data_dir, schema.PRODUCTS))


def build_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reviews table, assigning ids in dump order.

    Valid reviews of valid records get consecutive ids from 1, regardless of input partitioning.
    """
    return _build_table(spark, data_dir, schema.REVIEWS)


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the categories table, assigning ids in order of first occurrence.

    Each source id takes its name from its first token on any line, and is dropped if that token
    has no name.
    """
    return _build_table(spark, data_dir, schema.CATEGORIES)


def build_category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of parent-child category edges.

    A category's parent is the token preceding its first occurrence, provided that token is a
    different category with a nonzero source id.
    """
    return _build_table(spark, data_dir, schema.CATEGORY_HIERARCHY)


def build_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table linking each product to every category on its paths.

    Includes both internal and leaf nodes, and combines links from all valid records of an ASIN.
    """
    return _build_table(spark, data_dir, schema.PRODUCT_CATEGORY)


def build_related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the undirected pairs of loaded products where either lists the other as similar.

    Pairs are deduplicated, smaller ASIN first. References to products not loaded are dropped.
    """
    return _build_table(spark, data_dir, schema.RELATED_PRODUCTS)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records and reviews that fail schema validation, with their location and reason.

    This is the quarantine table of a load. ``review_no`` is 0 where a whole record was rejected.
    """
    return _build_table(spark, data_dir, schema.REJECTS)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load on the dump's text files and count the rows of each published table.

    The six catalog tables and the rejects are published together, replacing any previous load.
    """
    store = create_scratch_store(spark)
    load.load_catalog(spark, restore_dump(spark, data_dir), str(store.root))
    published = store.published()
    return quality.row_counts(
        {table.name: published.read(table) for table in load.LOADED_TABLES}
    )


def load_catalog_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load against a copy of the catalog and return one row per violation type.

    Any violation aborts the load. ``replaced`` and ``published_products`` describe the state
    visible to readers afterwards.
    """
    before = create_working_copy(spark, data_dir, *schema.CATALOG_TABLES)
    violations = dict.fromkeys(
        [*normalize.record_error_conditions(), *dump.review_error_conditions()], 0
    )
    dump_path = restore_dump(spark, data_dir)
    try:
        load.load_catalog(spark, dump_path, str(before.store.root), strict=True)
    except load.LoadRefused as exc:
        log.warning("load refused: %s", exc)
        violations = exc.violations
    after = before.store.published()
    counts = F.map_from_arrays(
        F.lit(list(violations)), F.lit(list(violations.values())).cast("array<bigint>")
    )
    return (
        after.read(schema.PRODUCTS)
        .agg(F.count("*").alias("published_products"))
        .select(
            F.explode(counts).alias("fault", "violations"),
            F.lit(after.version != before.version).alias("replaced"),
            "published_products",
        )
    )


def load_catalog_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, resume it and return the resulting products.

    The second run reuses the completed tables and must produce the same result as an uninterrupted
    load. Each product row includes its review, category and neighbour counts.
    """
    dump_path = restore_dump(spark, data_dir)
    store = create_scratch_store(spark)
    with scratch_scope():
        load.CatalogLoad(spark, dump_path, str(store.root)).write(
            schema.CATALOG_TABLES[:3]
        )
    load.load_catalog(spark, dump_path, str(store.root))
    catalog = Catalog(store.published().read)
    return catalog.products.join(
        review_analytics.product_review_summary(catalog), "asin"
    ).select(
        "asin",
        "source_id",
        "title",
        "review_count",
        "category_count",
        "neighbour_count",
    )
