"""Delete products that a later crawl shows as withdrawn. Merges never delete them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.rules import is_blank
from shelfloom.operators import dump
from shelfloom.plans.joins import skew_join
from shelfloom.plans.staging import scratch_scope, stage_with_metrics
from shelfloom.schema import CATALOG_TABLES, PRODUCTS, Table
from shelfloom.sources.store import Snapshot, TableStore

# The dump line types needed to determine whether a product is withdrawn.
REQUIRED_LINE_TYPES = ("asin", "title")


def product_columns(table: Table) -> list[str]:
    """Return the columns of ``table`` that hold a product key."""
    if table is PRODUCTS:
        return ["asin"]
    return [key.column for key in table.foreign_keys.values() if key.parent is PRODUCTS]


AFFECTED_TABLES = tuple(filter(product_columns, CATALOG_TABLES))


def find_withdrawn_products(lines: DataFrame) -> DataFrame:
    """Return each ``asin`` in the numbered dump lines for which no record has a title."""
    has_title = F.bool_or(~is_blank("title")).alias("titled")
    return (
        dump.records(lines)
        .groupBy("asin")
        .agg(has_title)
        .filter("NOT titled")
        .select("asin")
    )


def retire_products(store: TableStore, asins: DataFrame) -> Snapshot:
    """Delete the products in ``asins`` and all rows that reference them, in a single version.

    Other rows are unchanged. If none of the products exist in the store, nothing is written.
    """
    draft = store.draft()
    with scratch_scope():
        retired_asins = stage_with_metrics(
            asins.join(draft.read(PRODUCTS), "asin", "left_semi")
        )
        if not retired_asins.count:
            return store.published()
        for table in AFFECTED_TABLES:
            df = draft.read(table)
            for column in product_columns(table):
                df = skew_join(
                    df, retired_asins.as_lookup().toDF(column), column, "left_anti"
                )
            draft.replace(table, df)
        return draft.publish()
