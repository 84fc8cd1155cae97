"""Queries that run export jobs and read their results back from the written output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.jobs.dashboard import CANDIDATES, run_dashboard, serve_requests
from shelfloom.jobs.database import open_database_catalog, publish_catalog
from shelfloom.jobs.load import load_catalog
from shelfloom.jobs.merge import copy_catalog
from shelfloom.operators import rendering
from shelfloom.operators.lookups import Selector
from shelfloom.operators.quality import group_inventory
from shelfloom.plans.joins import skew_join, union_all
from shelfloom.queries.common import (
    create_output_folder,
    create_scratch_store,
    restore_dump,
)
from shelfloom.schema import PRODUCT_LOOKUPS, Catalog
from shelfloom.sources import csv
from shelfloom.sources.dump import read_dump, write_records
from shelfloom.sources.files import SharedPath
from shelfloom.sources.jdbc import Database, in_process_database
from shelfloom.sources.tables import open_catalog, read_table

FEATURED_ASIN = "QBZJD1430O"

# The identifying column and primary metric column of each report.
_SUBJECT_AND_MEASURE = {
    "helpful_reviews_high": ("customer_id", "helpful"),
    "helpful_reviews_low": ("customer_id", "helpful"),
    "better_selling_similar": ("asin", "salesrank"),
    "daily_rating_trend": ("review_date", "avg_rating"),
    "top_sellers_by_group": ("title", "salesrank"),
    "top_products_by_helpfulness": ("asin", "avg_helpful"),
    "top_categories_by_helpfulness": ("category_name", "avg_helpful"),
    "top_reviewers_by_group": ("customer_id", "review_count"),
}

_ROW_COUNT_COLUMNS = {
    "helpful_reviews_high": "high_rows",
    "helpful_reviews_low": "low_rows",
    "better_selling_similar": "similar_rows",
    "daily_rating_trend": "trend_rows",
}


def _export_dashboard(
    spark: SparkSession, catalog: Catalog, selector: Selector
) -> DataFrame:
    """Run the dashboard and return the subject and primary metric of every exported row."""
    output_dir = create_output_folder(spark)

    def read_exported_report(name: str, report: DataFrame) -> DataFrame:
        subject_col, measure_col = _SUBJECT_AND_MEASURE[name]
        return csv.read_csv(spark, f"{output_dir}/{name}", report.schema).select(
            F.lit(name).alias("report"),
            *csv.export_position_columns(),
            F.ifnull(F.col(subject_col).cast("string"), F.lit("")).alias("subject"),
            F.col(measure_col).cast("double").alias("measure"),
        )

    reports = run_dashboard(catalog, selector, output_dir).reports
    exported = union_all(
        read_exported_report(name, report) for name, report in reports.items()
    )
    return csv.number_exported_rows(exported, "report").select(
        "report", "row_no", "subject", "measure"
    )


def dashboard(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Export the eight dashboard reports for one product.

    Four reports are product-specific and four are catalog-wide. Returns the subject and primary
    metric of every CSV row, in file order.
    """
    return _export_dashboard(spark, open_catalog(spark, data_dir), Selector(asin=asin))


def dump_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into a new store and export the four catalog-wide reports.

    Runs end to end from raw text to CSV. The result has the same format as ``dashboard``.
    """
    target_dir = str(create_scratch_store(spark).root)
    load_catalog(spark, restore_dump(spark, data_dir), target_dir)
    return _export_dashboard(spark, open_catalog(spark, target_dir), Selector())


def ambiguous_title_candidates(
    spark: SparkSession, data_dir: str, title: str = "the"
) -> DataFrame:
    """Return the candidates the dashboard exports when ``title`` matches multiple products.

    All matches are exported, with no limit. The result is empty if fewer than two products match.
    """
    output_dir = create_output_folder(spark)
    matches = run_dashboard(
        open_catalog(spark, data_dir), Selector(title=title), output_dir
    ).matches
    folder = SharedPath(spark, output_dir) / CANDIDATES
    if not folder.exists():
        return matches.limit(0)
    return csv.read_csv(spark, str(folder), matches.schema).fillna("")


def dashboard_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all lookups in one batch and return each request's exported report row counts.

    Unresolved requests have null counts and do not affect other requests.
    """
    output_dir = create_output_folder(spark)
    requests = read_table(spark, data_dir, PRODUCT_LOOKUPS)
    resolved, reports = serve_requests(
        open_catalog(spark, data_dir), requests, output_dir
    )
    exported = union_all(
        csv.read_csv(spark, f"{output_dir}/{name}", report.schema).select(
            F.ifnull("product_asin", F.lit("")).alias("asin"),
            F.lit(_ROW_COUNT_COLUMNS[name]).alias("column"),
        )
        for name, report in reports.items()
    )
    columns = _ROW_COUNT_COLUMNS.values()
    count_exprs = (F.count_if(F.col("column") == name).alias(name) for name in columns)
    counts = exported.groupBy("asin").agg(*count_exprs)
    counts_if_resolved = (
        F.when(F.isnotnull("asin"), F.zeroifnull(c)).alias(c) for c in columns
    )
    return skew_join(resolved, counts, "asin", "left").select(
        "lookup_id", "asin", *counts_if_resolved
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the products as CSV and return the raw text of each written record.

    The result shows the quoting that downstream consumers will receive.
    """
    folder = f"{create_output_folder(spark)}/products"
    columns = [
        "source_id",
        "asin",
        "title",
        "group_name",
        "salesrank",
        "average_rating",
    ]
    csv.write_csv(open_catalog(spark, data_dir).products.select(*columns), folder)
    source_id = (
        F.substring_index("csv_record", ",", 1).cast("bigint").alias("source_id")
    )
    return csv.read_csv_records(spark, folder).select(source_id, "csv_record")


def catalog_to_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog in dump format and return the lines written for each product record.

    A record contains the product's fields, similar products, paths to its deepest categories,
    declared review summary and all its reviews.
    """
    folder = f"{create_output_folder(spark)}/dump"
    write_records(rendering.render_record_lines(open_catalog(spark, data_dir)), folder)
    return rendering.number_lines_in_records(read_dump(spark, folder))


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the catalog to a database, read it back and summarize it by product group.

    Pairs are written smaller ASIN first, links are deduplicated, and rows that violate a constraint
    are excluded. ``database`` defaults to an in-process database, which requires a local session.
    """
    if database is None:
        with in_process_database(spark) as embedded_db:
            return database_round_trip(spark, data_dir, embedded_db)
    publish_catalog(
        open_catalog(spark, data_dir), database, quarantine=create_scratch_store(spark)
    )
    snapshot = copy_catalog(
        open_database_catalog(database), create_scratch_store(spark)
    )
    return group_inventory(Catalog(snapshot.read))
