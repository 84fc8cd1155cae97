"""Dashboard job: build four product reports and four catalog-wide reports, and export them as CSV.

Each run overwrites ``<output>/<report>`` for every report. A product's files are written to the
``product=<ASIN>`` partition of that folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.operators import lookups, reports
from shelfloom.operators.lookups import Selector
from shelfloom.plans.joins import skew_join
from shelfloom.plans.parallel import run_concurrently, run_concurrently_ordered
from shelfloom.plans.staging import stage, stage_with_metrics
from shelfloom.schema import RELATED_PRODUCTS, REVIEWS, Catalog
from shelfloom.sources.csv import (
    partition_folder_name,
    retire_export,
    write_csv,
    write_csv_per_key,
)

log = logging.getLogger(__name__)

CANDIDATES = "candidates"


@dataclass(frozen=True)
class ProductReport:
    """A report query (``answer``) for one ASIN, or all if None, and its sort column (``order``)."""

    answer: Callable[[Catalog, str | None], DataFrame]
    order: str


PRODUCT_REPORTS = {
    "helpful_reviews_high": ProductReport(
        lambda catalog, asin: reports.helpful_reviews(catalog.reviews, asin),
        "review_rank",
    ),
    "helpful_reviews_low": ProductReport(
        lambda catalog, asin: reports.helpful_reviews(
            catalog.reviews, asin, high_rating_first=False
        ),
        "review_rank",
    ),
    "better_selling_similar": ProductReport(
        lambda catalog, asin: reports.better_selling_similar(
            catalog.products, catalog.related_products, asin
        ),
        "similar_rank",
    ),
    "daily_rating_trend": ProductReport(
        lambda catalog, asin: reports.daily_rating_trend(catalog.reviews, asin),
        "review_date",
    ),
}


@dataclass(frozen=True)
class Dashboard:
    """Result of a run: the resolved ASIN, the selector's matches and the sorted reports by name."""

    asin: str | None
    matches: DataFrame
    reports: dict[str, DataFrame]


def build_product_reports(catalog: Catalog, asin: str) -> dict[str, DataFrame]:
    """Build the four sorted reports for ``asin``, scanning the reviews table only once."""
    reviews = stage(catalog.reviews.filter(F.col("product_asin") == asin))
    filtered_catalog = catalog.with_tables({REVIEWS: reviews})
    return {
        name: report.answer(filtered_catalog, asin).orderBy(report.order)
        for name, report in PRODUCT_REPORTS.items()
    }


def build_catalog_reports(catalog: Catalog) -> dict[str, DataFrame]:
    """Build the four sorted catalog-wide reports."""
    products = catalog.products
    reviews = catalog.reviews
    sort_columns = ["group_name", "rank_in_group"]
    totals = stage(reports.positive_totals(reviews))
    return {
        "top_sellers_by_group": reports.top_sellers_by_group(products).orderBy(
            sort_columns
        ),
        "top_products_by_helpfulness": reports.top_products_by_helpfulness(
            products, totals
        ),
        "top_categories_by_helpfulness": reports.top_categories_by_helpfulness(
            totals,
            catalog.product_category,
            catalog.categories,
            catalog.category_hierarchy,
        ),
        "top_reviewers_by_group": reports.top_reviewers_by_group(
            products, reviews
        ).orderBy(sort_columns),
    }


def run_dashboard(
    catalog: Catalog, selector: Selector | None = None, output: str | None = None
) -> Dashboard:
    """Build the catalog-wide reports, plus the product reports if ``selector`` has a unique match.

    If ``output`` is set, every report is exported and any failure is raised. If the selector is
    ambiguous, all its matches are exported as ``candidates``.
    """
    selector = selector or Selector()
    matches = selector.find(catalog.products).select("asin", "title")
    matching_asins = _take_matching_asins(selector, matches)
    asin = matching_asins[0] if len(matching_asins) == 1 else None
    product_reports, catalog_reports = run_concurrently_ordered(
        matches.sparkSession,
        lambda: build_product_reports(catalog, asin) if asin is not None else {},
        lambda: build_catalog_reports(catalog),
    )
    if output is not None:
        writers = _build_catalog_writers(catalog_reports, output)
        folder = f"{output}/{CANDIDATES}"
        if len(matching_asins) > 1:
            writers[CANDIDATES] = partial(write_csv, matches.orderBy("asin"), folder)
        else:
            writers[CANDIDATES] = partial(retire_export, matches.sparkSession, folder)
        for name in PRODUCT_REPORTS:
            folder = f"{output}/{name}"
            if asin is None:
                writers[name] = partial(retire_export, matches.sparkSession, folder)
            else:
                report_df = _format_decimals(product_reports[name])
                writers[name] = partial(
                    write_csv, report_df, folder, partition_folder_name("product", asin)
                )
        run_concurrently(matches.sparkSession, writers)
    return Dashboard(asin, matches, product_reports | catalog_reports)


def resolve_requests(catalog: Catalog, requests: DataFrame, output: str) -> DataFrame:
    """Resolve a table of lookup requests and export the candidates for ambiguous ones."""
    matches = stage(lookups.find_matches(requests, catalog.products))
    resolved_df = stage(lookups.resolve(requests, matches))
    candidates = lookups.ambiguous_candidates(resolved_df, matches)
    write_csv(candidates.orderBy("lookup_id", "asin"), f"{output}/{CANDIDATES}")
    return resolved_df


def serve_requests(
    catalog: Catalog, requests: DataFrame, output: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Export the reports for a table of requests; return their outcomes and the product reports.

    Each report runs as a single job, regardless of how many products are requested.
    """
    resolved_df = resolve_requests(catalog, requests, output)
    resolved_asins = resolved_df.filter(F.isnotnull("asin")).select(
        F.col("asin").alias("product_asin")
    )
    requested_asins = stage_with_metrics(resolved_asins.distinct()).as_lookup()

    def filter_to_requested(df: DataFrame) -> DataFrame:
        return skew_join(df, requested_asins, "product_asin", "left_semi")

    pairs = filter_to_requested(
        reports.to_bidirectional_pairs(catalog.related_products)
    ).toDF(*RELATED_PRODUCTS.columns)
    reviews = stage(filter_to_requested(catalog.reviews))
    filtered_catalog = catalog.with_tables({REVIEWS: reviews, RELATED_PRODUCTS: pairs})

    def export_report(name: str, report: ProductReport) -> DataFrame:
        # Filter again: a pair yields rows for both products, and one may not have been requested.
        report_df = stage(
            filter_to_requested(report.answer(filtered_catalog, None))
        ).orderBy("product_asin", report.order)
        keyed_df = _format_decimals(report_df).withColumn(
            "product", F.col("product_asin")
        )
        write_csv_per_key(keyed_df, requested_asins.toDF("product"), f"{output}/{name}")
        return report_df

    writers = {
        name: partial(export_report, name, report)
        for name, report in PRODUCT_REPORTS.items()
    }
    writers |= _build_catalog_writers(build_catalog_reports(catalog), output)
    results = run_concurrently(requests.sparkSession, writers)
    return resolved_df, {name: results[name] for name in PRODUCT_REPORTS}


def _take_matching_asins(selector: Selector, matches: DataFrame) -> list[str]:
    """Collect up to two ASINs, enough to distinguish zero, one and multiple matches."""
    if not selector:
        log.info("no product selected; answering the catalog-wide reports only")
        return []
    asins = [row.asin for row in matches.take(2)]
    if len(asins) != 1:
        reason = "is ambiguous" if asins else "matches no product"
        log.warning("%s %s; skipping the product reports", selector, reason)
    return asins


def _build_catalog_writers(
    catalog_reports: dict[str, DataFrame], output: str
) -> dict[str, Callable]:
    return {
        name: partial(write_csv, _format_decimals(df), f"{output}/{name}")
        for name, df in catalog_reports.items()
    }


def _format_decimals(df: DataFrame) -> DataFrame:
    """Cast double columns so they print with two decimal places and no scientific notation."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: F.col(name).cast("decimal(18,2)") for name in double_columns}
    )
