"""Queries that resolve the requests in the product lookups table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfloom.jobs.dashboard import resolve_requests
from shelfloom.operators import lookups
from shelfloom.queries.common import create_output_folder
from shelfloom.schema import PRODUCT_LOOKUPS
from shelfloom.sources.tables import open_catalog, read_table


def _read_requests_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, PRODUCT_LOOKUPS),
        open_catalog(spark, data_dir).products,
    )


def find_product_by_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's product by exact ASIN match.

    Matching is case- and whitespace-sensitive. Unmatched requests are omitted.
    """
    return lookups.find_by_asin(*_read_requests_and_products(spark, data_dir))


def find_product_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's product by source id.

    0 is a valid id. Unmatched requests are omitted.
    """
    return lookups.find_by_id(*_read_requests_and_products(spark, data_dir))


def find_product_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all products whose title contains each request's pattern, ignoring case.

    ``%`` matches any sequence of characters, ``_`` matches one, and a backslash escapes the next.
    """
    return lookups.find_by_title(*_read_requests_and_products(spark, data_dir))


def resolve_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a single ASIN, or report why it could not be resolved.

    A request needs exactly one selector and exactly one match. Candidates for ambiguous requests
    are exported so that the requester can choose one.
    """
    requests = read_table(spark, data_dir, PRODUCT_LOOKUPS)
    return resolve_requests(
        open_catalog(spark, data_dir), requests, create_output_folder(spark)
    )
