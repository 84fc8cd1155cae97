"""Queries that parse the raw dump, before any validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators import dump
from shelfloom.operators.dump import RECORD_ORDER
from shelfloom.queries.common import (
    read_numbered_lines,
    read_parsed_lines,
    restore_dump,
    with_float_rating,
)
from shelfloom.sources.dump import read_dump


def dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dump's text files into multi-line records.

    A record runs from an ``Id:`` line to the next or to the end of its file. Its stripped,
    non-empty lines are joined into one string for inspecting the exact parser input.
    """
    lines = dump.classify_lines(read_dump(spark, restore_dump(spark, data_dir)))
    return dump.assemble_record_texts(dump.number_lines(lines))


def dump_category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract category tokens from all lines, including titles and preambles.

    The load builds its categories from these occurrences. Tokens are numbered within their
    record, and a preamble is record 0.
    """
    return dump.extract_numbered_tokens(read_numbered_lines(spark, data_dir, "path"))


def extract_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's id, ASIN, title, group and sales rank.

    Includes untitled and invalid records. Missing lines and unparseable numbers yield null.
    """
    records = dump.records(
        read_numbered_lines(spark, data_dir, "asin", "title", "group", "salesrank")
    )
    return records.select(
        *RECORD_ORDER, "source_id", "asin", "title", "group_name", "salesrank"
    )


def extract_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's similar products and their declared count.

    Returns one directed pair per entry, in list order. Duplicates and unknown ASINs are kept.
    """
    return dump.explode_similar_entries(
        dump.records(read_numbered_lines(spark, data_dir, "similar"))
    )


def extract_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nodes of each record's category paths, with their depth and parent.

    Only path lines are used. Segments that are not valid tokens are skipped and add no depth.
    """
    return dump.path_nodes(read_numbered_lines(spark, data_dir, "path"))


def extract_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the review summary declared by each record.

    Values are never recomputed. ``malformed`` flags a value that does not fit its data type.
    """
    summary_columns = [
        "total_reviews",
        "downloaded_reviews",
        "average_rating",
        "malformed",
    ]
    records = dump.records(read_numbered_lines(spark, data_dir, "summary"))
    return with_float_rating(records.select(*RECORD_ORDER, *summary_columns))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every review line into typed columns.

    No rows are rejected: invalid dates and numeric overflows become null, and any rating is kept.
    """
    return dump.extract_numbered_reviews(
        read_parsed_lines(spark, data_dir, "review")
    ).drop("fault")


def dump_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by line type.

    A spike in ``other`` lines is an early sign that the crawl format has changed.
    """
    return dump.count_lines_by_kind(read_numbered_lines(spark, data_dir))
