"""Shared query helpers for reading the archived dump, temporary storage and result formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.jobs.load import DumpTables
from shelfloom.jobs.merge import copy_catalog
from shelfloom.operators import dump
from shelfloom.plans.staging import scratch_folder
from shelfloom.schema import (
    CATEGORIES,
    CATEGORY_HIERARCHY,
    DUMP_LINES,
    REJECTS,
    REVIEWS,
    Table,
)
from shelfloom.sources.dump import assign_table_blocks, write_dump
from shelfloom.sources.store import Snapshot, TableStore
from shelfloom.sources.tables import open_catalog, read_table


def create_scratch_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_folder(spark, "store"))


def create_output_folder(spark: SparkSession) -> str:
    return str(scratch_folder(spark, "reports"))


def create_working_copy(spark: SparkSession, data_dir: str, *tables: Table) -> Snapshot:
    """Copy ``tables`` into a new scratch store and return its snapshot."""
    return copy_catalog(
        open_catalog(spark, data_dir), create_scratch_store(spark), tables
    )


def read_archived_lines(
    spark: SparkSession, data_dir: str, *line_types: str
) -> DataFrame:
    """Read and classify the archived dump table's lines, optionally limited to ``line_types``."""
    return dump.classify_lines(read_table(spark, data_dir, DUMP_LINES), *line_types)


def read_numbered_lines(
    spark: SparkSession, data_dir: str, *line_types: str
) -> DataFrame:
    return dump.number_lines(
        assign_table_blocks(read_archived_lines(spark, data_dir, *line_types))
    )


def read_parsed_lines(
    spark: SparkSession, data_dir: str, *line_types: str
) -> DataFrame:
    return dump.parse_lines(
        assign_table_blocks(read_archived_lines(spark, data_dir, *line_types))
    )


def load_table_from_dump(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Build one table from the archived dump, reading only the line types it requires."""
    if table in (CATEGORIES, CATEGORY_HIERARCHY):
        lines = read_archived_lines(spark, data_dir, "path")
    elif table in (REVIEWS, REJECTS):
        lines = read_parsed_lines(spark, data_dir, "review", *dump.RECORD_KINDS)
    else:
        lines = read_numbered_lines(spark, data_dir, *dump.RECORD_KINDS)
    return DumpTables(lines).build(table)


def restore_dump(spark: SparkSession, data_dir: str) -> str:
    """Write the archived dump lines back to text files and return the folder path."""
    folder = str(scratch_folder(spark, "dump") / "text")
    write_dump(read_table(spark, data_dir, DUMP_LINES), folder)
    return folder


def with_float_rating(df: DataFrame) -> DataFrame:
    """Cast ``average_rating`` from decimal to double to match the other averages in results."""
    return df.withColumn("average_rating", F.col("average_rating").cast("double"))
