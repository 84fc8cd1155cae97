"""Read Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfloom.schema import Catalog, Table
from shelfloom.sources.store import TableStore


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read ``table`` from ``path`` after validating its schema."""
    require_schema(spark, path, table)
    return spark.read.schema(table.schema).parquet(path)


def require_schema(spark: SparkSession, path: str, table: Table) -> None:
    """Validate the schema at ``path``, since Spark would read a missing column as nulls."""
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.type}"
        for field in table.fields
        if not _is_compatible_type(actual_types.get(field.name), field.type)
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name} at {path}: {'; '.join(mismatches)}")


def _is_compatible_type(actual: str | None, expected: str) -> bool:
    # Whether a timestamp is inferred with or without a time zone depends on a session setting.
    return actual == expected or (actual, expected) == ("timestamp", "timestamp_ntz")


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<table name>.parquet``."""
    return read_parquet(spark, table_path(folder, table), table)


def open_catalog(spark: SparkSession, location: str) -> Catalog:
    """Open a store's latest published snapshot, or a folder of ``<table>.parquet`` files."""
    store = TableStore(spark, location)
    if store.exists():
        return Catalog(store.published().read)
    return Catalog(lambda table: read_table(spark, location, table))
