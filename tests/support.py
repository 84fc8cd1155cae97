"""Helpers for comparing results and locating the sample tables."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from shelfloom.plans.staging import BROADCAST_LIMIT_KEY

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of plain tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {extra[:3]}; "
            f"{len(missing)} missing rows, such as {missing[:3]}"
        )


def get_sql_columns(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return (name, type) for each column of a DuckDB relation, using Spark type names."""
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    return list(zip(relation.columns, types))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``actual_df`` has the same column names, types and rows as ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = get_sql_columns(expected)
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} instead of {expected_dtypes}"
        assert_same_rows(actual_df, expected.fetchall())
