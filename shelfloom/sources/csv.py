"""CSV exports that standard parsers can read without data loss.

An export is a folder of UTF-8 files, each with a header. Sorting the files by name gives the row
order. A field is quoted only if it contains a comma, a quote or a line break, and embedded quotes
are doubled. Nulls and empty strings are both written as empty fields.

An export replaces the previous one only once it is fully written. The previous export is not
deleted, but archived in the sibling folder ``_replaced``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfloom.plans.ordering import running_totals
from shelfloom.sources.files import SharedPath, TemporaryFolder

# Keeps every file small enough for one reader, since quoted line breaks make CSV unsplittable.
ROWS_PER_FILE = 1_000_000

# By default Spark trims values, quotes empty ones and escapes quotes with a backslash.
_DIALECT = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The characters that Spark percent-encodes in the name of a partition folder.
_UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def write_csv(rows: DataFrame, folder: str, subfolder: str = "") -> None:
    """Export ``rows``, replacing any previous export. Empty input produces a header-only file."""
    with replacing_export(rows.sparkSession, folder) as staging_path:
        _csv_writer(rows).csv(f"{staging_path}/{subfolder}", header=True)


def write_csv_per_key(rows: DataFrame, keys: DataFrame, folder: str) -> None:
    """Export ``rows`` partitioned by key, with a header-only file for each key that has no rows.

    ``keys`` has a single column, the partition column, which must also be in ``rows``. It appears
    only in the subfolder names (see ``partition_folder_name``), not in the files. ``rows`` is
    evaluated more than once.
    """
    (key,) = keys.columns
    header_cols = [F.lit(name).alias(name) for name in rows.columns if name != key]
    headers = keys.join(rows.select(key).distinct(), key, "left_anti").select(
        key, *header_cols
    )
    with replacing_export(rows.sparkSession, folder) as staging_path:
        _csv_writer(rows).partitionBy(key).csv(staging_path, header=True)
        _csv_writer(headers).partitionBy(key).csv(staging_path, mode="append")


def partition_folder_name(column: str, value: str) -> str:
    """Return the partition folder name that Spark uses for this column and value."""
    return f"{column}={_UNSAFE_PATH_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', value)}"


def retire_export(spark: SparkSession, folder: str) -> None:
    """Archive the export in ``folder``, if any. Raise if the folder contains anything else."""
    export = SharedPath(spark, folder)
    for name in export.child_names():
        if not (name.startswith("part-") or "=" in name or name == "_SUCCESS"):
            raise FileExistsError(
                f"{export} holds {name}, which is not part of an export"
            )
    if export.exists():
        archive = export.parent / "_replaced"
        archive.make_folder()
        export.move_to(archive / f"{export.name}-{uuid4().hex[:12]}")


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. Empty fields become nulls."""
    options = {
        **_DIALECT,
        "header": True,
        "multiLine": True,
        "recursiveFileLookup": True,
    }
    return spark.read.schema(schema).options(**options).csv(folder)


def export_position_columns() -> list[Column]:
    """Return the columns to select from ``read_csv`` for use by ``number_exported_rows``."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_position"),
    ]


def number_exported_rows(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Replace the ``export_position_columns`` with a sequential ``row_no``.

    ``partition_cols`` identify the export a row belongs to, so each is numbered separately.
    """
    numbered = running_totals(
        rows,
        within=partition_cols,
        blocks=["_file"],
        order=["_position"],
        row_no=F.lit(1),
    )
    return numbered.drop("_file", "_position")


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw text of each data record in an export as ``csv_record``.

    A line continues the previous record if an odd number of quotes precede it in its file.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("position"),
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    file_window = Window.partitionBy("file").orderBy("position")
    cumulative = file_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    record_lines = F.sort_array(F.collect_list(F.struct("position", "value")))["value"]
    return (
        lines.withColumn(
            "starts", (F.sum("quotes").over(cumulative) - F.col("quotes")) % 2 == 0
        )
        .withColumn("record", F.count_if("starts").over(cumulative))
        .filter(F.col("record") > 1)
        .groupBy("file", "record")
        .agg(F.array_join(record_lines, "\n").alias("csv_record"))
        .select("csv_record")
    )


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)


@contextmanager
def replacing_export(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the ``with`` block succeeds."""
    target = SharedPath(spark, folder)
    staging_folder = TemporaryFolder(spark, target.parent / f"_pending-{uuid4().hex}")
    try:
        yield str(staging_folder / target.name)
        retire_export(spark, folder)
        (staging_folder / target.name).move_to(target)
    finally:
        staging_folder.remove()
