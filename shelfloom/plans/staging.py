"""Intermediate results, materialized as Parquet under ``spark.checkpoint.dir``.

Staging truncates lineage, survives executor loss, allows column pruning for each consumer, and
gives the planner actual sizes instead of estimates.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfloom.session import is_local
from shelfloom.sources.files import TemporaryFolder

# Session config key for the broadcast size limit in bytes, and its default.
BROADCAST_LIMIT_KEY = "spark.shelfloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Staged files are mostly keys and scores and are scanned in full, so dictionary encoding and
# statistics would double the write cost with no benefit.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str = "stage") -> TemporaryFolder:
    """Return a new shared folder that lasts until its ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(
        spark, f"{shared_folder(spark)}/shelfloom-{label}-{uuid4().hex}"
    )
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within this context on exit."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


@dataclass(frozen=True)
class Staged:
    """A staged result and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    bytes: int
    metrics: dict[str, Any]
    folder: TemporaryFolder

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes < self._limit

    @property
    def _limit(self) -> int:
        return int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def compact(self) -> DataFrame:
        """Return the rows, coalesced to one partition if they total only a few megabytes.

        Intended for linear-cost steps. Joins and aggregations on a single partition avoid a
        shuffle, which would cost more than the operations themselves.
        """
        return self.rows.coalesce(1) if 4 * self.bytes < self._limit else self.rows

    def as_lookup(self) -> DataFrame:
        """Return the rows, with a broadcast hint if their measured size is under the limit."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def replaced_by(self, rows: DataFrame, **metrics: Column) -> Staged:
        """Stage the next iteration's result and delete this one's files."""
        next_staged = stage_with_metrics(rows, **metrics)
        self.folder.remove()
        return next_staged


def stage(
    rows: DataFrame, session: SparkSession | None = None, split_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` and return a scan of the result, in ``session`` if one is given.

    The output is partitioned by ``split_by``, if given, so filters on it can prune partitions.
    """
    session = session or rows.sparkSession
    return _write(rows, scratch_folder(session), session, split_by)


def stage_bulky(rows: DataFrame) -> DataFrame:
    """Stage a result about as large as the input, using a slower codec that compresses better."""
    spark = rows.sparkSession
    return _write(rows, scratch_folder(spark), spark, compression="zstd")


def stage_with_metrics(rows: DataFrame, **metrics: Column) -> Staged:
    """Stage ``rows`` and evaluate the aggregates in ``metrics`` in the same pass."""
    return _write_with_metrics(rows, scratch_folder(rows.sparkSession), metrics)


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], **metrics: Column
) -> Staged:
    """Stage the result of ``compute`` with metrics, then delete the intermediates it staged."""
    folder = scratch_folder(spark)
    with scratch_scope():
        return _write_with_metrics(compute(), folder, metrics)


def _write_with_metrics(
    rows: DataFrame, folder: TemporaryFolder, metrics: dict[str, Column]
) -> Staged:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    total_bytes = F.expr(f"sum({_byte_size_sql(rows.schema)})").alias("_bytes")
    observed = rows.observe(
        observation, F.count("*").alias("_rows"), total_bytes, *metric_exprs
    )
    staged_rows = _write(observed, folder, rows.sparkSession)
    values = dict(observation.get)
    return Staged(
        staged_rows, values.pop("_rows"), values.pop("_bytes") or 0, values, folder
    )


def _byte_size_sql(data_type: DataType, value_sql: str = "") -> str:
    """Build a SQL expression for a value's in-memory size in bytes, excluding its 8-byte slot.

    Without ``value_sql``, ``data_type`` is the row schema. Compressed file sizes would
    underestimate the in-memory size.
    """
    if isinstance(data_type, StringType | BinaryType):
        return f"bigint(ifnull(octet_length({value_sql}), 0))"
    if isinstance(data_type, StructType):
        prefix = value_sql and f"{value_sql}."
        field_sizes = [
            _byte_size_sql(f.dataType, f"{prefix}`{f.name.replace('`', '``')}`")
            for f in data_type
        ]
        return " + ".join([f"{8 * (len(data_type) + 1)}L", *filter(None, field_sizes)])
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _byte_size_sql(ArrayType(entry_type), f"map_entries({value_sql})")
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_sql(data_type.elementType, "element")
        payload_size = (
            element_size
            and f" + aggregate({value_sql}, 0L, (total, element) -> total + {element_size})"
        )
        return f"ifnull(16L + 8L * array_size({value_sql}){payload_size}, 0L)"
    return ""


def _write(
    rows: DataFrame,
    folder: TemporaryFolder,
    session: SparkSession,
    split_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    rows.write.options(**_FAST_PARQUET_OPTIONS).parquet(
        str(folder), "append", split_by, compression
    )
    return session.read.schema(rows.schema).parquet(str(folder))
