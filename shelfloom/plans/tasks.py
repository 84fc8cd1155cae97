"""Partition sizing based on row count.

Spark sizes shuffle partitions by compressed bytes, but a hash table of short keys needs ten times
that in memory. Here each task gets a fixed number of rows, so its memory use does not grow with
the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.staging import Staged, stage_with_metrics

TASK_ROWS = 250_000
# Hot keys are detected by sampling one row in this many. A missed key only affects performance.
_SAMPLING_STEP = 64


@dataclass(frozen=True)
class Tasks:
    """The task ``count`` for a table. If it fits in one task, partitioning is left to Spark."""

    count: int

    @classmethod
    def of(cls, rows: DataFrame) -> Tasks:
        """Size the tasks for ``rows``. This triggers a count, so they should be stored or staged."""
        return cls(_estimate_task_count(rows))

    @classmethod
    def of_join(cls, left: DataFrame, right: DataFrame) -> Tasks:
        """Size the tasks for the larger of two stored or staged tables, so partitions of both fit."""
        return cls(max(_estimate_task_count(left), _estimate_task_count(right)))

    def by(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``rows`` by ``keys``. Groupings that include the keys need no further shuffle."""
        return rows.repartition(self.count, *keys) if self.count > 1 else rows

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Hint a shuffle hash join on the smaller side, so the larger side needs no sort."""
        return rows.hint("shuffle_hash") if self.count > 1 else rows

    def sums(
        self, rows: DataFrame, key: str, *extra_keys: str, **amounts: Column
    ) -> DataFrame:
        """Sum each amount per group, partitioned by ``key``. Salting spreads out hot keys."""
        keys = [key, *extra_keys]
        sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
        if self.count == 1:
            return rows.groupBy(*keys).agg(*sum_exprs)
        salted = rows.withColumn(
            "_salt", F.pmod(F.hash(*rows.columns), F.lit(self.count))
        )
        partial_sums = (
            self.by(salted, key, "_salt")
            .groupBy(*keys, "_salt")
            .agg(*sum_exprs)
            .drop("_salt")
        )
        return (
            self.by(partial_sums, key)
            .groupBy(*keys)
            .agg(*(F.sum(n).alias(n) for n in amounts))
        )


def _estimate_task_count(rows: DataFrame) -> int:
    min_tasks = ceil(rows.count() / TASK_ROWS)
    return (
        max(min_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if min_tasks > 1
        else 1
    )


def _detect_hot_keys(rows: DataFrame, *keys: str) -> DataFrame:
    sampled_groups = rows.filter(F.hash(*rows.columns) % _SAMPLING_STEP == 0).groupBy(
        *keys
    )
    num_splits = F.ceil(F.count("*") * _SAMPLING_STEP / TASK_ROWS).cast("int")
    return sampled_groups.agg(num_splits.alias("_pieces")).filter(F.col("_pieces") > 1)


def compute_hot_key_splits(rows: DataFrame, *keys: str) -> Staged:
    """Stage the ``keys`` with too many rows for one task, with their split count in ``_pieces``."""
    return stage_with_metrics(_detect_hot_keys(rows, *keys))


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split distinct, staged ``rows`` into regular rows and hot-key rows (``None`` if no key is hot)."""
    hot_keys = stage_with_metrics(_detect_hot_keys(rows, key).select(key))
    if not hot_keys.count:
        return rows, None
    return rows.join(hot_keys.as_lookup(), key, "anti"), rows.join(
        hot_keys.as_lookup(), key, "semi"
    )
