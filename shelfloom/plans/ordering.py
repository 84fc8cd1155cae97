"""Ranks, sequential IDs and running totals that never process a whole group in one task.

A plain window sorts each group in a single task. Here an ordered group is split into *blocks* of
bounded size. The window runs within each block, and values that cross block boundaries are
computed from a summary with one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfloom.plans.staging import stage, stage_with_metrics

Order = Sequence[Column | str]


def top_k(
    rows: DataFrame, k: int, *, within: Sequence[str], order: Order, rank: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    Each task keeps only its local top ``k`` rows per group before the shuffle, which limits skew
    from hot groups. Spark applies this optimization itself up to a threshold on ``k``; above it,
    the rows are salted and pre-filtered explicitly.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), F.lit(1024)))
        rows = _rank_and_limit(salted, k, [*within, "_salt"], order, rank).drop(
            "_salt", rank
        )
    return _rank_and_limit(rows, k, within, order, rank).withColumn(
        rank, F.col(rank).cast("bigint")
    )


def _rank_and_limit(
    rows: DataFrame, k: int, within: Sequence[str], order: Order, rank: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= k)


def assign_range_blocks(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition ID as ``block``.

    Spark picks the range boundaries by sampling, so the result is staged to keep them fixed.
    """
    return stage(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def _block_offsets(
    rows: DataFrame,
    within: Sequence[str],
    blocks: Sequence[str],
    amounts: dict[str, Column],
    blocks_per_span: int | None = None,
) -> DataFrame:
    """For each block, sum ``amounts`` over the preceding blocks of its group, if there are any."""
    sum_exprs = [F.sum(name).alias(name) for name in amounts]
    totals = rows.withColumns(amounts).groupBy(*within, *blocks).agg(*sum_exprs)

    def sum_preceding(name: str, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order)
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if blocks_per_span is None:
        offsets = totals.withColumns(
            {name: sum_preceding(name, within, blocks) for name in amounts}
        )
        return offsets.dropna(how="all", subset=list(amounts))
    span_keys = [*blocks[:-1], "_span"]
    totals = totals.withColumn("_span", F.expr(f"{blocks[-1]} DIV {blocks_per_span}"))
    span_amounts = {f"{name}_span": F.col(name) for name in amounts}
    span_offsets = _block_offsets(totals, within, span_keys, span_amounts)
    local_offsets = {
        name: F.zeroifnull(sum_preceding(name, [*within, *span_keys], blocks))
        for name in amounts
    }
    total_offsets = (
        (F.col(name) + F.zeroifnull(f"{name}_span")).alias(name) for name in amounts
    )
    joined = totals.withColumns(local_offsets).join(
        span_offsets, [*within, *span_keys], "left"
    )
    return joined.select(*within, *blocks, *total_offsets)


def running_totals(
    rows: DataFrame,
    *,
    within: Sequence[str] = (),
    blocks: Sequence[str] = ("block",),
    order: Order,
    blocks_per_span: int | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add the running sum of each amount per group, ordered by ``blocks`` and then ``order``.

    ``rows`` is evaluated twice, and its group and block columns must not be null. If a group has
    too many blocks for one task, ``blocks_per_span`` adds a second aggregation level on the last
    block column.
    """
    keys = [*within, *blocks]
    offset_amounts = {f"_{name}_before": amount for name, amount in amounts.items()}
    offsets = _block_offsets(rows, within, blocks, offset_amounts, blocks_per_span)
    block_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(offsets, keys, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_{name}_before") for name in amounts}
        )
        .drop(*offset_amounts)
    )


def row_index_in_task() -> Column:
    """Return a zero-based index over the rows this expression is evaluated for in each task."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def running_counts(
    rows: DataFrame,
    conditions: Mapping[str, Column],
    *,
    within: Sequence[str] = (),
    session: SparkSession | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Add a running count per group for each condition, without shuffling the rows.

    The rows of each ``block`` must already be contiguous and sorted within one task, as they are
    after a scan. Each task computes local counts while staging its rows, and a per-block offset is
    then added. Conditions must not be null. ``session`` and ``split_by`` are as in ``stage``.
    """
    # A branch is evaluated only for the rows that take it, so each index counts only those rows.
    local_counts = {
        name: F.when(condition, row_index_in_task() + 1).otherwise(
            F.col("_row") - row_index_in_task()
        )
        for name, condition in conditions.items()
    }
    counted = (
        rows.withColumn("_row", row_index_in_task())
        .withColumns(local_counts)
        .drop("_row")
    )
    staged = stage(counted, session, split_by)
    block_counts = staged.groupBy("block", *within).agg(
        *(F.max(name).alias(name) for name in conditions),
        *(
            F.count_if(condition).alias(f"_{name}")
            for name, condition in conditions.items()
        ),
    )
    running_window = (
        Window.partitionBy(*within)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_exprs = {
        f"_{name}": F.sum(f"_{name}").over(running_window) - F.col(name)
        for name in conditions
    }
    offsets = stage_with_metrics(
        block_counts.withColumns(offset_exprs).drop(*conditions)
    ).as_lookup()
    return (
        staged.join(offsets, ["block", *within])
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in conditions})
        .drop(*offset_exprs)
    )


def assign_sequential_ids(
    rows: DataFrame, name: str, *, order: Order, after: int = 0
) -> DataFrame:
    """Assign consecutive IDs starting at ``after + 1``, at the cost of one distributed sort."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    with_blocks = ordered.withColumn("block", F.spark_partition_id())
    numbered = running_counts(with_blocks, {name: F.lit(True)})
    return numbered.withColumn(name, F.col(name) + after).drop("block")


def number_rows(
    rows: DataFrame, name: str, *, within: Sequence[str], order: Order
) -> DataFrame:
    """Number each group's rows consecutively from 1, regardless of group size."""
    with_blocks = assign_range_blocks(rows, [*within, *order])
    return running_totals(
        with_blocks, within=within, order=order, **{name: F.lit(1)}
    ).drop("block")


def with_previous(
    rows: DataFrame, name: str, value: Column, *, within: Sequence[str], order: str
) -> DataFrame:
    """Add ``value`` from the group's previous row. ``rows`` must have a ``block`` column."""
    return _with_adjacent_value(rows, name, value, within, order, F.lag, F.max_by)


def with_next(
    rows: DataFrame, name: str, value: Column, *, within: Sequence[str], order: str
) -> DataFrame:
    """Add ``value`` from the group's next row. ``rows`` must have a ``block`` column."""
    return _with_adjacent_value(rows, name, value, within, order, F.lead, F.min_by)


def _with_adjacent_value(
    rows: DataFrame,
    name: str,
    value: Column,
    within: Sequence[str],
    order: str,
    shift_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> DataFrame:
    keys = [*within, "block"]
    boundaries = rows.groupBy(*keys).agg(boundary_agg(value, order).alias("_across"))
    cross_block_values = boundaries.withColumn(
        "_across",
        shift_fn("_across").over(Window.partitionBy(*within).orderBy("block")),
    ).filter(F.col("_across").isNotNull())
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the block.
    in_block_value = shift_fn(F.struct(value.alias("value"))).over(
        Window.partitionBy(*keys).orderBy(order)
    )
    return (
        rows.withColumn("_inside", in_block_value)
        .join(cross_block_values, keys, "left")
        .withColumn(name, F.nvl2("_inside", "_inside.value", "_across"))
        .drop("_inside", "_across")
    )
