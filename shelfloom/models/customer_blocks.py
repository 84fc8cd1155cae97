"""Partition reviews by customer into blocks that stay cached across solver iterations.

Customers are hash-partitioned into ``block`` and products into ``home`` partitions. A *cell* holds
the data for one ``(home, block)`` pair and lists its distinct products. Both sides cache the cell's
layout, so each iteration shuffles only numeric arrays in that order, as in blocked alternating
least squares (ALS).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.staging import stage_bulky

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_PAIRS = 500_000

_CELL_SCHEMA = (
    "home long, block long, products array<string>, "
    "runs array<int>, customers array<int>, n array<long>"
)
_VECTOR_SCHEMA = "home long, block long, numbers array<double>"


@contextmanager
def customer_blocks(
    pairs: DataFrame, ridge: float
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes each product's customer bias correction from ``guess``.

    The correction is returned as ``absorbed``. ``pairs`` has ``product_asin, customer_id, n``, and
    each customer's rows must fit in a single task.
    """
    num_blocks = max(ceil(pairs.count() / BLOCK_PAIRS), 1)
    keys = ["product_asin", "customer_id"]
    partition_ids = (F.pmod(F.xxhash64(key), F.lit(num_blocks)) for key in keys)
    keyed_pairs = pairs.dropna(subset=keys).select(*partition_ids, *keys, "n")
    partitioned = keyed_pairs.toDF("home", "block", *keys, "n").repartition(
        num_blocks, "block"
    )
    cells = stage_bulky(
        partitioned.groupBy("block").applyInArrow(_pack_cells, _CELL_SCHEMA)
    )
    product_cells = (
        cells.select("home", "block", "products")
        .repartition(num_blocks, "home")
        .persist()
    )
    customer_cells = cells.drop("products").repartition(num_blocks, "block").persist()

    def apply_cogrouped(
        cached: DataFrame, updates: DataFrame, key: str, func: Callable, schema: str
    ) -> DataFrame:
        grouped_updates = updates.repartition(num_blocks, key).groupBy(key)
        return cached.groupBy(key).cogroup(grouped_updates).applyInArrow(func, schema)

    def compute_corrections(state: DataFrame) -> DataFrame:
        product_partition = F.pmod(F.xxhash64("product_asin"), F.lit(num_blocks)).alias(
            "home"
        )
        keyed_state = state.select(product_partition, "product_asin", "guess")
        guesses = apply_cogrouped(
            product_cells, keyed_state, "home", _scatter_guesses, _VECTOR_SCHEMA
        )
        parts = apply_cogrouped(
            customer_cells,
            guesses,
            "block",
            lambda a, b: _compute_partial_corrections(a, b, ridge),
            _VECTOR_SCHEMA,
        )
        return apply_cogrouped(
            product_cells,
            parts,
            "home",
            _sum_partial_corrections,
            "product_asin string, absorbed double",
        )

    try:
        yield compute_corrections
    finally:
        product_cells.unpersist()
        customer_cells.unpersist()


def _flatten_column(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks().flatten()


def _split_by_cell(
    cells: pa.Table, reference_col: str, values: pa.Array | np.ndarray
) -> pa.Table:
    """Split ``values`` into one list per cell, matching the list lengths in ``reference_col``."""
    offsets = np.cumsum(
        [0, *pc.list_value_length(cells[reference_col]).to_numpy()], dtype=np.int32
    )
    lists = pa.ListArray.from_arrays(offsets, values)
    return cells.select(["home", "block"]).append_column("numbers", lists)


def _pack_cells(pairs: pa.Table) -> pa.Table:
    """Build a block's cells. Each product has a run of block-local indices in ``customers``."""
    pairs = pairs.sort_by([("home", "ascending"), ("product_asin", "ascending")])
    products, customers = (
        pairs[name].combine_chunks().dictionary_encode()
        for name in ("product_asin", "customer_id")
    )
    product_indices = products.indices.to_numpy()
    cell_starts = np.unique(pairs["home"].to_numpy(), return_index=True)[1]
    pair_offsets = np.append(cell_starts, len(pairs)).astype(np.int32)
    product_offsets = np.append(
        product_indices[cell_starts], len(products.dictionary)
    ).astype(np.int32)
    to_list_array = pa.ListArray.from_arrays
    return pa.table(
        {
            **{name: pairs[name].take(cell_starts) for name in ("home", "block")},
            "products": to_list_array(product_offsets, products.dictionary),
            "runs": to_list_array(
                product_offsets, np.bincount(product_indices).astype(np.int32)
            ),
            "customers": to_list_array(pair_offsets, customers.indices),
            "n": to_list_array(pair_offsets, pairs["n"].combine_chunks()),
        }
    )


def _scatter_guesses(cells: pa.Table, state: pa.Table) -> pa.Table:
    indices = pc.index_in(
        _flatten_column(cells, "products"), state["product_asin"].combine_chunks()
    )
    return _split_by_cell(
        cells, "products", state["guess"].combine_chunks().take(indices)
    )


def _compute_partial_corrections(
    cells: pa.Table, guesses: pa.Table, ridge: float
) -> pa.Table:
    cells, guess = (
        cells.sort_by("home"),
        _flatten_column(guesses.sort_by("home"), "numbers").to_numpy(),
    )
    run_lengths, customer_indices, n = (
        _flatten_column(cells, name).to_numpy() for name in ("runs", "customers", "n")
    )
    product_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    customer_bias = np.bincount(customer_indices, n * guess[product_indices]) / (
        np.bincount(customer_indices, n) + ridge
    )
    return _split_by_cell(
        cells, "runs", np.bincount(product_indices, n * customer_bias[customer_indices])
    )


def _sum_partial_corrections(cells: pa.Table, parts: pa.Table) -> pa.Table:
    products = _flatten_column(cells.sort_by("block"), "products").dictionary_encode()
    corrections = _flatten_column(parts.sort_by("block"), "numbers").to_numpy()
    totals = np.bincount(products.indices.to_numpy(), corrections)
    return pa.table({"product_asin": products.dictionary, "absorbed": totals})
