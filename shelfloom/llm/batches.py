"""Helpers for processing Arrow batches inside tasks, in slices that bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.session import ARROW_BATCH_BYTES_KEY, SETTINGS

SLICE_BYTES = int(SETTINGS[ARROW_BATCH_BYTES_KEY])

Batches = Iterable[pa.RecordBatch]


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an entry point to set an Arrow batch size suited to text, if none is configured.

    Sessions from ``build_session`` already have this setting. Operators never modify a session.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
            spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper


class WorkerCache:
    """A cache local to each Python worker, shared by successive tasks of one job.

    Each worker unpickles its own copy of a broadcast once, and frees it when it moves on to other
    work. Entries are never shared between workers, so cache only values that can be recomputed.
    """

    def __init__(self, spark: SparkSession):
        self._copies = spark.sparkContext.broadcast({})

    @property
    def entries(self) -> dict:
        return self._copies.value


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split rows into contiguous slices of about ``target_weight``. No row is split or dropped."""
    slice_ids = (np.cumsum(weights) - weights) // target_weight
    offsets = [*run_starts(slice_ids).tolist(), len(weights)]
    return map(slice, offsets, offsets[1:])


def slice_by_text_size(texts: pa.Array) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def rebatch_by_text_size(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``SLICE_BYTES`` in its ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in slice_by_text_size(batch["text"])
    )


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Build a text UDF. Each task calls ``make_transform`` once and applies its result per slice."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        return (
            transform(texts[rows])
            for texts in batches
            for rows in slice_by_text_size(texts)
        )

    return F.arrow_udf(process_batches, return_type)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return one binary element per segment of ``values`` between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into lists whose lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def list_lengths(values: pa.Array) -> np.ndarray:
    return values.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive ``offsets``; empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
