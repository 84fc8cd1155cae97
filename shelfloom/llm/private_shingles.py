"""Compute a lower bound on each text's count of private shingles, those found in no other text.

A text with many private shingles cannot be a near-duplicate, which holds for most of a corpus.
Counting the shingles in one slice of the hash range, across all texts, is enough to prove this.
Shingles missed by the slice only loosen the bound, leaving the text to the similarity join.

Shingles are shuffled as packed arrays. Each task deduplicates them per batch of texts, so even a
shingle that occurs in a third of the corpus does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.batches import (
    Batches,
    to_binary_array,
    rebatch_by_text_size,
    to_bytes_and_offsets,
    run_starts,
)
from shelfloom.llm.words import hash_ngrams, hash_whitespace_tokens

# Each shingle needs at least two bytes of text, so a bucket holds at most about half this many.
_BUCKET_TEXT_BYTES = 1 << 22
_PACKED_SCHEMA = "bucket long, keys binary, values binary"
_SHARED_OWNER = 0


def count_private_shingles(
    texts: DataFrame, words: int, sample_fraction: float
) -> DataFrame:
    """Count each text's private shingles within ``sample_fraction`` of the hash range.

    Reads ``owner, text`` and returns ``owner, private``, where ``owner`` is a 64-bit hash of the
    text. Owners with no private shingles are omitted.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        int(text_bytes * sample_fraction / _BUCKET_TEXT_BYTES) + 1, num_partitions
    )

    def emit_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles = hash_ngrams(hash_whitespace_tokens(batch["text"]), words)
            sampled_idx = np.flatnonzero(
                shingles.values >> 56 < round(256 * sample_fraction)
            )
            counts = np.diff(np.searchsorted(sampled_idx, shingles.borders))
            owners = np.repeat(batch["owner"].to_numpy(), counts)
            tokens, owners = _resolve_token_owners(shingles.values[sampled_idx], owners)
            # Truncated hashes that collide in a bucket count as shared, so the lower bound holds.
            yield _pack_buckets(
                (tokens >> 32) % num_buckets, tokens.astype(np.uint32), owners
            )

    def count_by_owner(bucket: pa.Table) -> pa.Table:
        _, owners = _resolve_token_owners(*_unpack_bucket(bucket, np.uint32, np.int64))
        owners, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        return pa.table(
            _pack_buckets(owners % num_buckets, owners, counts.astype(np.int32))
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        counts = pa.table(
            [*_unpack_bucket(bucket, np.int64, np.int32)], ["owner", "count"]
        )
        totals = counts.group_by("owner", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return totals.rename_columns({"count_sum": "private"})

    partial_counts = (
        texts.mapInArrow(emit_shingles, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_by_owner, _PACKED_SCHEMA)
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "owner long, private long"
    )


def _resolve_token_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token and its owner, or ``_SHARED_OWNER`` if it has several."""
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    starts = run_starts(tokens)
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return tokens[starts], np.where(min_owner == max_owner, min_owner, _SHARED_OWNER)


def _pack_buckets(
    buckets: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(buckets)
    buckets = buckets[order].astype(np.int64)
    offsets = np.append(run_starts(buckets), len(buckets))
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "keys": to_binary_array(keys[order], offsets),
            "values": to_binary_array(values[order], offsets),
        }
    )


def _unpack_bucket(
    bucket: pa.Table, key_type: type, value_type: type
) -> tuple[np.ndarray, np.ndarray]:
    keys, _ = to_bytes_and_offsets(bucket["keys"].combine_chunks())
    values, _ = to_bytes_and_offsets(bucket["values"].combine_chunks())
    return keys.view(key_type), values.view(value_type)
