"""Exact top-k inner product search over sparse term weights or dense vectors.

Rows are hash-partitioned by id into *shards* and queries into *blocks*, both of bounded size, so
duplicate vectors and frequent terms do not skew task sizes. Each task indexes one shard and runs
one block of queries with MaxScore. Each query's hits are limited to k per task before the shuffle,
then merged across shards. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfloom.llm.batches import counts_to_offsets, list_lengths
from shelfloom.llm.max_score import TopK, SparseVectors
from shelfloom.plans.ordering import top_k

# Small indexes use smaller shards, down to this many postings, to keep all cores busy.
_MIN_SHARD_POSTINGS = 1 << 18


def quantize_vectors(
    df: DataFrame, vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Convert dense vectors to ``vec_id, terms, weights``, quantizing as ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = F.col(vector_col).cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return df.filter(is_finite).select(
        "vec_id",
        F.transform(vector_col, lambda _, index: index).alias("terms"),
        F.transform(components, lambda x: F.floor(scale * x)).alias("weights"),
    )


def search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    skip_own: bool = False,
    tile_postings: int = 1 << 21,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top-scoring rows per query.

    Both inputs have a ``vec_id`` and two integer arrays, ``terms`` and ``weights``. Missing terms
    have weight 0, so vectors may differ in length and an empty vector scores 0. Ties go to the
    smaller ``vec_id``. ``skip_own`` excludes rows with the same id as the query.

    Rows with any null or with mismatched array lengths are dropped. Duplicate corpus rows are
    returned as separate hits. Queries are deduplicated by id, keeping the vector that sorts first.
    Empty input returns no rows. ``tile_postings`` sets the shard and block size without affecting
    the result. If a score could overflow 62 bits, the job fails instead of ranking incorrectly.
    """
    if k < 1 or tile_postings < 1:
        raise ValueError("k and tile_postings must be positive")
    min_vector = F.min(F.struct("terms", "weights")).alias("vector")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(min_vector)
        .select("vec_id", "vector.*")
    )
    corpus = _filter_valid_vectors(corpus)
    num_postings = _sum_workload(corpus, F.size("terms") + 1)
    num_partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        num_postings // tile_postings + 1,
        min(num_postings // _MIN_SHARD_POSTINGS, num_partitions),
    )
    num_blocks = _sum_workload(queries, F.size("terms") + k) // tile_postings + 1

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = TopK(
            _to_sparse_vectors(block),
            _to_sparse_vectors(shard.sort_by("vec_id")),
            k,
            skip_own,
        ).hits()
        return pa.table([*hits], ["query_id", "vec_id", "score"])

    axis_sizes = {"block": num_blocks, "shard": num_shards}
    tiles = _partition_into_tiles(queries, "block", "shard", axis_sizes).cogroup(
        _partition_into_tiles(corpus, "shard", "block", axis_sizes)
    )
    hits = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    top_hits = top_k(
        hits, k, within=["query_id"], order=[F.desc("score"), "vec_id"], rank="rank"
    )
    return top_hits.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    array_cols = [F.col(name).cast("array<long>") for name in ("terms", "weights")]
    has_valid_arrays = F.forall(F.concat(*array_cols), F.isnotnull) & (
        F.size("terms") == F.size("weights")
    )
    valid_vectors = vectors.filter(F.isnotnull("vec_id") & has_valid_arrays)
    return valid_vectors.select(F.col("vec_id").cast("bigint"), *array_cols)


def _sum_workload(vectors: DataFrame, row_cost: Column) -> int:
    return vectors.agg(F.sum(row_cost)).first()[0] or 0


def _partition_into_tiles(
    vectors: DataFrame, hash_axis: str, replica_axis: str, axis_sizes: dict[str, int]
) -> GroupedData:
    """Hash-partition the vectors along ``hash_axis`` and replicate them along ``replica_axis``."""
    partitioned = vectors.withColumn(
        hash_axis,
        F.pmod(F.xxhash64("vec_id"), F.lit(axis_sizes[hash_axis])).cast("int"),
    )
    replicated = partitioned.withColumn(
        replica_axis,
        F.explode(F.sequence(F.lit(0), F.lit(axis_sizes[replica_axis] - 1))),
    )
    return replicated.groupBy("block", "shard")


def _to_sparse_vectors(table: pa.Table) -> SparseVectors:
    terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
    flattened = (np.asarray(column.flatten(), np.int64) for column in (terms, weights))
    return SparseVectors(
        np.asarray(table["vec_id"], np.int64),
        counts_to_offsets(list_lengths(terms)),
        *flattened,
    )
