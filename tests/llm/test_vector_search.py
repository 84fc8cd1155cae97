from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm.batches import counts_to_offsets
from shelfloom.llm.max_score import TopK, SparseVectors
from shelfloom.llm.vector_search import quantize_vectors, search
from tests.llm.corpus import table
from tests.support import assert_same_rows

DENSE_SCHEMA = "vec_id long, embedding array<float>"
SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_top_k(
    queries: list[tuple], rows: list[tuple], k: int, skip_own: bool
) -> list:
    hits = []
    for query_id, *query in queries:
        query_weights = Counter()
        for term, weight in zip(*query):
            query_weights[term] += weight
        candidates = (row for row in rows if not skip_own or row[0] != query_id)
        scored = sorted(
            (-sum(query_weights[t] * w for t, w in zip(*row)), vec_id)
            for vec_id, *row in candidates
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return hits


def packed(rows: list[tuple]) -> SparseVectors:
    flat_arrays = (
        np.array([x for row in rows for x in row[i]], np.int64) for i in (1, 2)
    )
    offsets = counts_to_offsets([len(terms) for _, terms, _ in rows])
    return SparseVectors(
        np.array([row[0] for row in rows], np.int64), offsets, *flat_arrays
    )


def run_exact_search(queries: list[tuple], rows: list[tuple], k: int) -> TopK:
    top_k = TopK(packed(queries), packed(rows), k, skip_own=True)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(queries, rows, k, True)
    ]
    assert [*zip(*top_k.hits())] == expected
    return top_k


def make_sparse_vectors(rng: random.Random, count: int) -> list[tuple]:
    """Generate sparse vector rows where frequent terms have lower weights, as in TF-IDF."""
    term_sets = ({int(3000 ** rng.random()) for _ in range(12)} for _ in range(count))
    return [
        (
            vec_id,
            [*terms],
            [term.bit_length() ** 2 + rng.randrange(3) for term in terms],
        )
        for vec_id, terms in enumerate(term_sets)
    ]


POSTINGS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 12), st.integers(-3, 3)), max_size=5
)


@given(st.lists(POSTINGS_STRATEGY, max_size=40), st.integers(1, 6), st.integers(1, 8))
@settings(deadline=None, max_examples=60)
def test_single_shard_handles_negative_weights_ties_and_duplicate_terms(
    vectors, copies, k
):
    rows = [
        (i, [t for t, _ in v], [w for _, w in v])
        for i, v in enumerate(vectors * copies)
    ]
    run_exact_search(rows[:8], rows, k)


def test_pruning_skips_most_postings_of_frequent_terms():
    rows = make_sparse_vectors(random.Random(1), 12_000)
    queries = rows[::600]
    posting_counts = Counter(term for _, terms, _ in rows for term in terms)
    total_postings = sum(
        posting_counts[term] for _, terms, _ in queries for term in terms
    )
    assert run_exact_search(queries, rows, 10).postings_read < total_postings / 10


def test_large_weights_score_exactly_or_raise_overflow_error():
    rows = [(i, [0, 1], [2**29 + i % 7, i % 5 - 2**28]) for i in range(200)]
    run_exact_search(rows[:3], rows, 9)
    with pytest.raises(OverflowError):
        run_exact_search([(0, [0], [2**40])], rows, 1)


@pytest.mark.parametrize("tile_postings", [400, 1 << 21])
def test_sharded_search_matches_brute_force(spark, tile_postings):
    rows = make_sparse_vectors(random.Random(2), 600)
    rows += [(1000 + i, *rows[0][1:]) for i in range(300)] + [rows[5], (-1, [], [])]
    queries = [*rows[:600:12], rows[-1]]
    invalid_rows = [
        (None, [1], [9]),
        (-2, None, [9]),
        (-3, [1], [None]),
        (-4, [1, 2], [9]),
    ]
    tables = (
        table(spark, valid_rows + invalid_rows, SPARSE_SCHEMA)
        for valid_rows in (queries * 2, rows)
    )
    actual = search(*tables, 7, tile_postings=tile_postings)
    assert_same_rows(actual, brute_force_top_k(queries, rows, 7, skip_own=False))


def test_quantizes_dense_vectors_and_skips_invalid_vectors(spark):
    rng = np.random.default_rng(3)
    valid_embeddings = [
        *rng.normal(size=(1500, 16)).astype(np.float32).tolist(),
        [-1e-9, 0.5],
        [],
    ]
    invalid_embeddings = [None, [1.0, None], [math.nan], [1.0, -math.inf]]
    vectors = quantize_vectors(
        table(spark, enumerate(valid_embeddings + invalid_embeddings), DENSE_SCHEMA)
    )
    rows = [
        (i, range(len(v)), [math.floor(1024 * x) for x in v])
        for i, v in enumerate(valid_embeddings)
    ]
    actual = search(vectors.filter("vec_id >= 1480"), vectors, skip_own=True)
    assert_same_rows(actual, brute_force_top_k(rows[1480:], rows, 10, skip_own=True))


def test_handles_fewer_than_k_rows_and_empty_tables(spark):
    two_row_df = table(spark, [(1, [0], [2]), (2, [0], [-3])], SPARSE_SCHEMA)
    empty_df = table(spark, [], SPARSE_SCHEMA)
    assert_same_rows(
        search(two_row_df, two_row_df, skip_own=True), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        search(two_row_df, empty_df).collect()
        == search(empty_df, two_row_df).collect()
        == []
    )
