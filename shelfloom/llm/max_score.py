"""MaxScore (Turtle and Flood, 1995) for a batch of queries on one shard of an index.

The shard is scanned in *windows* of ascending ids. Before each window, every query has a threshold:
the score a row needs to enter its top k. The terms with the smallest upper bounds, whose sum is
below the threshold, are *non-essential*: no row can qualify on them alone. Only the posting lists
of the remaining *essential* terms are traversed. Non-essential terms are probed, largest bound
first, while a row can still reach the threshold. Weights may be negative; a missing term scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfloom.llm.batches import (
    counts_to_offsets,
    slice_by_weight,
    expand_ranges,
    owners,
    sums,
)

# Windows grow, so small early windows cheaply raise the threshold for later ones.
_FIRST_WINDOW, _LARGEST_WINDOW = 64, 8192
# Maximum number of partial scores or postings held in memory at once.
_MAX_MATRIX_CELLS = 1 << 20
# Sentinel below any score. Scores must stay within half of it so sums of bounds cannot overflow.
_NO_SCORE = -(2**62)


@dataclass(frozen=True)
class SparseVectors:
    """Sparse integer vectors in CSR layout; vector ``i`` starts at offset ``borders[i]``."""

    ids: np.ndarray
    borders: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice) -> SparseVectors:
        offsets = self.borders[rows.start : rows.stop + 1]
        span = slice(offsets[0], offsets[-1])
        return SparseVectors(
            self.ids[rows], offsets - offsets[0], self.terms[span], self.weights[span]
        )

    @property
    def owners(self) -> np.ndarray:
        return owners(np.diff(self.borders))


class PostingsWindow:
    """Posting lists and weight bounds for a window of rows. ``read`` counts postings accessed."""

    def __init__(self, rows: SparseVectors):
        self.size, self.read = len(rows), 0
        self._terms, list_idx = np.unique(rows.terms, return_inverse=True)
        self._keys, posting_idx = np.unique(
            list_idx * self.size + rows.owners, return_inverse=True
        )
        self._weights = np.zeros(len(self._keys), np.int64)
        np.add.at(self._weights, posting_idx, rows.weights)
        self._starts = np.searchsorted(
            self._keys, np.arange(len(self._terms)) * self.size
        )
        self._lengths = np.diff(self._starts, append=len(self._keys))
        self._highest = np.maximum.reduceat(self._weights, self._starts).clip(min=0)
        self._lowest = np.minimum.reduceat(self._weights, self._starts).clip(max=0)

        # Posting lists that cover at least a quarter of the rows are also stored as dense arrays.
        self._is_long = 4 * self._lengths >= self.size
        self._slots = np.cumsum(self._is_long) - 1
        self._unrolled = np.zeros(
            (np.count_nonzero(self._is_long), self.size), np.int64
        )
        is_dense = np.repeat(self._is_long, self._lengths)
        list_idx, row_idx = np.divmod(self._keys[is_dense], self.size)
        self._unrolled[self._slots[list_idx], row_idx] = self._weights[is_dense]

    def reaching(
        self, queries: SparseVectors, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query, row, score) arrays for all rows that meet each query's threshold."""
        in_window = np.isin(queries.terms, self._terms)
        query_idx = queries.owners[in_window]
        weights = queries.weights[in_window]
        list_idx = np.searchsorted(self._terms, queries.terms[in_window])
        max_abs_score = self._largest_score(query_idx, list_idx, weights)
        bounds = np.maximum(
            weights * self._highest[list_idx], weights * self._lowest[list_idx]
        )
        order = np.lexsort((bounds, query_idx))
        list_idx = list_idx[order]
        weights = weights[order]
        bounds = bounds[order]
        offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
        prefix_bounds = (
            counts_to_offsets(bounds)[:-1]
            - counts_to_offsets(bounds)[offsets[query_idx]]
        )

        # Use half the threshold: the full threshold would leave half of all dense rows to probe.
        non_essential = 2 * (prefix_bounds + bounds) < thresholds[query_idx]
        scores = np.zeros(
            (len(queries), self.size), np.float64 if max_abs_score < 2**52 else np.int64
        )
        self._traverse(
            scores,
            query_idx[~non_essential],
            list_idx[~non_essential],
            weights[~non_essential],
        )
        query, row = np.nonzero(
            scores >= (thresholds - sums(bounds * non_essential, offsets))[:, None]
        )
        score = scores[query, row].astype(np.int64)
        term = (offsets[:-1] + sums(non_essential, offsets))[query] - 1
        while len(query):
            done = term < offsets[query]
            yield query[done], row[done], score[done]
            query, row, score, term = (
                column[~done] for column in (query, row, score, term)
            )
            score += weights[term] * self._probe(list_idx[term], row)
            viable = score + prefix_bounds[term] >= thresholds[query]
            query, row, score, term = (
                query[viable],
                row[viable],
                score[viable],
                term[viable] - 1,
            )

    def _largest_score(
        self, query_idx: np.ndarray, list_idx: np.ndarray, weights: np.ndarray
    ) -> float:
        max_abs_weights = np.maximum(
            self._highest[list_idx], -self._lowest[list_idx].astype(np.float64)
        )
        max_abs_score = np.bincount(query_idx, np.abs(weights * max_abs_weights)).max(
            initial=0
        )
        if max_abs_score >= -_NO_SCORE / 2:
            raise OverflowError("the weights are too large for 64-bit scores")
        return max_abs_score

    def _traverse(
        self,
        scores: np.ndarray,
        query_idx: np.ndarray,
        list_idx: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Score full posting lists into ``scores``. Dense lists are read once for all queries."""
        self.read += int(self._lengths[list_idx].sum())
        is_dense = self._is_long[list_idx]
        slots, column = np.unique(self._slots[list_idx[is_dense]], return_inverse=True)
        query_matrix = np.zeros((len(scores), len(slots)), scores.dtype)
        np.add.at(query_matrix, (query_idx[is_dense], column), weights[is_dense])
        np.matmul(query_matrix, self._unrolled[slots].astype(scores.dtype), out=scores)

        sparse_terms = np.flatnonzero(~is_dense)
        for chunk in slice_by_weight(
            self._lengths[list_idx[sparse_terms]], _MAX_MATRIX_CELLS
        ):
            lengths = self._lengths[list_idx[sparse_terms[chunk]]]
            posting_idx = expand_ranges(
                self._starts[list_idx[sparse_terms[chunk]]], lengths
            )
            term = np.repeat(sparse_terms[chunk], lengths)
            cells = query_idx[term] * self.size + self._keys[posting_idx] % self.size
            contributions = weights[term] * self._weights[posting_idx]
            np.add.at(scores.ravel(), cells, contributions.astype(scores.dtype))

    def _probe(self, list_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.read += len(rows)
        is_dense = self._is_long[list_idx]
        weights = np.empty(len(rows), np.int64)
        weights[is_dense] = self._unrolled[
            self._slots[list_idx[is_dense]], rows[is_dense]
        ]
        lookup_keys = list_idx[~is_dense] * self.size + rows[~is_dense]
        posting_idx = np.searchsorted(self._keys, lookup_keys).clip(
            max=len(self._keys) - 1
        )
        weights[~is_dense] = self._weights[posting_idx] * (
            self._keys[posting_idx] == lookup_keys
        )
        return weights


class TopK:
    """The top ``k`` rows of one shard for each query, by score, with ties going to the lower id."""

    def __init__(
        self, queries: SparseVectors, shard: SparseVectors, k: int, skip_own: bool
    ):
        """``shard`` is sorted by ascending id, so a later row must exceed the k-th score."""
        self.postings_read = 0
        self._queries = queries
        self._k = k
        self._skip_own = skip_own
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        start = 0
        while start < len(shard):
            window_size = min(max(start, _FIRST_WINDOW), _LARGEST_WINDOW)
            self._search(shard[start : start + window_size])
            start += window_size

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row ids and scores of the top-k results."""
        query, rank = np.nonzero(self._scores > _NO_SCORE)
        return (
            self._queries.ids[query],
            self._ids[query, rank],
            self._scores[query, rank],
        )

    def _search(self, rows: SparseVectors) -> None:
        window = PostingsWindow(rows)
        batch_size = _MAX_MATRIX_CELLS // len(rows)
        for start in range(0, len(self._queries), batch_size):
            batch = slice(start, start + batch_size)
            queries = self._queries[batch]
            if candidates := list(
                window.reaching(queries, self._scores[batch, -1] + 1)
            ):
                query, row, score = map(np.concatenate, zip(*candidates))
                eligible = (queries.ids[query] != rows.ids[row]) | (not self._skip_own)
                self._admit(
                    start + query[eligible], rows.ids[row[eligible]], score[eligible]
                )
        self.postings_read += window.read

    def _admit(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        query = np.append(np.repeat(changed, self._k), query)
        ids = np.append(self._ids[changed], ids)
        scores = np.append(self._scores[changed], scores)
        order = np.lexsort((ids, -scores, query))
        top_k = order[
            np.searchsorted(query[order], changed)[:, None] + np.arange(self._k)
        ]
        self._ids[changed], self._scores[changed] = ids[top_k], scores[top_k]
