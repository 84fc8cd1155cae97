"""Task-level kernels for the Jaccard join, each run on a bounded block of sets or index slice.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set
Relations in Exact Set Similarity Join" (PVLDB 2017). Sets are sorted arrays of distinct tokens, and
thresholds are integer percentages, so every comparison is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfloom.llm.batches import expand_ranges, run_starts

_MATRIX_COLUMNS = 4096


def min_overlap(size, percent: int):
    """Return the minimum overlap a set of this size needs with any set to meet the threshold."""
    return -(-percent * size // 100)


def required_pair_overlap(size, other_size, percent: int):
    """Return the minimum overlap two sets of these sizes need to meet the threshold."""
    return -(-percent * (size + other_size) // (100 + percent))


def holds(sorted_set: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the ``tokens`` present in ``sorted_set``, which must be non-empty."""
    return sorted_set.take(np.searchsorted(sorted_set, tokens), mode="clip") == tokens


@dataclass(frozen=True)
class Block:
    """Sets delta-encoded against a ``pivot``: set ``member[i]`` adds or removes ``changed[i]``."""

    pivot: np.ndarray
    sizes: np.ndarray
    member: np.ndarray
    changed: np.ndarray

    def tokens(self, member: int) -> np.ndarray:
        return np.setxor1d(
            self.pivot, self.changed[self.member == member], assume_unique=True
        )

    def overlaps(self, other: Block) -> np.ndarray:
        """Return the pairwise intersection sizes between the members of this block and ``other``.

        Only the two pivots are intersected. With ``x = P + dx`` and ``y = Q + dy`` as signed
        indicator vectors, ``x.y = P.Q + dx.Q + P.dy + dx.dy``, so each result is derived from the
        pivot overlap at a cost that depends only on the deltas.
        """
        pivot_overlap = np.count_nonzero(holds(self.pivot, other.pivot))
        overlaps = (
            pivot_overlap + self._gains(other.pivot)[:, None] + other._gains(self.pivot)
        )
        shared_changes = np.intersect1d(self.changed, other.changed)
        for start in range(0, len(shared_changes), _MATRIX_COLUMNS):
            tokens = shared_changes[start : start + _MATRIX_COLUMNS]
            overlaps += (self._changes(tokens) @ other._changes(tokens).T).astype(
                np.int64
            )
        return overlaps

    def links(self, other: Block, percent: int) -> np.ndarray:
        return self.overlaps(other) >= required_pair_overlap(
            self.sizes[:, None], other.sizes, percent
        )

    def _signs(self) -> np.ndarray:
        return np.where(holds(self.pivot, self.changed), -1, 1)

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        weights = self._signs() * holds(tokens, self.changed)
        return np.bincount(self.member, weights, len(self.sizes)).astype(np.int64)

    def _changes(self, tokens: np.ndarray) -> np.ndarray:
        in_tokens = holds(tokens, self.changed)
        matrix = np.zeros((len(self.sizes), len(tokens)), np.float32)
        columns = np.searchsorted(tokens, self.changed[in_tokens])
        matrix[self.member[in_tokens], columns] = self._signs()[in_tokens]
        return matrix


def prefix(
    tokens: np.ndarray, common_tokens: np.ndarray, frequencies: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``common_tokens`` in a set's prefix and their positions, for prefix filtering.

    Tokens are ordered by frequency, then by value. Tokens outside ``common_tokens`` sort first;
    they occupy positions but cannot produce candidate pairs.
    """
    shared = tokens[holds(common_tokens, tokens)]
    prefix_length = max(len(shared) - min_overlap(len(tokens), percent) + 1, 0)
    rarest = np.argsort(
        frequencies[np.searchsorted(common_tokens, shared)], kind="stable"
    )[:prefix_length]
    return shared[rarest], len(tokens) - len(shared) + np.arange(len(rarest))


def probe_inverted_lists(
    list_ids: np.ndarray, size: np.ndarray, position: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry pairs within each inverted list that pass the length and position filters.

    Each list is split into runs of equal set size, sorted by position. An entry probes only the
    runs whose size can still meet the threshold. The scan of a run stops at the first entry with
    too few remaining tokens, skipping the rest.
    """
    order = np.lexsort((position, size, list_ids))
    list_keys = list_ids[order] << 32
    size = size[order]
    position = position[order]
    starts = run_starts(list_keys | size)
    run_keys = (list_keys | size)[starts]
    entry_keys = np.searchsorted(run_keys, list_keys | size) << 32 | position

    max_size = np.clip((100 + percent) * (size - position) // percent - size, 0, size)
    first_run = np.searchsorted(run_keys, list_keys | min_overlap(size, percent))
    run_counts = np.maximum(
        np.searchsorted(run_keys, list_keys | max_size, "right") - first_run, 0
    )
    probes = np.repeat(np.arange(len(size)), run_counts)
    runs = expand_ranges(first_run, run_counts)

    run_set_size = size[starts[runs]]
    max_position = run_set_size - required_pair_overlap(
        run_set_size, size[probes], percent
    )
    scan_counts = (
        np.searchsorted(entry_keys, (runs << 32) + max_position, "right") - starts[runs]
    )
    return (
        order[np.repeat(probes, scan_counts)],
        order[expand_ranges(starts[runs], scan_counts)],
    )


def find_component_ids(
    adjacency: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of ``adjacency`` with its connected component's minimum row id."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_ids = np.where(adjacency, row_ids[:, None], sentinel).min(axis=0)
        new_row_ids = np.minimum(
            np.where(adjacency, column_ids, sentinel).min(axis=1), row_ids
        )
        if np.array_equal(new_row_ids, row_ids):
            return row_ids, column_ids
        row_ids = new_row_ids
