"""Spaced seeds (skip-grams): short, ordered word sequences that may contain gaps.

A seed's hash depends only on its words, not on the gaps. It therefore tolerates substitutions,
insertions and deletions between those words, which would break any contiguous n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfloom.llm.batches import expand_ranges, to_list_array, owners
from shelfloom.llm.words import Hashes, mix_hashes

SeedShape = tuple[int, ...]

# Word offsets relative to the seed's first word: any three words in a five-word window.
SPACED_SHAPES = [(0, *offsets) for offsets in combinations(range(1, 5), 2)]


class ItemSeeds(NamedTuple):
    """Parallel arrays of each seed's item row, hash and covered word positions within the item."""

    rows: np.ndarray
    seeds: np.ndarray
    covers: pa.Array


def get_seed_shapes(short_lengths: Iterable[int]) -> list[SeedShape]:
    """Return the spaced shapes plus one contiguous shape for each of ``short_lengths``."""
    return sorted({*SPACED_SHAPES, *(tuple(range(length)) for length in short_lengths)})


def select_item_seeds(
    items: Hashes, word_bits: np.ndarray, min_seed_bits: int, max_short_words: int
) -> ItemSeeds:
    """Select each item's distinct rare seeds, given the per-word surprisal in ``word_bits``.

    A seed is rare if its surprisal is at least ``min_seed_bits`` or it ranks in the rarer half of
    its item's seeds, so every item gets some. Items of up to ``max_short_words`` words form a
    single seed.
    """
    lengths, candidates = items.counts, []
    is_short = lengths <= max(max_short_words, 2)
    for shape, hashes in _hash_seeds(
        items.values, get_seed_shapes(np.unique(lengths[is_short]))
    ):
        spaced_counts = (lengths - shape[-1]).clip(min=0) * (shape in SPACED_SHAPES)
        counts = np.where(
            is_short, (lengths == len(shape)) & (shape[-1] < len(shape)), spaced_counts
        )
        rows = owners(counts)
        starts = expand_ranges(items.borders[:-1], counts)
        positions = starts[:, None] + shape
        relative_positions = (
            (positions - items.borders[rows, None]).astype(np.int32).ravel()
        )
        coverage = to_list_array(relative_positions, np.full(len(rows), len(shape)))
        candidates.append(
            (coverage, rows, hashes[starts], word_bits[positions].sum(axis=1))
        )
    coverage, *columns = zip(*candidates)
    rows, seeds, surprisal = map(np.concatenate, columns)

    order = np.lexsort((seeds, -surprisal, rows))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(rows[order]) != 0) | (np.diff(seeds[order]) != 0)
    order = order[is_first]
    counts = np.bincount(rows[order], minlength=len(lengths))
    in_rarer_half = (
        2 * expand_ranges(np.zeros_like(counts), counts) < counts[rows[order]]
    )
    selected = order[in_rarer_half | (surprisal[order] >= min_seed_bits)]
    return ItemSeeds(
        rows[selected], seeds[selected], pa.concat_arrays(coverage).take(selected)
    )


def occurrences(
    texts: Hashes, shapes: list[SeedShape], bitmap: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield rows, hashes and word offsets of seeds whose low bits index a set bit in ``bitmap``."""
    for shape, hashes in _hash_seeds(texts.values, shapes):
        bitmap_bytes = bitmap.take((hashes >> 3) & (len(bitmap) - 1))
        candidates = np.flatnonzero(bitmap_bytes)
        starts = candidates[
            bitmap_bytes[candidates] >> (hashes[candidates] & 7) & 1 > 0
        ]
        rows = texts.rows_at(starts)
        in_bounds = starts + shape[-1] < texts.borders[rows + 1]
        yield rows[in_bounds], hashes[starts[in_bounds]], (
            starts - texts.borders[rows]
        )[in_bounds]


def _hash_seeds(
    words: np.ndarray, shapes: list[SeedShape]
) -> Iterator[tuple[SeedShape, np.ndarray]]:
    """Yield each shape with its seed hashes at every valid start position."""
    factors = mix_hashes(np.arange(1, max(map(len, shapes)) + 1, dtype=np.uint64)) | 1
    terms = [words * factor for factor in factors]
    for shape in shapes:
        count = max(len(words) - shape[-1], 0)
        yield shape, sum(
            term[offset : offset + count] for term, offset in zip(terms, shape)
        ).view(np.int64)
