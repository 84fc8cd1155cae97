"""Smith-Waterman local alignment of two word sequences, with a linear gap penalty."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, 1, 1


class Alignment(NamedTuple):
    """The best alignment score and its word span in the passage; ``end`` is exclusive."""

    points: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by the earliest end in ``query``.

    Only one row of the scoring matrix is kept. Each cell packs its score in the high 32 bits and
    its alignment's start index in the low 32 bits, so taking a maximum also propagates the start.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP << 32)
    row, best = initial_row, Alignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, -MISMATCH << 32)
        row = np.maximum(row - (GAP << 32), initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        # Adding the cumulative penalties lets a running maximum score passage gaps of any length.
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        if (score := int(row.max()) >> 32) > best.points:
            end = int(np.argmax(row >> 32))
            best = Alignment(score, int(row[end]) & 0xFFFFFFFF, end)
    return best
