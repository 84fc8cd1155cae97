"""Aligned token groups for two tokenizers, and a monoid for merging their fragments.

A *cut* is a byte offset at which both tokenizers end a token, and a *group* contains the tokens
between two cuts. A token is encoded as ``2 * id + side``, with side 0 for the first tokenizer (A)
and 1 for the second (B). A *run* concatenates groups as 32-bit tokens, with each group's A tokens
before its B tokens. A group ends wherever an A token follows a B token, so no delimiter is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfloom.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    list_lengths,
    to_bytes_and_offsets,
)
from shelfloom.llm.tokenizing import Encoder, convert_pieces_cached

TOKEN_DTYPE = np.dtype("<u4")
# Replaces the tokens of a word that does not round-trip byte for byte through both tokenizers.
_LOSSY_SENTINEL = 2**32 - 1


class TokenRuns(NamedTuple):
    """The concatenated tokens of multiple runs; run ``i`` starts at offset ``borders[i]``."""

    tokens: np.ndarray
    borders: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> TokenRuns:
        data, byte_offsets = to_bytes_and_offsets(packed)
        return cls(data.view(TOKEN_DTYPE), byte_offsets // TOKEN_DTYPE.itemsize)

    def last_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each group's last A token and last B token."""
        last_indices = np.flatnonzero(self.changes_side())
        return last_indices[::2], last_indices[1::2]

    def changes_side(self) -> np.ndarray:
        return np.diff((self.tokens & 1).astype(bool), append=False)


class TokenizerPair:
    """Encodes texts with two tokenizers into aligned runs."""

    def __init__(self, a: Encoder, b: Encoder):
        self._sides = a, b
        self.cuts_words = a.cuts_words and b.cuts_words
        interleaved_vocab = chain.from_iterable(
            zip_longest(a.spellings(), b.spellings(), fillvalue=b"")
        )
        self._spellings = pa.array(interleaved_vocab, pa.binary())
        self.widths = pc.binary_length(self._spellings).to_numpy()

    def encode(
        self, texts: pa.Array, memo: dict[bytes, bytes]
    ) -> tuple[TokenRuns, np.ndarray]:
        """Return one run per text and a validity mask, true where both tokenizers are lossless."""
        data, byte_offsets = convert_pieces_cached(
            texts, self.cuts_words, self._runs_of, memo
        )
        runs = TokenRuns(data.view(TOKEN_DTYPE), byte_offsets // TOKEN_DTYPE.itemsize)
        cumulative_lossy = np.searchsorted(
            np.flatnonzero(runs.tokens == _LOSSY_SENTINEL), runs.borders
        )
        return runs, np.diff(cumulative_lossy) == 0

    def ends(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's end offset in bytes, assuming both sides start at 0."""
        is_b, widths = tokens & 1 > 0, self.widths[tokens]
        b_offsets = np.cumsum(widths * is_b)
        return np.where(is_b, b_offsets, np.cumsum(widths) - b_offsets)

    def _runs_of(self, pieces: list[bytes]) -> list[bytes]:
        texts, is_lossless, encodings = (
            pa.array(pieces, pa.binary()),
            np.ones(len(pieces), bool),
            [],
        )
        for side, encoder in enumerate(self._sides):
            token_ids = pa.array(encoder.ids_of(pieces), pa.list_(pa.uint32()))
            tokens, counts = 2 * token_ids.flatten().to_numpy() + side, list_lengths(
                token_ids
            )
            decoded = pa.ListArray.from_arrays(
                token_ids.offsets, self._spellings.take(tokens)
            )
            is_lossless &= np.asarray(pc.equal(pc.binary_join(decoded, b""), texts))
            encodings.append((tokens, counts))
        tokens = np.concatenate(
            [
                side_tokens[np.repeat(is_lossless, counts)]
                for side_tokens, counts in encodings
            ]
        )
        grouped, _, _ = _group_tokens(tokens, self.ends(tokens))
        runs = to_binary_array(
            grouped,
            counts_to_offsets(is_lossless * sum(counts for _, counts in encodings)),
        )
        return pc.if_else(
            is_lossless, runs, TOKEN_DTYPE.type(_LOSSY_SENTINEL).tobytes()
        ).to_pylist()


@dataclass(frozen=True)
class Fragment:
    """The tokens that end within a byte range. ``+`` merges adjacent ranges and is associative.

    ``prefix`` ends at the range's first cut, but its group may have started in an earlier range.
    ``suffix`` starts at ``last_cut`` and stays open until the next cut. The groups in between are
    final and are stored in ``closed`` as (offset, run) pairs. A range without a cut has only a
    prefix, and ``Fragment()`` is the identity.
    """

    prefix: bytes = b""
    suffix: bytes = b""
    last_cut: int | None = None
    faithful: bool = True
    closed: tuple[tuple[int, bytes], ...] = ()

    @classmethod
    def of(cls, tokens: np.ndarray, end_offsets: np.ndarray) -> Fragment:
        """Build a fragment from ``tokens`` and ``end_offsets``. Each side must be in text order."""
        grouped, group_ids, cuts = _group_tokens(tokens, end_offsets)
        if not len(cuts):
            return cls(grouped.tobytes())
        parts = np.split(grouped, np.searchsorted(group_ids, [1, len(cuts)]))
        prefix, closed_run, suffix = (part.tobytes() for part in parts)
        return cls(
            prefix,
            suffix,
            int(cuts[-1]),
            closed=((int(cuts[0]), closed_run),) if closed_run else (),
        )

    def __add__(self, right: Fragment) -> Fragment:
        is_lossless = self.faithful and right.faithful
        if self.last_cut is None:
            return replace(
                right,
                prefix=_merge_into_group(self.prefix + right.prefix),
                faithful=is_lossless,
            )
        boundary_group = _merge_into_group(self.suffix + right.prefix)
        if right.last_cut is None:
            return replace(self, suffix=boundary_group, faithful=is_lossless)
        closed_runs = (*self.closed, (self.last_cut, boundary_group), *right.closed)
        return Fragment(
            self.prefix, right.suffix, right.last_cut, is_lossless, closed_runs
        )


# Every text has a cut at offset 0, which closes the prefix of its first range.
TEXT_START = Fragment(last_cut=0)


def _group_tokens(
    tokens: np.ndarray, end_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens in run order, their group ids (number of preceding cuts), and the cuts."""
    is_b = tokens & 1 > 0
    cuts = np.intersect1d(end_offsets[~is_b], end_offsets[is_b], assume_unique=True)
    group_ids = np.searchsorted(cuts, end_offsets)
    order = np.argsort(2 * group_ids + is_b, kind="stable")
    return tokens[order].astype(TOKEN_DTYPE), group_ids[order], cuts


def _merge_into_group(packed: bytes) -> bytes:
    tokens = np.frombuffer(packed, TOKEN_DTYPE)
    return tokens[np.argsort(tokens & 1, kind="stable")].tobytes()
