"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shelfloom.llm.batches import (
    counts_to_offsets,
    expand_ranges,
    to_bytes_and_offsets,
    make_text_udf,
)

WORD = r"[^\x20\x09-\x0D]+"

# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.uint64([256**count - 1 for count in range(9)])


class Hashes(NamedTuple):
    """Concatenated hashes of all texts. Text ``i`` starts at offset ``borders[i]``."""

    values: np.ndarray
    borders: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.borders)

    def of(self, row: int) -> np.ndarray:
        return self.values[self.borders[row] : self.borders[row + 1]]

    def rows_at(self, indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, indices, "right") - 1


def mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def word_count(text: Column | str) -> Column:
    """Count the matches of ``WORD`` in a text, returning 0 for null."""
    return make_text_udf(lambda: _count_words, "long")(text)


def hash_whitespace_tokens(texts: pa.Array) -> Hashes:
    """Hash each match of ``WORD`` after ASCII lowercasing."""
    data, offsets = _to_space_terminated_bytes(pc.ascii_lower(texts))
    boundaries = np.flatnonzero(np.diff(_is_not_space(data), prepend=False))
    return _hash_words(data, boundaries[::2], boundaries[1::2], offsets)


def hash_normalized_words(texts: pa.Array) -> Hashes:
    """Hash lowercased words, excluding punctuation. Each CJK character counts as a word."""
    data, offsets = _to_space_terminated_bytes(pc.utf8_lower(texts))
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    lead_indices = np.flatnonzero(data >= 0xC2)
    prefix = data[lead_indices].astype(np.int32) << 8 | data[lead_indices + 1]
    # Exclude Latin-1 symbols, then general and CJK punctuation, by UTF-8 prefix.
    in_word[lead_indices[prefix < 0xC300, None] + np.arange(2)] = False
    in_word[
        lead_indices[np.isin(prefix, (0xE280, 0xE281, 0xE380)), None] + np.arange(3)
    ] = False
    is_boundary = np.diff(in_word, prepend=False)
    is_boundary[lead_indices[(prefix > 0xE380) & (prefix < 0xEA00), None] + (0, 3)] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(in_word[boundaries])
    return _hash_words(
        data, boundaries[start_indices], boundaries[start_indices + 1], offsets
    )


def hash_ngrams(words: Hashes, n: int) -> Hashes:
    """Hash each word ``n``-gram in order. A shorter text yields one hash, or none if blank."""
    word_counts = words.counts
    padded_starts = words.borders[:-1] + (n - 1) * np.arange(len(word_counts))
    padded = np.insert(words.values, np.repeat(words.borders[1:], n - 1), 0)
    window_hashes = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        window_hashes *= _GOLDEN
        window_hashes += padded[shift : shift + len(window_hashes)]
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    return Hashes(
        mix_hashes(window_hashes[expand_ranges(padded_starts, ngram_counts)]),
        counts_to_offsets(ngram_counts),
    )


def shingle_sets(texts: pa.Array, n: int) -> Hashes:
    """Return each text's distinct ``n``-gram hashes, sorted ascending as signed integers.

    Texts are tokenized with ``hash_whitespace_tokens``.
    """
    values, offsets = hash_ngrams(hash_whitespace_tokens(texts), n)
    values = values.view(np.int64)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Hashes(values[unique_indices], np.searchsorted(unique_indices, offsets))


def _to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets, appending a space to each text so words cannot span texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
    )


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - 0x09 > 4)


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = _to_space_terminated_bytes(texts)
    in_word = _is_not_space(data)
    ends = np.flatnonzero(in_word[:-1] > in_word[1:])
    return pa.array(np.diff(np.searchsorted(ends, offsets)))


def _hash_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> Hashes:
    """Hash whole words eight bytes at a time."""
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = mix_hashes(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunk_counts)
    chunk_offsets = 8 * expand_ranges(np.ones_like(long_words), extra_chunk_counts)
    chunks = (
        windows[starts[word_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
    )
    chunk_hashes = mix_hashes(mix_hashes(chunks) + chunk_offsets.view(np.uint64))
    hashes[long_words] += np.add.reduceat(
        chunk_hashes, counts_to_offsets(extra_chunk_counts)[:-1]
    )
    return Hashes(hashes, np.searchsorted(starts, offsets))
