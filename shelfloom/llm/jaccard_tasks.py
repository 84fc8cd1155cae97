"""Executor-side steps of the Jaccard join. Each consumes and yields Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from shelfloom.llm.batches import (
    Batches,
    slice_by_weight,
    rebatch_by_text_size,
    to_list_array,
)
from shelfloom.llm.set_relations import (
    Block,
    min_overlap,
    find_component_ids,
    prefix,
    probe_inverted_lists,
)
from shelfloom.llm.words import shingle_sets

_BANDS = 8


def describe_sets(
    batches: Batches, words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        sets = shingle_sets(batch["text"], words)
        sizes = sets.counts
        is_linkable = (sizes > 0) & batch["doc_id"].is_valid().to_numpy(
            zero_copy_only=False
        )
        shared_counts = sizes - batch["private"].fill_null(0).to_numpy()
        is_candidate = is_linkable & (shared_counts >= min_overlap(sizes, percent))
        fingerprints = [
            xxhash.xxh3_128_digest(sets.of(row)) for row in range(len(batch))
        ]
        bands = [
            _compute_lsh_bands(sets.of(row)) for row in np.flatnonzero(is_candidate)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "owner": batch["owner"],
                "size": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary(), mask=~is_linkable),
                "tokens": to_list_array(
                    sets.values[np.repeat(is_candidate, sizes)], sizes * is_candidate
                ),
                "bands": to_list_array(
                    np.array(bands, np.int64).ravel(), _BANDS * is_candidate
                ),
            }
        )


def as_changes(
    batches: Batches, percent: int, count_links: bool
) -> Iterator[pa.RecordBatch]:
    """Delta-encode each set as its symmetric difference from its pivot.

    A set whose delta is larger than its overlap with the pivot becomes its own pivot.

    With ``d`` tokens removed and ``a`` added, a set's distance from pivot ``P`` at threshold ``t``
    is ``d + t * a``. Two sets link if their distances sum to at most ``(1 - t) * |P|``.
    """
    for batch in batches:
        rows = []
        columns = "set_id", "pivot", "tokens", "pivot_tokens"
        for set_id, pivot, tokens, pivot_tokens in zip(
            *(batch[name] for name in columns)
        ):
            tokens = tokens.values.to_numpy()
            pivot_tokens = pivot_tokens.values.to_numpy()
            delta = np.setxor1d(tokens, pivot_tokens, assume_unique=True)
            num_added = (len(delta) + len(tokens) - len(pivot_tokens)) // 2
            distance = 100 * (len(delta) - num_added) + percent * num_added
            is_close = distance * (1 + count_links) <= (100 - percent) * len(
                pivot_tokens
            )
            if len(delta) > len(tokens) - num_added:
                pivot, is_close, delta = set_id, True, delta[:0]
            rows.append((len(tokens), pivot.as_py(), is_close, delta))
        sizes, pivots, close_flags, deltas = zip(*rows)
        yield pa.record_batch(
            {
                "set_id": batch["set_id"],
                "copies": batch["copies"],
                "size": sizes,
                "pivot": pivots,
                "close": close_flags,
                "changed": pa.array(deltas, pa.list_(pa.int64())),
            }
        )


def index_entries(batches: Batches, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = []
        columns = "unit", "tokens", "members", "common"
        for unit, tokens, members, shared_tokens in zip(
            *(batch[name] for name in columns)
        ):
            block = _build_block(tokens, members)
            shared_tokens, frequencies = (
                field.to_numpy() for field in shared_tokens.values.flatten()
            )
            for member_idx, size in enumerate(block.sizes):
                prefix_tokens, positions = prefix(
                    block.tokens(member_idx), shared_tokens, frequencies, percent
                )
                entries.append(
                    np.broadcast_arrays(prefix_tokens, unit.as_py(), size, positions)
                )
        yield _concat_to_batch(entries, ["token", "unit", "size", "position"])


def probe_index(batches: Batches, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["entries"].value_lengths().to_numpy().astype(np.int64)
        for row_slice in slice_by_weight(lengths**2, 1 << 20):
            fields = batch["entries"][row_slice].flatten().flatten()
            units, sizes, positions = (field.to_numpy() for field in fields)
            list_ids = np.repeat(np.arange(len(lengths[row_slice])), lengths[row_slice])
            left, right = (
                units[indices]
                for indices in probe_inverted_lists(list_ids, sizes, positions, percent)
            )
            pairs = {"one": np.minimum(left, right), "two": np.maximum(left, right)}
            cross_pairs = pa.table(pairs).filter(left != right)
            yield from cross_pairs.group_by([*pairs], use_threads=False).aggregate(
                []
            ).to_batches()


def compare_blocks(batches: Batches, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = "tokens", "members", "other_tokens", "other_members"
        pairs = zip(*(batch[name] for name in columns))
        edges = [
            side for pair in pairs for side in _find_linked_members(*pair, percent)
        ]
        yield _concat_to_batch(edges, ["set_id", "partner", "links"])


def _find_linked_members(
    tokens: pa.ListScalar,
    members: pa.ListScalar,
    other_tokens: pa.ListScalar,
    other_members: pa.ListScalar,
    percent: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Compare two blocks, or compare a block with itself if ``other_members`` is null."""
    block, (ids, copies) = _build_block(tokens, members), _fields(
        members, "set_id", "copies"
    )
    if other_members.is_valid:
        other_ids, other_copies = _fields(other_members, "set_id", "copies")
        links = block.links(_build_block(other_tokens, other_members), percent)
        component_ids, other_component_ids = find_component_ids(links, ids)
        sides = (ids, component_ids, links @ other_copies), (
            other_ids,
            other_component_ids,
            copies @ links,
        )
    else:
        links = block.links(block, percent)
        sides = [(ids, find_component_ids(links, ids)[0], links @ copies - copies)]
    return (tuple(column[side[-1] > 0] for column in side) for side in sides)


def _compute_lsh_bands(tokens: np.ndarray) -> np.ndarray:
    """Compute a MinHash per equal-width bin of the hash range, and pair them into LSH bands."""
    bin_starts = np.arange(-_BANDS, _BANDS) * (2**63 // _BANDS)
    min_hashes = tokens.take(np.searchsorted(tokens, bin_starts), mode="wrap")
    return min_hashes[:_BANDS] * 31 + min_hashes[_BANDS:] + np.arange(_BANDS)


def _fields(members: pa.ListScalar, *names: str) -> list[np.ndarray]:
    return [members.values.field(name).to_numpy() for name in names]


def _build_block(tokens: pa.ListScalar, members: pa.ListScalar) -> Block:
    deltas = members.values.field("changed")
    member_indices = np.repeat(
        np.arange(len(deltas)), deltas.value_lengths().to_numpy()
    )
    (sizes,) = _fields(members, "size")
    return Block(
        tokens.values.to_numpy(), sizes, member_indices, deltas.flatten().to_numpy()
    )


def _concat_to_batch(parts: list, names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([np.concatenate(column) for column in zip(*parts)], names)
