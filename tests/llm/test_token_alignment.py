from __future__ import annotations

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfloom.llm import queries
from shelfloom.llm.token_alignment import align_tokenizers
from shelfloom.llm.token_groups import TEXT_START, TOKEN_DTYPE, Fragment
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, table
from tests.support import assert_same_rows, sample_dir

TOKENIZER_PATHS = [
    *map(
        queries.tokenizer_path, (queries.TOKENIZER_FILE, queries.SECOND_TOKENIZER_FILE)
    )
]
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'é語😀  �",
    "   ",
    "'ll",
    "123",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


def reference_alignment_groups(text: str | None) -> list[tuple]:
    """Return ``(start, end, a_ids, b_ids)`` groups by encoding the full text with each tokenizer."""
    if not text:
        return []
    tokenizer_a, tokenizer_b = tokenizers()
    a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b = tokenizer_b.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b, map(tokenizer_b.id_to_piece, b))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    # Byte-level tokens have one character per byte, so len() gives their byte length.
    ids_by_end_offset = [
        dict(zip(accumulate(map(len, t)), ids))
        for t, ids in ((a.tokens, a.ids), (pieces, b))
    ]
    return [
        (
            start,
            end,
            *(
                tuple(lookup[i] for i in range(start + 1, end + 1) if i in lookup)
                for lookup in ids_by_end_offset
            ),
        )
        for start, end in pairwise(
            [0, *sorted(ids_by_end_offset[0].keys() & ids_by_end_offset[1].keys())]
        )
    ]


def reference_report(rows: list[tuple]) -> list[tuple]:
    doc_groups = [
        (doc_id, [group[2:] for group in reference_alignment_groups(text)])
        for doc_id, text in rows
    ]
    link_counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def build_row(doc_id: int, groups: list[tuple]) -> tuple:
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        link_stats = [(link_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        scores = sum(count == max_count for count, max_count in link_stats), sum(
            count for count, _ in link_stats
        )
        return doc_id, *token_counts, len(groups), len(groups), *scores, digest

    return [build_row(*document) for document in doc_groups]


def make_edge_case_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [
        "".join(
            rng.choices(
                EDGE_CASE_FRAGMENTS + generate_words(rng, 9), k=rng.randrange(60)
            )
        )
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "▁",
        "some words " * 9 + "and a ▁",
        "語" * 90,
        "a" * 200 + " b",
    ]
    return [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]


END_OFFSETS_STRATEGY = st.sets(st.integers(1, 29)).map(lambda ends: [*sorted(ends), 30])


@given(
    END_OFFSETS_STRATEGY,
    END_OFFSETS_STRATEGY,
    st.lists(st.integers(0, 30), min_size=2, max_size=2),
)
@settings(deadline=None)
def test_fragments_form_monoid_and_groups_are_independent_of_chunking(
    a_ends, b_ends, split_offsets
):
    ends = np.array(a_ends + b_ends)
    tokens = (2 * ends + (np.arange(len(ends)) >= len(a_ends))).astype(TOKEN_DTYPE)
    chunk_masks = (
        (low < ends) & (ends <= high)
        for low, high in pairwise([0, *sorted(split_offsets), 30])
    )
    x, y, z = (Fragment.of(tokens[mask], ends[mask]) for mask in chunk_masks)
    assert (x + y) + z == x + (y + z)
    assert Fragment() + y == y == y + Fragment()
    chunked = TEXT_START + x + y + z
    unchunked = TEXT_START + Fragment.of(tokens, ends)
    assert (chunked.prefix, chunked.suffix, chunked.last_cut) == (b"", b"", 30)
    assert b"".join(run for _, run in chunked.closed) == b"".join(
        run for _, run in unchunked.closed
    )


@pytest.mark.parametrize("chunk_bytes, fan_in", [(1 << 15, 256), (1, 7), (23, 2)])
def test_groups_and_link_counts_match_unchunked_reference(spark, chunk_bytes, fan_in):
    rows = make_edge_case_rows(1)
    docs = table(spark, rows, "doc_id long, text string")
    alignment = align_tokenizers(
        docs, *TOKENIZER_PATHS, chunk_bytes=chunk_bytes, fan_in=fan_in
    )
    expected = [
        (doc_id, *group)
        for doc_id, text in rows
        for group in reference_alignment_groups(text)
    ]
    actual = [
        (*row[:3], (*row.a_ids,), (*row.b_ids,)) for row in alignment.groups().collect()
    ]
    assert_same_rows(actual, expected)
    counts = {
        (a_id, b_id): count
        for a_id, b_id, count, _ in alignment.link_counts().collect()
    }
    assert counts == Counter((a[-1], b[-1]) for *_, a, b in expected)


def test_query_matches_reference_on_sample_and_long_texts(spark, tmp_path):
    sample = (
        queries.read_corpus(spark, sample_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    long_text = " ".join(generate_words(random.Random(2), 25_000))
    rows = [
        *map(tuple, sample),
        *make_edge_case_rows(3),
        (-1, long_text),
        (-1, long_text),
        (-2, f"{long_text} ▁"),
    ]
    table(spark, rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.aligned_tokenizations(spark, str(tmp_path)), reference_report(rows)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokenizations(spark, str(tmp_path)).collect() == []
