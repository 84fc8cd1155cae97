from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm.words import (
    hash_normalized_words,
    shingle_sets,
    hash_whitespace_tokens,
)
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb éÉ\t\n\x0b\x1c\x00", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_whitespace_tokens(pa.array(["skipped", *texts], pa.string())[1:])
    words = [[word.encode().lower() for word in split_words(text)] for text in texts]
    assert hashed.counts.tolist() == [len(doc_words) for doc_words in words]
    all_words = sum(words, [])
    hashes = hashed.values.tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * 100, *("a" * i + "b" + "a" * (99 - i) for i in range(100)), "a" * 99]
    assert len(set(hash_whitespace_tokens(pa.array([" ".join(words)])).values)) == len(
        words
    )


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_set_overlap_matches_word_ngram_overlap(texts, n):
    hashed = shingle_sets(pa.array(texts, pa.string()), n)
    actual = [set(hashed.of(row)) for row in range(len(texts))]
    words = [[word.encode().lower() for word in split_words(text)] for text in texts]
    expected = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in words
    ]
    assert hashed.counts.tolist() == [len(shingles) for shingles in expected]
    assert [len(actual[0] & other) for other in actual] == [
        len(expected[0] & e) for e in expected
    ]


def test_normalized_word_hashes_ignore_case_and_punctuation():
    hashed = hash_normalized_words(
        pa.array(["¿Qué TAL?\u00a0“Bien”—42, 日本語。", "qué tal bien 42 日 本 語"])
    )
    assert hashed.counts.tolist() == [7, 7]
    assert hashed.of(0).tolist() == hashed.of(1).tolist()
