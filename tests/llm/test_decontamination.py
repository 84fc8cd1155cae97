from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm.alignment import GAP, MATCH, MISMATCH, align
from shelfloom.llm.decontamination import Decontaminator
from shelfloom.llm.queries import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    table,
)
from tests.support import assert_same_rows, sample_dir

ITEMS_SCHEMA = "item_id long, text string"


def reference_alignment_score(item, passage) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (MATCH if a == b else -MISMATCH)
            scores[i][j] = max(
                0, diagonal, scores[i - 1][j] - GAP, scores[i][j - 1] - GAP
            )
    return max(map(max, scores))


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=30)
)
@settings(deadline=None)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_edited_copy_scores_match_brute_force_alignment(spark):
    rng = random.Random(1)
    items = [generate_words(rng, rng.randint(15, 50)) for _ in range(6)]
    texts = [generate_words(rng, 100) for _ in range(20)]
    for item in items * 5:
        edited = apply_random_edits(rng, item, rng.randrange(len(item) // 4))
        texts.append(
            generate_words(rng, rng.randrange(150))
            + edited
            + generate_words(rng, rng.randrange(150))
        )
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text) / MATCH / len(item))
        >= max(0.5, 8 / len(item))
    ]
    assert len(expected) == 30
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches_df = Decontaminator().matches(
        documents(spark, map(" ".join, texts)), benchmark_df
    )
    assert_same_rows(
        matches_df.filter("leaked").select("doc_id", "item_id", "score"), expected
    )


def test_report_handles_edge_case_items_and_documents(spark, either_join):
    rng = random.Random(2)
    item = generate_words(rng, 20)
    long_item = generate_words(rng, 300)
    uppercase_item = ", ".join(item).upper()
    items = [
        (7, " ".join(item)),
        (3, uppercase_item),
        (None, " ".join(long_item)),
        (1, None),
        (2, "?!"),
    ]
    contaminated = {
        100: f"Question: “{uppercase_item}”",
        101: " ".join(generate_words(rng, 200_000) + item),
        102: " ".join(long_item[100:130]),
    }
    clean = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        50: " ".join(item[:7]),
        51: " ".join(long_item[:20]),
    }
    docs_df = documents(spark, contaminated | clean)
    docs_df = docs_df.union(docs_df.filter("doc_id = 100"))
    report_df = Decontaminator().report(docs_df, table(spark, items, ITEMS_SCHEMA))
    assert_same_rows(
        report_df,
        [
            *[(100, True, 1, 3, 1.0, 1, 21)] * 2,
            (101, True, 1, 3, 1.0, 200_000, 200_020),
            (102, True, 1, None, 0.1, 0, 30),
            *((doc_id, False, 0, None, None, None, None) for doc_id in clean),
        ],
    )


def test_detects_item_leaked_into_most_documents(spark):
    rng = random.Random(3)
    item = generate_words(rng, 16)
    texts = [
        " ".join(generate_words(rng, 5) + item * (i % 10 > 0)) for i in range(3000)
    ]
    docs_df = documents(spark, texts)
    clean_df = Decontaminator().clean(
        docs_df, table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id"), [(i,) for i in range(0, 3000, 10)])


def test_recall_against_brute_force_alignment(spark):
    def read_tokenized(table_name: str) -> list[list[str]]:
        rows = read_corpus(spark, sample_dir("sf0.01"), table_name).collect()
        return [re.findall(r"[^\W_]+", row.text.lower()) for row in rows]

    def apply_edit_pattern(item: list[str], pattern: str) -> list[str]:
        """Cycle ``pattern`` over the words: keep (k), replace (r), drop (d) or insert after (f)."""
        edits = zip(
            item,
            rng.choices(vocabulary, k=len(item)),
            (pattern * 99)[rng.randrange(3) :],
        )
        return [
            w
            for x, y, op in edits
            for w in {"k": [x], "r": [y], "d": [], "f": [x, y]}[op]
        ]

    rng = random.Random(7)
    items = read_tokenized("benchmark")
    texts = read_tokenized("documents")
    vocabulary = [word for text in texts for word in text]
    pattern_by_doc = {}
    for item, pattern in product(
        items, ["kkr", "kkd", "f", "kkrkkdkkf", "kkkkrr", "", ""]
    ):
        pattern_by_doc[len(texts)], context = pattern, rng.choice(texts[:1000])
        edited = apply_edit_pattern(
            item, pattern or "".join(rng.choices("kkkkkkkrdf", k=99))
        )
        texts.append(context[:20] + edited + context[20:40])

    def is_leaked(item: list[str], text: list[str]) -> bool:
        score = align(*(np.array([*map(hash, words)]) for words in (item, text))).points
        return score / MATCH >= max(min(len(item) / 2, 25), 8)

    expected = {
        (d, i)
        for d in pattern_by_doc
        for i, item in enumerate(items)
        if is_leaked(item, texts[d])
    }
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches_df = Decontaminator().matches(
        documents(spark, map(" ".join, texts)), benchmark_df
    )
    actual = {
        row[:2]
        for row in matches_df.filter("leaked").collect()
        if row.doc_id in pattern_by_doc
    }
    expected_counts, actual_counts = (
        Counter(pattern_by_doc[doc_id] for doc_id, _ in pairs)
        for pairs in (expected, actual)
    )
    assert actual <= expected and len(expected) > 240
    assert all(
        actual_counts[pattern] >= 0.95 * expected_counts[pattern] > 0
        for pattern in pattern_by_doc.values()
    )


def test_shared_passage_yields_one_consistent_match_regardless_of_item_count(spark):
    def make_phrase(num_words: int) -> str:
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))

    rng, items, texts, expected = random.Random(5), [], [], []
    cases = [(40, 20, True), (15, 6, True), (15, 30, False), (7, 20, False)]
    for (shared_len, unique_len, is_leak), num_items in product(
        cases, (1, 2, 100, 101, 300)
    ):
        passage, first_item_id = make_phrase(shared_len), len(items)
        items += [f"{passage} {make_phrase(unique_len)}" for _ in range(num_items)]
        expected += [
            (
                len(texts) + i,
                first_item_id,
                shared_len / (shared_len + unique_len),
                is_leak,
            )
            for i in range(20)
        ]
        texts += [f"{make_phrase(9)} {passage} {make_phrase(9)}" for _ in range(20)]
    docs_df = documents(spark, [*texts, items[-1]])
    matches_df = Decontaminator().matches(
        docs_df, table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    full_copy_matches = [
        (len(texts), first_item_id, 7 / 27, False),
        (len(texts), len(items) - 1, 1.0, True),
    ]
    assert_same_rows(
        matches_df.drop("first_word", "end_word"), expected + full_copy_matches
    )


def test_detects_items_with_only_shared_passages_and_leaks_at_threshold(spark):
    rng = random.Random(8)
    passage_options = [
        [" ".join(generate_words(rng, 6)) for _ in range(4)] for _ in range(4)
    ]
    items = [" ".join(choice) for choice in product(*passage_options)]
    prefix = " ".join(generate_words(rng, 11))
    items += [f"{prefix} own{i} {' '.join(generate_words(rng, 12))}" for i in range(50)]
    docs_df = documents(spark, {**{i: items[i] for i in range(0, 256, 5)}, -1: prefix})
    docs_df = docs_df.union(documents(spark, {256 + 9: f"{prefix} own9"}))
    report_df = Decontaminator().report(
        docs_df, table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    expected = [
        *((i, i, 1.0) for i in range(0, 256, 5)),
        (-1, None, None),
        (265, 265, 0.5),
    ]
    assert_same_rows(report_df.select("doc_id", "item_id", "score"), expected)


def test_short_and_common_items_are_matched_exactly(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(25))) for _ in range(400)] + [
        "a d"
    ]
    items = ["d", "a a", "b c b", "a b c a b", "c c a b b a c c"]
    matches_df = Decontaminator().matches(
        documents(spark, texts), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    pairs = product(enumerate(texts), enumerate(items))
    expected = [(d, i) for (d, text), (i, item) in pairs if item in text]
    assert_same_rows(matches_df.filter("leaked").select("doc_id", "item_id"), expected)


def test_document_containing_entire_benchmark_matches_each_item_once(spark):
    rng = random.Random(6)
    items = [
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(20)) for _ in range(4000)
    ]
    docs_df = documents(spark, ["\n".join(items), items[9]])
    matches_df = Decontaminator().matches(
        docs_df, table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    full_benchmark_matches = [
        (0, i, 1.0, True, 20 * i, 20 * i + 20) for i in range(len(items))
    ]
    assert_same_rows(matches_df, [*full_benchmark_matches, (1, 9, 1.0, True, 0, 20)])


def test_empty_tables(spark):
    text = " ".join(generate_words(random.Random(4), 20))
    docs_df = documents(spark, [text])
    benchmark_df = table(spark, [(1, text)], ITEMS_SCHEMA)
    assert Decontaminator().clean(docs_df, table(spark, [], ITEMS_SCHEMA)).count() == 1
    assert Decontaminator().report(documents(spark, []), benchmark_df).count() == 0
