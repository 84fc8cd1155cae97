from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm import jaccard_tasks
from shelfloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from shelfloom.llm.set_relations import (
    Block,
    required_pair_overlap,
    probe_inverted_lists,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    table,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_jaccard_clusters(
    texts: dict[int, str | None], n: int, percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if b not in clusters[a]:
                clusters |= dict.fromkeys(
                    clusters[a] | clusters[b], clusters[a] | clusters[b]
                )
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), link_counts[doc_id])
        for doc_id in texts
    ]


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus with near-duplicate clusters above and below the threshold, a chain of
    incremental edits, boilerplate and edge cases.
    """
    rng = random.Random(1)
    texts = []
    for length, num_copies in ((200, 90), (60, 30), (400, 8), (12, 6)):
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(6)) for _ in range(num_copies)
        ]
    revision = generate_words(rng, 150)
    for _ in range(40):
        texts.append(revision := apply_random_edits(rng, revision, 2))
    passages = [generate_words(rng, 30) for _ in range(4)]
    texts += [
        sum(rng.sample(passages, 3), generate_words(rng, rng.randrange(4)))
        for _ in range(60)
    ]
    texts += [generate_words(rng, rng.randint(1, 9), "a b") for _ in range(40)]
    long_doc = generate_words(rng, 60_000)
    corpus = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\n words",
        "àé\u00a0x",
    ]
    corpus += [" ".join(long_doc), " ".join(apply_random_edits(rng, long_doc, 300))]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(corpus)), corpus))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 90),
        JaccardJoin(3, 90, count_links=True, block_load=300, list_load=3),
        JaccardJoin(5, 80, block_load=500, list_load=5),
    ],
    ids=["production", "counted in small blocks", "in rounds"],
)
def test_join_matches_brute_force(spark, join):
    texts = make_near_duplicate_corpus()
    components_df = join.components(documents(spark, texts))
    expected = brute_force_jaccard_clusters(texts, join.words, join.percent)
    assert_same_rows(
        components_df, [row[: len(components_df.columns)] for row in expected]
    )


def test_join_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, ten_words),
        (2, ten_words[:-2]),
        (3, ten_words[4:]),
        (None, ten_words),
        (4, "x y"),
        (4, "x y"),
    ]
    rows += [(2, "k l m n o p q r s t"), (5, "k l m n o p q r s")]
    docs_df = table(spark, rows, "doc_id long, text string")
    expected = [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0), (None, 10, None, 0)]
    expected += [(4, 2, 4, 1), (4, 2, 4, 1), (2, 10, 2, 1), (5, 9, 2, 1)]
    assert_same_rows(JaccardJoin(1, 90, count_links=True).components(docs_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(documents(spark, [])).count() == 0


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Return an accumulator that counts pairwise set overlap computations."""
    pair_count = spark.sparkContext.accumulator(0)
    original_compare = jaccard_tasks.compare_blocks

    def count_and_compare(batches, percent):
        for batch in batches:
            left_sizes, right_sizes = (
                batch[name].value_lengths() for name in ("members", "other_members")
            )
            pair_count.add(
                sum(
                    x * (y or x)
                    for x, y in zip(left_sizes.to_pylist(), right_sizes.to_pylist())
                )
            )
            yield from original_compare([batch], percent)

    monkeypatch.setattr(jaccard_tasks, "compare_blocks", count_and_compare)
    return pair_count


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, comparisons):
    base = generate_words(random.Random(2), 400)
    texts = [
        " ".join([*base[: n % 400], f"edit{n}", *base[n % 400 + 1 :]])
        for n in range(3000)
    ]
    join = JaccardJoin(3, 90, count_links=True, block_load=2000)
    components_df = join.components(documents(spark, texts))
    assert_same_rows(
        components_df.select("component_id", "n_links").distinct(), [(0, 2999)]
    )
    assert comparisons.value < 100 * len(texts)


def test_comparisons_scale_linearly_for_cluster_near_threshold(spark, comparisons):
    def make_variant(positions: list[int], prefix: str) -> str:
        return " ".join(
            f"{prefix}.{i}" if i in positions else f"w{i}" for i in range(200)
        )

    rng, comparison_counts = random.Random(4), []
    # Texts with two edits match only if the edits are close together. Texts with six never match.
    singletons = [make_variant(range(9 + n, 190, 32), f"far{n}") for n in range(5)]
    for cluster_size in (3000, 12_000):
        cluster = [
            make_variant(rng.sample(range(200), 2), f"edit{n}")
            for n in range(cluster_size)
        ]
        comparisons.value = 0
        components_df = JaccardJoin(3, 90).components(
            documents(spark, cluster + singletons)
        )
        expected_sizes = [(0, cluster_size), *((cluster_size + n, 1) for n in range(5))]
        assert_same_rows(components_df.groupBy("component_id").count(), expected_sizes)
        comparison_counts.append(comparisons.value)
    assert comparison_counts[1] < 6 * comparison_counts[0]


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_schema(
    spark, either_join
):
    text, other_text = (
        " ".join(generate_words(random.Random(seed), 80)) for seed in (3, 4)
    )
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (9, text),
        (7, None),
        (None, text),
    ]
    docs_df = table(
        spark, [*rows, (2, text + " less"), (9, other_text)], "doc_id long, text string"
    )
    docs_df = docs_df.select(*reversed(docs_df.columns))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(2, len(text) + 5), (7, None), (None, len(text)), (9, len(other_text))]
    assert_same_rows(
        deduplicated_df.filter("size = 'extra'").selectExpr("doc_id", "length(text)"),
        expected,
    )


SETS_STRATEGY = st.lists(
    st.sets(st.integers(-9, 9), min_size=1), min_size=2, max_size=5
)


@given(SETS_STRATEGY, SETS_STRATEGY)
@settings(deadline=None)
def test_overlaps_derived_from_pivots_are_exact(left, right):
    def make_block(pivot, *members):
        diffs = [
            (i, token) for i, member in enumerate(members) for token in member ^ pivot
        ]
        member_indices, diff_tokens = np.array(diffs, np.int64).reshape(-1, 2).T
        return Block(
            np.array(sorted(pivot)),
            np.array([*map(len, members)]),
            member_indices,
            diff_tokens,
        )

    expected = [[len(x & y) for y in right[1:]] for x in left[1:]]
    assert make_block(*left).overlaps(make_block(*right)).tolist() == expected


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(15, 25), st.integers(0, 6)), min_size=1
    )
)
@settings(deadline=None)
def test_inverted_list_probe_matches_full_scan(entries):
    actual = probe_inverted_lists(*np.array(entries).T, 80)
    expected = {
        (i, j)
        for i, (list_id, size, pos) in enumerate(entries)
        for j, (other_list_id, other_size, other_pos) in enumerate(entries)
        if list_id == other_list_id and other_size <= size
        if min(size - pos, other_size - other_pos)
        >= required_pair_overlap(size, other_size, 80)
    }
    assert set(zip(*actual)) == expected
