"""Tests for the shared query plans: correctness against brute force, and hot key handling."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfloom.operators.associations import frequent_sets
from shelfloom.plans import distances, ordering, overlap
from shelfloom.plans.components import connected_components
from shelfloom.plans.joins import find_new_rows, skew_join
from shelfloom.plans.staging import stage
from tests.samples import make_dataframe
from tests.support import assert_same_rows, get_final_plan, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Lower the thresholds so a few thousand rows behave like a table that is too large to broadcast.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def grouped(spark):
    """Return a DataFrame skewed towards one group, and its rows as an ordered list per group."""
    rng = Random(1)
    rows = [(rng.choice("aaaaaabcd"), n, rng.choice([None, 1, 2])) for n in range(200)]
    rows_by_group = defaultdict(list)
    for group, pos, value in rows:
        rows_by_group[group].append((pos, value))
    return (
        make_dataframe(spark, rows, group="string", place="int", value="int"),
        rows_by_group,
    )


def test_row_numbers_continue_across_blocks(spark, grouped):
    df, rows_by_group = grouped
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ordering.number_rows(df, "n", within=["group"], order=["place"])
    expected = [
        (pos, n)
        for rows in rows_by_group.values()
        for n, (pos, _) in enumerate(rows, 1)
    ]
    assert_same_rows(numbered_df.select("place", "n"), expected)


def test_sequential_ids_start_after_offset_and_continue_across_blocks(spark, grouped):
    df, _ = grouped
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ordering.assign_sequential_ids(
            df, "n", order=[F.desc("place")], after=2**40
        )
    assert_same_rows(
        numbered_df.select("n", "place"), enumerate(reversed(range(200)), 2**40 + 1)
    )


@pytest.mark.parametrize("compiled", ["true", "false"])
def test_running_counts_continue_across_blocks_and_partitions(spark, grouped, compiled):
    df, rows_by_group = grouped
    blocks_df = df.withColumn("block", F.expr("place DIV 16")).repartition(
        3, "group", "block"
    )
    sorted_df = blocks_df.sortWithinPartitions(F.desc("block"), "group", "place")
    conditions = {"all": F.lit(True), "nulls": F.isnull("value")}
    with settings(spark, {"spark.sql.codegen.wholeStage": compiled}):
        counts_df = ordering.running_counts(sorted_df, conditions, within=["group"])
    expected = [
        (pos, n, sum(value is None for _, value in rows[:n]))
        for rows in rows_by_group.values()
        for n, (pos, _) in enumerate(rows, 1)
    ]
    assert_same_rows(counts_df.select("place", "all", "nulls"), expected)


def test_lag_and_lead_cross_block_boundaries(spark, grouped):
    df, rows_by_group = grouped
    with settings(spark, NO_COALESCE_CONF):
        df = ordering.assign_range_blocks(df, ["group", "place"])
    assert df.filter("group = 'a'").select("block").distinct().count() > 2
    window_args = {"within": ["group"], "order": "place"}
    df = ordering.with_previous(df, "before", F.col("value"), **window_args)
    df = ordering.with_next(df, "after", F.col("value"), **window_args)
    expected = []
    for rows in rows_by_group.values():
        positions, values = zip(*rows)
        expected += zip(positions, (None, *values), (*values[1:], None))
    assert_same_rows(df.select("place", "before", "after"), expected)


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_k_with_and_without_window_group_limit(spark, grouped, threshold):
    df, rows_by_group = grouped
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_df = ordering.top_k(df, 3, within=["group"], order=["place"], rank="rank")
        plan = get_final_plan(top_df)
    assert re.search(
        "WindowGroupLimit .* Partial" if threshold == "1000" else "_salt", plan
    )
    expected = [
        (pos, n)
        for rows in rows_by_group.values()
        for n, (pos, _) in enumerate(rows[:3], 1)
    ]
    assert_same_rows(top_df.select("place", "rank"), expected)


def test_skew_join_splits_hot_key_unlike_plain_join(spark):
    ids = spark.range(0, 30_000, 1, 8)
    facts = ids.selectExpr("IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS v")
    key_counts = facts.groupBy("key").count()
    with settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" not in get_final_plan(facts.join(key_counts, "key"))
        assert "skew=true" in get_final_plan(skew_join(facts, key_counts, "key"))


def test_small_batch_does_not_shuffle_existing_table(spark):
    existing_df = stage(spark.range(100_000))
    batch_df = stage(spark.range(99_999, 100_001, 1, 1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        new_df = find_new_rows(existing_df, batch_df, ["id"])
        assert re.search("BroadcastHashJoin .* LeftSemi", get_final_plan(new_df))
    assert_same_rows(new_df, [(100_000,)])


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


@pytest.mark.parametrize(
    "thresholds",
    [
        {"min_shared": 1},
        {"min_shared": 3},
        {"min_jaccard": 0.5, "min_size": 5},
        {"min_jaccard": 0.3},
    ],
)
def test_overlapping_pairs_match_brute_force(spark, monkeypatch, thresholds):
    monkeypatch.setattr(overlap, "RARE_ITEM_OWNERS", 3)
    monkeypatch.setattr(overlap, "TILE_OWNERS", 7)
    rng = Random(2)
    sets = [
        {item for item in range(40) if rng.random() < 2 / (item + 2)} for _ in range(90)
    ]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    limits = {"min_shared": 1, "min_jaccard": 0, "min_size": 1} | thresholds
    expected = [
        (owner_a, owner_b, len(a & b))
        for (owner_a, a), (owner_b, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= limits["min_shared"]
        and len(a & b) / len(a | b) >= limits["min_jaccard"]
        and min(len(a), len(b)) >= limits["min_size"]
    ]
    members_df = make_dataframe(spark, members, owner="int", item="int")
    pairs = overlap.overlapping_pairs(members_df, **thresholds)
    assert expected
    actual = pairs.select(
        F.least(*overlap.PAIR_KEY), F.greatest(*overlap.PAIR_KEY), "shared"
    )
    assert_same_rows(actual, expected)


def brute_force_top_k(sets: list[set], k: int, min_shared: int) -> list[tuple]:
    expected = []
    for owner, owner_items in enumerate(sets):
        scored = sorted(
            (-len(owner_items & items), n) for n, items in enumerate(sets) if n != owner
        )
        top_matches = [
            (partner, -score) for score, partner in scored[:k] if -score >= min_shared
        ]
        expected += [(owner, rank, *match) for rank, match in enumerate(top_matches, 1)]
    return expected


@pytest.mark.parametrize(("k", "min_shared"), [(1, 1), (2, 3)])
def test_top_k_partners_match_brute_force_with_frequent_items(
    spark, monkeypatch, k, min_shared
):
    monkeypatch.setattr(overlap, "RARE_ITEM_OWNERS", 3)
    monkeypatch.setattr(overlap, "TILE_OWNERS", 20)
    rng = Random(6)
    probabilities = [0.8] * 5 + [0.02] * 60
    sets = [
        {item for item, p in enumerate(probabilities) if rng.random() < p}
        for _ in range(150)
    ]
    sets += [
        items | {(n // 3 + 1) * 100 + m for m in range(5)}
        for n, items in enumerate(sets[:30])
    ]
    expected = brute_force_top_k(sets, k, min_shared)
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    members_df = make_dataframe(spark, members, owner="int", item="int")
    assert_same_rows(
        overlap.top_k_partners(members_df, k, min_shared=min_shared), expected
    )


@pytest.fixture
def pairings(monkeypatch) -> list[int]:
    """Record the row count of each self-join in an overlap search, before filtering."""
    counts, original_self_join = [], overlap._meetings

    def self_join_spy(tagged_df):
        counts.append(original_self_join(tagged_df).count())
        return original_self_join(tagged_df)

    monkeypatch.setattr(overlap, "_meetings", self_join_spy)
    return counts


def test_sets_sharing_only_frequent_items_are_not_paired(spark, pairings):
    """Each set has three common and three unique items, so no pair reaches ``min_jaccard``."""
    for num_owners in (2000, 4000):
        ids = spark.range(6 * num_owners)
        members_df = ids.selectExpr(
            "id DIV 6 AS owner", "IF(id % 6 < 3, id % 6, id) AS item"
        )
        assert (
            overlap.overlapping_pairs(members_df, min_jaccard=0.5, min_size=5).count()
            == 0
        )
    assert pairings == [3 * 2000, 3 * 4000]


def test_top_k_partners_prunes_frequent_items_when_rare_items_suffice(
    spark, monkeypatch, pairings
):
    """Sets form clusters of four that share eight rare items but differ in their frequent items."""
    monkeypatch.setattr(overlap, "TILE_OWNERS", 40)
    rng = Random(7)
    frequent = [set(rng.sample(range(-16, 0), 5)) for _ in range(400)]
    sets = [
        items | set(range(n // 4 * 8, n // 4 * 8 + 8 * (n >= 8)))
        for n, items in enumerate(frequent)
    ]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    members_df = make_dataframe(spark, members, owner="int", item="int")
    assert_same_rows(
        overlap.top_k_partners(members_df, 3, min_shared=3),
        brute_force_top_k(sets, 3, 3),
    )
    naive_join_size = sum(
        count**2 for count in Counter(item for _, item in members).values()
    )
    assert sum(pairings) < naive_join_size / 10


def test_containment_links_connect_large_cluster_without_all_pairs(
    spark, monkeypatch, pairings
):
    monkeypatch.setattr(overlap, "TILE_OWNERS", 50)
    rng = Random(3)
    dense_sets = [set(rng.sample(range(24), rng.randint(10, 16))) for _ in range(1500)]
    sparse_sets = [
        set(rng.sample(range(100, 160), rng.randint(9, 12))) for _ in range(220)
    ]
    sets = [
        *dense_sets,
        *sparse_sets,
        {0, 1, 2, *range(-9, 0)},
        {*range(12), *range(-40, -20)},
    ]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    members_df = stage(make_dataframe(spark, members, owner="int", item="int"))
    limits = {"min_shared": 3, "min_containment": 0.6}
    actual = overlap.containment_links(
        members_df, overlap.set_sizes(members_df), **limits
    ).collect()

    def label_components(edges) -> list[int]:
        labels = list(range(len(sets)))
        for src, dst in edges:
            if labels[src] != labels[dst]:
                low, high = sorted((labels[src], labels[dst]))
                labels = [low if label == high else label for label in labels]
        return labels

    pairs = combinations(enumerate(sets), 2)
    all_edges = {
        (a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 3 * min(len(x), len(y))
    }
    assert {(min(edge), max(edge)) for edge in actual} <= all_edges
    assert label_components(actual) == label_components(all_edges)
    naive_join_size = sum(
        count**2 for count in Counter(item for _, item in members).values()
    )
    assert sum(pairings) < naive_join_size / 100


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(4)
    baskets = [rng.sample("ABCDEFGHI", rng.randint(1, 8)) for _ in range(70)]
    baskets.append([*"ABCDEFGHI", *(f"P{n}" for n in range(3000))])
    reviews = [(asin, f"C{n}") for n, basket in enumerate(baskets) for asin in basket]
    subsets = (
        subset for size in range(1, 10) for subset in combinations("ABCDEFGHI", size)
    )
    supports = [
        (subset, sum({*subset} <= {*basket} for basket in baskets))
        for subset in subsets
    ]
    actual = frequent_sets(
        make_dataframe(spark, reviews, product_asin="string", customer_id="string")
    )
    expected = [(subset, support) for subset, support in supports if support >= 10]
    assert max(len(subset) for subset, _ in expected) >= 5
    assert_same_rows(
        [((*sorted(asins),), support) for asins, support in actual.collect()], expected
    )


def test_top_k_partners_scales_to_100k_identical_sets(spark):
    """An all-pairs comparison would generate five billion pairs."""
    members_df = spark.range(300_000).selectExpr("id DIV 3 AS owner", "id % 3 AS item")
    top_df = overlap.top_k_partners(members_df, 1, min_shared=3)
    assert_same_rows(
        top_df.groupBy("partner", "shared").count(), [(0, 3, 99_999), (1, 3, 1)]
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(3).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 2500)),
        (3000, 3000),
    ]
    expected = [(node, 0) for node in range(1, 1000)] + [
        (node, 2000) for node in range(2001, 2501)
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, edges, a="int", b="int")), expected
    )


def test_shortest_paths_on_long_chains_use_few_spark_jobs(spark):
    """Use a 2,000-edge chain between two sources, with a shortcut, a loop, a tail and a cycle."""
    paths = [
        range(2001),
        [500, *range(3000, 3100), 1200],
        [700, *range(4000, 4051), 700],
    ]
    paths += [[1000, *range(5000, 5300)], [*range(6000, 6040), 6000], [4020, 4030]]
    neighbours = defaultdict(set)
    for src, dst in (edge for path in paths for edge in pairwise(path)):
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    expected = {0: (0, 0), 2000: (0, 2000)}
    queue = [0, 2000]
    for node in queue:
        for target in neighbours[node] - expected.keys():
            expected[target] = expected[node][0] + 1, expected[node][1]
            queue.append(target)

    edges = [
        (node, target) for node, targets in neighbours.items() for target in targets
    ]
    sources = make_dataframe(spark, [(0,), (2000,)], node="bigint")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "distances")
    actual = distances.nearest_sources(
        make_dataframe(spark, edges, node="bigint", target="bigint"), sources
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(actual, [(node, *nearest) for node, nearest in expected.items()])
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("distances")) < 150
    )
