from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Callable

import pytest

from shelfloom.llm.mixing import Mixer, weights_by_name, round_robin_weights
from tests.llm.corpus import table
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id long, source string, text string"
MIXER = Mixer(round_robin_weights([3, 1, 2]), budget=1.5)


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus with sources "B", "a", "é" and null (2,000, 60,000, 20,000 and 38,000 words)."""
    rng, rows = random.Random(1), []
    for source, remaining_words in {
        "B": 2000,
        "a": 60_000,
        "é": 20_000,
        None: 38_000,
    }.items():
        while remaining_words:
            size = min(int(rng.lognormvariate(3.5, 1)) + 1, remaining_words)
            rows.append((len(rows), source, "w " * size))
            remaining_words -= size
    return table(spark, [*rows, (-1, "a", None), (-2, "a", " ")], DOCS_SCHEMA)


@pytest.fixture(scope="module")
def plan(docs):
    return MIXER.plan(docs).collect()


def group_by_source(plan) -> dict[int, list]:
    groups = defaultdict(list)
    for row in plan:
        groups[row.source_size].append(row)
    return groups


def test_excess_over_cap_is_fully_redistributed(plan):
    targets = {size: rows[0].target for size, rows in group_by_source(plan).items()}
    assert targets == pytest.approx(
        {2000: 4000, 38_000: 76_000, 20_000: 40_000, 60_000: 60_000}
    )


def test_rates_are_exponentially_tilted_by_size_and_copies_meet_targets(docs):
    mixer = Mixer(weights_by_name({"a": 1, "é": 3.9, None: 5.1}), budget=100 / 120)
    groups = group_by_source(mixer.plan(docs).collect())
    assert {row.copies for row in groups.pop(2000)} == {0}
    for size, target in {60_000: 10_000, 20_000: 39_000, 38_000: 51_000}.items():
        rows = groups[size]
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-4
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 2]
        assert min(tilts) == pytest.approx(max(tilts))
        assert all(
            row.copies in (math.floor(row.rate), math.ceil(row.rate)) for row in rows
        )
        sampled_words = sum(row.copies * row.size for row in rows)
        assert abs(sampled_words - target) <= max(row.size for row in rows) / 2


def test_mix_matches_plan_regardless_of_partitioning(docs, plan):
    mixed = MIXER.mix(docs.repartition(7))
    assert mixed.dtypes == docs.dtypes
    assert_same_rows(
        mixed.select("doc_id"), [(r.doc_id,) for r in plan for _ in range(r.copies)]
    )
    assert [row.copies for row in plan if row.doc_id < 0] == [0, 0]


def test_handles_duplicate_rows_null_ids_and_empty_source(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 100_000),
        (2, "b", None),
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    mixer = Mixer(round_robin_weights([1]), budget=9)
    actual = mixer.plan(docs).select("doc_id", "size", "target", "copies")
    expected = [
        (1, 2, 200_008, 2),
        (1, 2, 200_008, 2),
        (None, 100_000, 200_008, 2),
        (2, 0, 0, 0),
    ]
    assert_same_rows(actual, expected)
    assert_same_rows(mixer.mix(docs).select("doc_id"), [(1,)] * 4 + [(None,)] * 2)


def test_extra_copies_are_assigned_individually_to_duplicate_rows(spark, either_join):
    docs = table(
        spark, [(1, "a", "w " * 10)] * 1000 + [(2, "a", "w " * 10)] * 4, DOCS_SCHEMA
    )
    copy_counts = MIXER.plan(docs).groupBy("doc_id", "copies").count()
    assert_same_rows(copy_counts, [(1, 1, 500), (1, 2, 500), (2, 1, 2), (2, 2, 2)])
    mixed = MIXER.mix(docs)
    assert mixed.dtypes == docs.dtypes
    assert_same_rows(mixed.groupBy("doc_id").count(), [(1, 1500), (2, 6)])


def solve_by_bisection(
    increasing_fn: Callable[[float], float], target: float, low: float, high: float
) -> float:
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if increasing_fn(mid) < target else (low, mid)
    return high


def test_targets_and_rates_match_bisection_reference(spark):
    def compute_rate(tilt: float, size: int) -> float:
        return min(math.exp(tilt * size), 2)

    def compute_targets(scale: float) -> list[float]:
        return [
            min(scale * (3, 1, 2)[i % 3], 2 * sum(doc_sizes))
            for i, doc_sizes in enumerate(sizes)
        ]

    rng = random.Random(2)
    sizes = [
        [rng.randint(1, 90) for _ in range(rng.choice([9, 90, 400]))] for _ in range(9)
    ]
    rows = [
        (1000 * n + i, f"s{n}", "w " * x)
        for n in range(9)
        for i, x in enumerate(sizes[n])
    ]
    plan = MIXER.plan(table(spark, rows, DOCS_SCHEMA)).collect()
    scale = solve_by_bisection(
        lambda scale: sum(compute_targets(scale)), 1.5 * sum(map(sum, sizes)), 0, 1e9
    )
    for source, (doc_sizes, target) in enumerate(zip(sizes, compute_targets(scale))):
        tilt = solve_by_bisection(
            lambda tilt: sum(size * compute_rate(tilt, size) for size in doc_sizes),
            target,
            -7,
            7,
        )
        for row in (row for row in plan if row.doc_id // 1000 == source):
            assert row.target == pytest.approx(target)
            assert row.rate == pytest.approx(compute_rate(tilt, row.size), rel=0.01)


def test_empty_input_returns_no_rows(spark):
    assert MIXER.plan(table(spark, [], DOCS_SCHEMA)).count() == 0
