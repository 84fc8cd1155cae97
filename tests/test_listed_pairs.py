"""Tests that pairwise overlaps are counted without a self-join."""

from __future__ import annotations

from random import Random

from shelfloom.plans import overlap, tasks
from tests.samples import make_dataframe
from tests.support import assert_same_rows
from tests.test_plans import brute_force_top_k


def test_top_k_partners_counts_frequent_items_without_self_join(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 100)
    monkeypatch.setattr(overlap, "TILE_OWNERS", 30)
    monkeypatch.delattr(overlap, "_meetings")
    rng = Random(9)
    probabilities = [0.7] * 2 + [0.1] * 40
    sets = [
        {item for item, p in enumerate(probabilities) if rng.random() < p}
        for _ in range(120)
    ]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    members_df = make_dataframe(spark, members, owner="int", item="int")
    assert_same_rows(
        overlap.top_k_partners(members_df, 3, min_shared=3),
        brute_force_top_k(sets, 3, 3),
    )
