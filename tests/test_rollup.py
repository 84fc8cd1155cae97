"""Tests for the rating rollup with a fixed task size."""

from __future__ import annotations

from shelfloom.plans import tasks
from shelfloom.queries import expected_sql, review_stats
from tests.support import assert_matches_sql, get_final_plan


def test_subtotals_reuse_existing_partitioning(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tasks.Tasks, "of", lambda df: tasks.Tasks(3))
    rollup_df = review_stats.rating_rollup(spark, awkward_dir)
    assert_matches_sql(rollup_df, expected_sql("rating_rollup"), awkward_dir)
    shuffles = [
        line
        for line in get_final_plan(rollup_df).splitlines()
        if "Exchange hash" in line
    ]
    assert any("REPARTITION_BY_NUM" in line for line in shuffles)
    assert not any("level#" in line and "customer_id#" in line for line in shuffles)
