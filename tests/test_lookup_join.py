"""Tests for lookup joins with fixed-size partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfloom.plans import tasks
from shelfloom.plans.joins import lookup_join
from tests.support import assert_same_rows, get_final_plan, settings


@pytest.fixture
def facts(spark, monkeypatch):
    """Return skewed rows: half have key 0, a sixth a null key and a sixth the unmatched key -1."""
    monkeypatch.setattr(tasks, "TASK_ROWS", 500)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 WHEN id % 6 = 3 THEN id END AS key"
    return spark.range(12_000).selectExpr(key_expr, "id")


@pytest.fixture
def labels(spark):
    return spark.range(9_000).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(facts, labels, how, either_join):
    joined_df = lookup_join(
        facts, labels, "key", tasks.Tasks.of_join(facts, labels), how
    )
    assert joined_df.columns == ["key", "id", "label"]
    assert_same_rows(joined_df, facts.join(labels, "key", how))


def test_hot_key_is_spread_across_partitions_without_sorting(facts, labels):
    joined_df = lookup_join(facts, labels, "key", tasks.Tasks.of_join(facts, labels))
    assert "Sort" not in get_final_plan(joined_df)
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 4 * tasks.TASK_ROWS


def test_larger_side_determines_task_count(spark, facts):
    small_df = spark.range(3)
    assert (
        tasks.Tasks.of_join(small_df, facts)
        == tasks.Tasks.of_join(facts, small_df)
        == tasks.Tasks(24)
    )


def test_shuffle_partitions_setting_does_not_increase_task_count(spark, facts, labels):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert (
            lookup_join(facts, labels, "key", tasks.Tasks(3)).rdd.getNumPartitions()
            == 3
        )
