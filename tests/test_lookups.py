"""Tests for the broadcast byte limit and the hash filter fallback for larger inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfloom.plans.joins import (
    split_by_hash_filter,
    prefiltered_inner_join,
    prefiltered_anti_join,
)
from shelfloom.plans.staging import BROADCAST_LIMIT_KEY, stage_with_metrics
from tests.support import assert_same_rows, settings


def test_wide_rows_exceed_broadcast_limit_regardless_of_compression(spark):
    wide_exprs = [
        "repeat('x', 9000)",
        "sequence(1, 1100)",
        "array(struct(array(repeat('x', 9000), NULL) AS `a.b`), NULL)",
        "map(1, binary(repeat('x', 9000)))",
    ]
    with settings(spark, {BROADCAST_LIMIT_KEY: "80000"}):
        assert stage_with_metrics(spark.range(4000)).fits_broadcast
        for expr in wide_exprs:
            staged = stage_with_metrics(
                spark.range(11).selectExpr(f"if(id > 0, {expr}, NULL) AS v")
            )
            assert 88_000 < staged.bytes < 92_000 and not staged.fits_broadcast


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = stage_with_metrics(spark.range(0, 100_000, 20))
    df = spark.range(100_000).select(F.col("id").cast("int"))
    candidates_df, unmatched_df = split_by_hash_filter(df, keys, ["id"])
    assert unmatched_df.filter("id % 20 = 0").count() == 0
    assert 5000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 7000


def test_prefiltered_inner_and_anti_joins(spark, either_join):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), ("c", None)], "page string, id int"
    )
    keys = stage_with_metrics(
        spark.createDataFrame([(1, "x"), (3, "y")], "id long, note string")
    )
    assert_same_rows(prefiltered_inner_join(df, keys, ["id"]), [(1, "a", "x")] * 2)
    assert_same_rows(prefiltered_anti_join(df, keys, ["id"]), [("b", 2), ("c", None)])
    assert (
        prefiltered_anti_join(
            df, stage_with_metrics(keys.rows.limit(0)), ["id"]
        ).count()
        == 4
    )
