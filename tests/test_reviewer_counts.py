"""Tests for counting reviewers per group with fixed-size partitions."""

from __future__ import annotations

import re
from datetime import date

import pytest

from shelfloom.plans import tasks
from shelfloom.plans.tasks import Tasks
from shelfloom.queries import all_queries, expected_sql
from shelfloom.schema import PRODUCTS, REVIEWS
from tests.samples import product, write_tables
from tests.support import assert_matches_sql, get_final_plan

REVIEWER_COUNT_QUERIES = [
    "ambiguous_title_candidates",
    "dashboard",
    "top_reviewers_by_group",
]


@pytest.mark.parametrize("name", ["top_reviewers_by_group", "rating_rollup"])
def test_partition_count_scales_with_product_count(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(tasks, "TASK_ROWS", 100)
    products = [product(f"P{n}", n, group=f"G{n % 3}") for n in range(1300)]
    reviews = [
        (n, f"P{n % 2 * n}", f"C{n % 307}", 5, date(2020, 1, 1), 0, 0)
        for n in range(900)
    ]
    data_dir = write_tables(tmp_path, {PRODUCTS: products, REVIEWS: reviews})
    result = all_queries()[name](spark, data_dir)
    assert_matches_sql(result, expected_sql(name), data_dir)
    assert re.search(
        r"hashpartitioning\(product_asin#\d+, _piece#\d+, 13\)", get_final_plan(result)
    )
