"""Tests that the dashboard's helpfulness reports use fixed-size partitions."""

from __future__ import annotations

import re
from datetime import date

import pytest

from shelfloom.jobs.dashboard import build_catalog_reports
from shelfloom.plans import tasks
from shelfloom.queries import expected_sql
from shelfloom.schema import (
    CATEGORIES,
    CATEGORY_HIERARCHY,
    PRODUCT_CATEGORY,
    PRODUCTS,
    REVIEWS,
)
from shelfloom.sources.tables import open_catalog
from tests.samples import product, write_tables
from tests.support import assert_matches_sql, get_final_plan


@pytest.mark.parametrize(
    ("name", "count"),
    [("top_products_by_helpfulness", 11), ("top_categories_by_helpfulness", 22)],
)
def test_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, name, count
):
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    asins = [f"P{n}" for n in range(110)]
    review_date = date(2020, 1, 1)
    tables = {
        PRODUCTS: [product(asin, n) for n, asin in enumerate(asins)],
        REVIEWS: [
            (n, asins[n % 97], "C", n % 5 + 1, review_date, 20, n % 17)
            for n in range(300)
        ],
        CATEGORIES: [(n, n, f"Category {n}") for n in range(8)],
        CATEGORY_HIERARCHY: [(0, n) for n in range(1, 8)],
        PRODUCT_CATEGORY: [
            (asin, c) for n, asin in enumerate(asins) for c in (0, n % 7 + 1)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    report = build_catalog_reports(open_catalog(spark, data_dir))[name]
    assert_matches_sql(report, expected_sql(name), data_dir)
    plan = get_final_plan(report)
    assert re.search(rf"hashpartitioning\(\w*asin#[^)]*, {count}\)", plan)
    assert "SortMergeJoin" not in plan
