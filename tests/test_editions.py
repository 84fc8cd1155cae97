"""Test that edition merging uses a fixed target row count per partition."""

from __future__ import annotations

from datetime import date

from shelfloom.operators import editions
from shelfloom.plans import tasks
from shelfloom.schema import PRODUCTS, REVIEWS
from tests.samples import frame, product
from tests.support import assert_same_rows, get_final_plan


def test_partition_count_scales_with_review_count(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 1)
    pairs = [(asin, customer) for asin in "AB" for customer in "uvww"] + [
        ("C", c) for c in "uxy"
    ]
    rows = [(n, *pair, 5, date(2020, 1, 1), 0, 0) for n, pair in enumerate(pairs)]
    reviews_df = frame(spark, REVIEWS, rows)
    products_df = frame(spark, PRODUCTS, map(product, "ABC"))
    works_df = editions.map_products_to_works(products_df, reviews_df)
    assert_same_rows(works_df, zip("ABC", "AAC"))
    deduplicated_df = editions.deduplicate_work_reviews(works_df, reviews_df)
    assert ", 11), REPARTITION_BY_NUM" in get_final_plan(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("work_asin", "customer_id"), zip("AAACCC", "uvwuxy")
    )
