"""Tests that sketches and iterative solvers stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from shelfloom.operators import sketches
from shelfloom.queries import network, review_stats
from tests.samples import make_dataframe
from tests.support import connect_duckdb, sample_dir

REVIEWS_WITH_PRODUCTS_SQL = (
    "(SELECT * FROM reviews JOIN products ON asin = product_asin)"
)


@pytest.fixture(params=["sample", "awkward"])
def tiny_dir(request, awkward_dir) -> str:
    return sample_dir("sf0.001") if request.param == "sample" else awkward_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    """Return the largest sample (sketches are exact on small inputs) or the edge-case dataset."""
    return sample_dir("sf0.1") if request.param == "sample" else awkward_dir


def assert_distinct_counts_close(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.99


def test_approx_reviewers_by_category(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(
        "SELECT category_id, count(DISTINCT customer_id)"
        " FROM reviews JOIN product_category USING (product_asin) GROUP BY ALL"
    )
    estimates = review_stats.approx_reviewers_by_category(spark, data_dir).collect()
    assert_distinct_counts_close(dict(estimates), dict(exact.fetchall()))


def test_approx_rolling_reviewers(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(f"""
        WITH dated AS (SELECT *, date_trunc('month', review_date)::DATE AS month FROM {REVIEWS_WITH_PRODUCTS_SQL}),
        months AS (SELECT group_name, month, count(*) AS reviews FROM dated GROUP BY ALL)
        SELECT (m.group_name, m.month, m.reviews), count(DISTINCT customer_id)
        FROM months m JOIN dated d
          ON d.group_name = m.group_name AND d.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
        GROUP BY ALL
        """)
    rows = review_stats.approx_rolling_reviewers(spark, data_dir).collect()
    assert_distinct_counts_close(
        {row[:3]: row[3] for row in rows}, dict(exact.fetchall())
    )


def test_approx_helpful_quantiles(spark, data_dir):
    sql = f"SELECT (group_name, rating), list(helpful ORDER BY helpful) FROM {REVIEWS_WITH_PRODUCTS_SQL} GROUP BY ALL"
    exact = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    rows = review_stats.approx_helpful_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.review_count for row in rows} == {
        k: len(v) for k, v in exact.items()
    }
    for row in rows:
        values, count = exact[row[:2]], row.review_count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.002) * count - 1


def assert_heavy_hitters_found(rows: list, exact: dict) -> None:
    totals = Counter()
    for (group, _), count in exact.items():
        totals[group] += count
    assert {key for key, n in exact.items() if n > totals[key[0]] / 1000} <= {
        r[:2] for r in rows
    }
    for row in rows:
        assert row.group_reviews == totals[row.group_name]
        assert exact[row[:2]] >= row.group_reviews / 2000
        assert abs(row.approx_reviews - exact[row[:2]]) <= row.group_reviews / 2000


def test_approx_heavy_reviewers(spark, data_dir):
    sql = f"SELECT (group_name, customer_id), count(*) FROM {REVIEWS_WITH_PRODUCTS_SQL} GROUP BY ALL"
    rows = review_stats.approx_heavy_reviewers(spark, data_dir).collect()
    assert_heavy_hitters_found(
        rows, dict(connect_duckdb(data_dir).execute(sql).fetchall())
    )


def test_heavy_reviewers_near_threshold(spark):
    customer_expr = "IF(id < 100100, id % 100, IF(id < 200000, 100 + id % 201, id))"
    reviews = spark.range(10**6).selectExpr(
        "'A' AS product_asin", f"string({customer_expr}) AS customer_id"
    )
    products = make_dataframe(
        spark, [("A", "Book")], asin="string", group_name="string"
    )
    rows = sketches.heavy_reviewers(products, reviews).collect()
    assert {int(row.customer_id) for row in rows} == set(range(100))
    assert all(abs(row.approx_reviews - 1001) <= 500 for row in rows)


def test_pagerank_matches_exact_solution(spark, tiny_dir):
    rows = network.related_pagerank(spark, tiny_dir).collect()
    index = {row.asin: i for i, row in enumerate(rows)}
    adjacency = np.zeros((len(rows), len(rows)))
    for src, dst in (
        connect_duckdb(tiny_dir).execute("FROM related_products").fetchall()
    ):
        adjacency[index[src], index[dst]] = adjacency[index[dst], index[src]] = (
            src != dst
        )
    degrees = adjacency.sum(axis=0)
    transition = np.where(
        degrees > 0, adjacency / np.maximum(degrees, 1), 1 / len(rows)
    )
    exact = np.linalg.solve(
        np.eye(len(rows)) - 0.85 * transition, np.full(len(rows), 0.15)
    )
    assert [row.degree for row in rows] == list(degrees)
    assert [row.score for row in rows] == pytest.approx(exact, rel=1e-3)
