"""Tests for reports on the small dump, checked against hand-computed results."""

from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from shelfloom.functions.numbers import rounded_ratio
from shelfloom.operators import reports
from shelfloom.operators.lookups import Selector, find_by_title
from shelfloom.queries import rankings
from shelfloom.schema import PRODUCT_LOOKUPS, PRODUCTS
from tests.samples import frame, product, make_dataframe
from tests.support import assert_same_rows, get_final_plan, settings


@pytest.mark.parametrize(
    ("high_rating_first", "customers"),
    [(True, ["C1", "C2", "C3", "C1", "C5"]), (False, ["C2", "C1", "C3", "C1", "C4"])],
)
def test_rating_only_breaks_ties_among_helpful_reviews(
    small_catalog, high_rating_first, customers
):
    reviews = small_catalog.reviews
    top_df = reports.helpful_reviews(
        reviews, "A001", high_rating_first=high_rating_first
    )
    assert_same_rows(
        top_df.select("review_rank", "customer_id"), enumerate(customers, 1)
    )


@pytest.mark.parametrize(
    ("asin", "expected"),
    [
        ("A001", [(1, "A004", 50), (2, "A002", 100)]),
        ("A003", []),
        ("A004", []),
        ("A005", []),
    ],
)
def test_better_selling_similar_treats_links_as_undirected(
    small_catalog, asin, expected
):
    products = small_catalog.products
    related = small_catalog.related_products
    actual = reports.better_selling_similar(products, related, asin)
    assert_same_rows(actual.select("similar_rank", "asin", "salesrank"), expected)


def test_daily_rating_trend(small_catalog):
    assert_same_rows(
        reports.daily_rating_trend(small_catalog.reviews, "A001").drop("product_asin"),
        [
            (date(2001, 1, 5), 3, 3.33),
            (date(2001, 2, 10), 1, 3.0),
            (date(2002, 12, 31), 2, 3.5),
        ],
    )


def test_top_sellers_exclude_unranked_products(small_catalog):
    assert_same_rows(
        reports.top_sellers_by_group(small_catalog.products).drop("title"),
        [("Book", 1, 100), ("Book", 2, 500), ("Music", 1, 50)],
    )


def test_top_products_by_helpfulness(small_catalog):
    totals = reports.positive_totals(small_catalog.reviews)
    top_df = reports.top_products_by_helpfulness(small_catalog.products, totals)
    assert top_df.drop("title").collect() == [
        ("A003", 9.0, 1),
        ("A001", 5.25, 4),
        ("A002", 2.0, 2),
    ]


def test_top_categories_roll_up_direct_children(small_catalog):
    catalog = small_catalog
    top_df = reports.top_categories_by_helpfulness(
        reports.positive_totals(catalog.reviews),
        catalog.product_category,
        catalog.categories,
        catalog.category_hierarchy,
    )
    assert top_df.collect() == [
        ("Styles", 9.0, 2),
        ("General", 9.0, 1),
        ("Rivers", 5.25, 4),
        ("Travel", 5.25, 4),
        ("Books", 4.44, 16),
    ]


def test_top_reviewers_by_group(small_catalog):
    assert_same_rows(
        reports.top_reviewers_by_group(
            small_catalog.products, small_catalog.reviews, k=2
        ),
        [("Book", 1, "C1", 4), ("Book", 2, "C2", 1), ("Music", 1, "C2", 1)],
    )


@pytest.mark.parametrize(
    ("selector", "asins"),
    [
        (Selector(title="FIELD"), ["A001"]),
        (Selector(title="n_ght"), ["A003"]),
        (Selector(title=r"\n\i\ght"), ["A003"]),
        (Selector(title=r"n\_ght"), []),
        (Selector(title="rivers"), ["A001", "A002"]),
        (Selector(source_id=2), ["A002"]),
        (Selector(asin="A004", title=""), ["A004"]),
        (Selector(asin="a004"), []),
        (Selector(), []),
    ],
)
def test_selector_finds_matching_products(small_catalog, selector, asins):
    assert (
        sorted(row.asin for row in selector.find(small_catalog.products).collect())
        == asins
    )


def test_selector_allows_only_one_criterion_and_accepts_id_zero():
    assert Selector(source_id=0)
    assert not Selector(asin="")
    with pytest.raises(ValueError, match="only one"):
        Selector(asin="A001", source_id=0)


def test_rounded_ratio_is_exact_without_double_rounding(spark):
    cases = [
        (201, 200),
        (202, 201),
        (-201, 200),
        (-1, 1000),
        (0, 7),
        (2**62 + 1, 2**40 * 200),
    ]
    df = make_dataframe(
        spark, [*cases, (5, 0), (None, None)], total="bigint", count="bigint"
    )
    exact = [
        float((Decimal(t) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for t, n in cases
    ]
    means = [row[0] for row in df.select(rounded_ratio("total", "count")).collect()]
    assert means == [*exact, None, None]


def test_product_report_uses_predicate_pushdown_and_column_pruning(small_catalog):
    plan = get_final_plan(reports.daily_rating_trend(small_catalog.reviews, "A001"))
    assert "EqualTo(product_asin,A001)" in plan
    assert (
        "ReadSchema: struct<product_asin:string,rating:smallint,review_date:date>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        rankings.helpful_reviews_high,
        rankings.top_sellers_by_group,
        rankings.top_sellers_by_category,
        rankings.top_reviewers_by_group,
    ],
)
def test_top_k_queries_apply_group_limit_before_shuffle(spark, awkward_dir, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(query(spark, awkward_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert not re.search("SinglePartition|Broadcast", plan)


def test_batch_title_search_matches_individual_searches_without_cross_join(spark):
    rng, alphabet = Random(8), "abÉж😀 %_\\"
    titles = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(200)]
    terms = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(200)]
    products = frame(
        spark, PRODUCTS, (product(str(n), n, title) for n, title in enumerate(titles))
    )
    requests = frame(
        spark, PRODUCT_LOOKUPS, ((n, None, None, t) for n, t in enumerate(terms))
    )

    def like_to_regex(term: str) -> str:
        tokens = re.findall(r"\\?.", f"%{term}%".lower())
        return "".join(
            {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
        )

    expected = [
        (lookup_id, str(n), title)
        for lookup_id, pattern in enumerate(map(like_to_regex, terms))
        for n, title in enumerate(titles)
        if re.fullmatch(pattern, title.lower())
    ]
    actual = find_by_title(requests, products)
    assert_same_rows(actual, expected)
    assert not re.search("Cartesian|NestedLoop", get_final_plan(actual))
