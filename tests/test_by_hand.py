"""Test each rule's boundary cases on synthetic rows with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shelfloom.queries import (
    audits,
    exports,
    merging,
    network,
    rankings,
    review_stats,
    taxonomy,
)
from tests.samples import (
    INPUT_TABLES,
    feed_review,
    product,
    make_product_version,
    write_tables,
)
from tests.support import assert_same_rows


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(offset)


def review(asin="A", customer="C", rating=5, on=0, votes=0, helpful=0) -> tuple:
    return asin, customer, rating, day(on), votes, helpful


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables passed by keyword. Reviews and dump lines are numbered from 1."""

    def run_query(query, reviews=(), dump="", **table_rows):
        table_rows["reviews"] = [
            (review_id, *values) for review_id, values in enumerate(reviews, 1)
        ]
        table_rows["dump_lines"] = [
            ("dump", *line) for line in enumerate(dump.splitlines(), 1)
        ]
        tables = {table: table_rows.get(table.name, ()) for table in INPUT_TABLES}
        return query(spark, write_tables(tmp_path, tables))

    return run_query


def test_rolling_average_includes_29_days_ago_but_not_30(run):
    reviews = [
        review(rating=1),
        review(rating=2),
        review(rating=5, on=29),
        review(rating=4, on=30),
    ]
    assert_same_rows(
        run(review_stats.running_rating_trend, reviews),
        [("A", day(0), 2, 1.5, 2, 1.5), ("A", day(29), 3, 2.67, 3, 2.67)]
        + [("A", day(30), 4, 3.0, 2, 4.5)],
    )


def test_burst_requires_at_least_one_third_of_prior_30_day_count(run):
    def make_reviews(asin: str, prior_count: int, burst_count: int) -> list[tuple]:
        prior_reviews = [review(asin, rating=1, on=n) for n in range(prior_count + 1)]
        return prior_reviews + [review(asin, on=31)] * burst_count

    reviews = (
        make_reviews("A", 15, 5)
        + make_reviews("B", 16, 5)
        + make_reviews("C", 0, 4)
        + make_reviews("D", 0, 5)
    )
    assert_same_rows(
        run(review_stats.review_bursts, reviews),
        [("A", day(31), 5, 15, 5.0, 1.0), ("D", day(31), 5, 0, 5.0, None)],
    )


def test_rollup_distinguishes_empty_group_name_from_subtotal(run):
    reviews = [
        review("A", rating=1, on=365),
        review("A", rating=2, on=366),
        review("B", "D", 2),
    ]
    assert_same_rows(
        run(
            review_stats.rating_rollup,
            reviews,
            products=[product("A", group=""), product("B")],
        ),
        [
            ("group_year", "", 2020, 1, 1, 1, 1.0),
            ("group_year", "", 2021, 1, 1, 1, 2.0),
            ("group_year", "Book", 2020, 1, 1, 1, 2.0),
            ("group", "", None, 2, 1, 1, 1.5),
            ("group", "Book", None, 1, 1, 1, 2.0),
            ("year", None, 2020, 2, 2, 2, 1.5),
            ("year", None, 2021, 1, 1, 1, 2.0),
            ("total", None, None, 3, 2, 2, 1.67),
        ],
    )


def test_main_group_tie_is_broken_by_smallest_name(run):
    reviews = [review("A", helpful=2), review(customer="c")] * 2
    reviews += [review("B", on=3), review("B", rating=4, on=10)]
    products = [product("A"), product("B", group="")]
    assert_same_rows(
        run(review_stats.customer_profiles, reviews, products=products),
        [("C", 4, 2, 4.75, 4, day(0), day(10), 7, "")]
        + [("c", 2, 1, 5.0, 0, day(0), day(0), None, "Book")],
    )


def test_duplicate_reviews_match_on_all_columns_except_id(run):
    reviews = [
        review("B"),
        review(),
        review(votes=1),
        review(),
        review(customer="c"),
        review(),
    ]
    assert_same_rows(
        run(review_stats.duplicate_reviews, reviews), [(4, "A", 2, 3), (6, "A", 2, 3)]
    )


def test_summary_counts_three_stars_as_positive_and_links_in_both_directions(run):
    summary_df = run(
        review_stats.product_review_summary,
        [
            review(rating=2, votes=5, helpful=1),
            review(rating=3, on=9, votes=1, helpful=2),
        ],
        products=[product("A"), product("B"), product("0")],
        related_products=[("0", "A"), ("A", "B")],
        product_category=[("A", 1), ("A", 2)],
    )
    unreviewed_stats = (0, 0, 0, 0, 0, None, None, None, 0, 1)
    assert_same_rows(
        summary_df,
        [
            ("A", 2, 1, 1, 3, 6, 2.5, day(0), day(9), 2, 2),
            ("B", *unreviewed_stats),
            ("0", *unreviewed_stats),
        ],
    )


def test_helpful_share_requires_50_valid_votes(run):
    votes = {
        "A": (50, 25),
        "B": (49, 49),
        "C": (100, 50),
        "D": (60, 61),
        "E": (20_000, 1),
    }
    reviews = [review(asin, "C", 3, 0, *counts) for asin, counts in votes.items()]
    assert_same_rows(
        run(
            rankings.top_products_by_helpful_share,
            [*reviews, review("B", rating=2, votes=9)],
            products=[*map(product, votes)],
        ),
        [("Book", 1, "C", 100, 50, 0.5), ("Book", 2, "A", 50, 25, 0.5)]
        + [("Book", 3, "E", 20_000, 1, 0.0001)],
    )


def test_rating_difference_of_exactly_half_a_star_is_within_tolerance(run):
    declared = {"A": (1, "3.50"), "B": (1, "3.49"), "C": (None, "4.50")}
    declared |= {"D": (1, None), "E": (0, None)}
    products = [
        (0, asin, "T", "G", None, 0, count, rating and Decimal(rating), 0, 0)
        for asin, (count, rating) in declared.items()
    ]
    reviews = [review(asin, rating=4) for asin in "ABCD"]
    assert_same_rows(
        run(audits.declared_vs_stored, reviews, products=products),
        [
            ("B", 1, 1, 3.49, 4.0, False, True),
            ("C", None, 1, 4.5, 4.0, True, False),
            ("D", 1, 1, None, 4.0, False, True),
        ],
    )


def test_reverting_to_earlier_values_creates_new_version(run):
    titles = {1: "Title", 2: "title", 3: "", 4: "title", 5: "Title"}
    feed = [
        make_product_version(seq, "A", title=title) for seq, title in titles.items()
    ]
    assert_same_rows(
        run(merging.product_history, products=[product("A")], product_feed=feed * 2),
        [
            ("A", 1, "Title", "Book", None, None, 2),
            ("A", 2, "title", "Book", None, 2, 5),
            ("A", 3, "Title", "Book", None, 5, None),
        ],
    )


def test_catalog_diff_uses_latest_valid_record(run):
    records = [("A", "Old", 1), ("A", "Title", -1), ("B", "title", 7)]
    records += [("C", "", 1), ("D", "New", 2)]
    dump = "".join(
        f"Id: {ord(asin)}\nASIN: {asin}\ntitle: {title}\ngroup: Book\nsalesrank: {rank}\n"
        for asin, title, rank in records
    )
    products = [product("A"), product("B"), product("C", salesrank=3)]
    assert_same_rows(
        run(audits.catalog_diff, dump=dump, products=products),
        [
            ("B", "changed", "title,salesrank", None, 7),
            ("C", "removed", None, 3, None),
            ("D", "added", None, None, 2),
        ],
    )


def test_category_conflicts_count_null_as_distinct_parent(run):
    dump = "|Books[1]|Maps[2]\nId: 1\n| Books [01]|maps[2]|Old[3]\n|Old[3]\n|Old[3]"
    assert_same_rows(
        run(audits.category_conflicts, dump=dump),
        [(2, 2, 2, 1, "Maps", 1, 1), (3, 3, 1, 2, "Old", 2, 2)],
    )


def test_row_is_counted_for_each_violated_constraint(run):
    violations_df = run(
        audits.constraint_violations,
        products=[product("A", 1)],
        categories=[(1, 10, "Books")],
        product_feed=[
            make_product_version(1, "A", 1, None),
            make_product_version(2, "X" * 21, 2, ""),
        ]
        * 2,
        review_feed=[
            feed_review(1, "?", "C" * 21, 0),
            feed_review(2, None, "C" * 20, None),
        ],
        category_feed=[(1, "A", 10, "Books", None), (2, "A", 10, None, None)],
    )
    assert [row.violations for row in violations_df.collect()] == [1] * 10


def test_counts_link_constraint_violations(run):
    violation_counts = run(
        audits.link_constraint_violations,
        products=[product("A"), product("B")],
        categories=[(1, 10, "Books")],
        related_products=[("A", "B")],
        product_feed=[make_product_version(1, "A", similar=["B", "A", None, "Z"])] * 2,
        category_feed=[
            (1, "A", 10, "", 10),
            (2, None, 77, "", 10),
            (3, "A", 10, "", None),
        ],
    ).collect()
    assert len(violation_counts) == 15
    shared_rules = "not_null", "primary_key", "second_foreign_key"
    assert_same_rows(
        [row for row in violation_counts if row.violations],
        [
            *(
                ("category_hierarchy", rule, 1)
                for rule in ("check", "second_foreign_key")
            ),
            *(("product_category", rule, 1) for rule in shared_rules),
            *(("related_products", rule, 1) for rule in shared_rules),
            ("related_products", "check", 1),
        ],
    )


# A chain 1 > 2 > 3, a cycle between 4 and 5 with 6 as a child of 5, and an isolated node 7.
CATEGORY_FOREST = {
    "categories": [(n, n, name) for n, name in enumerate("a b|c d e f g h".split(), 1)],
    "category_hierarchy": [(1, 2), (2, 3), (4, 5), (5, 4), (5, 6)],
}


def test_closure_lists_each_ancestor_in_a_cycle_once(run):
    ancestor_rows = [
        (1, 2, 1),
        (1, 3, 2),
        (2, 3, 1),
        (4, 5, 1),
        (5, 4, 1),
        (5, 6, 1),
        (4, 6, 2),
    ]
    self_rows = [(category_id, category_id, 0) for category_id in range(1, 8)]
    assert_same_rows(
        run(taxonomy.category_closure, **CATEGORY_FOREST), ancestor_rows + self_rows
    )


def test_categories_in_or_below_a_cycle_have_null_path(run):
    rooted = [
        (1, 1, 1, "a", False),
        (2, 1, 2, "a|b|c", False),
        (3, 1, 3, "a|b|c|d", True),
    ]
    rootless = [
        (category_id, None, None, None, category_id == 6) for category_id in (4, 5, 6)
    ]
    paths_df = run(taxonomy.category_full_paths, **CATEGORY_FOREST)
    assert_same_rows(paths_df, [*rooted, *rootless, (7, 7, 1, "h", True)])


def test_product_is_counted_once_per_subtree(run):
    reviews = [review(helpful=1), review(rating=3), review(rating=2, helpful=9)]
    reviews += [review("B", helpful=1)]
    links = [("A", 2), ("A", 3), ("B", 1), ("C", 6)]
    assert_same_rows(
        run(
            taxonomy.category_subtree_helpfulness,
            reviews,
            product_category=links,
            **CATEGORY_FOREST,
        ),
        [(1, 2, 3, 0.67), (2, 1, 2, 0.5), (3, 1, 2, 0.5), (7, 0, 0, None)]
        + [(category_id, 1, 0, None) for category_id in (4, 5, 6)],
    )


def test_label_propagation_breaks_ties_by_smallest_label(run):
    """On a chain, the smallest label wins each tie and moves one hop in each of ten iterations."""
    chain = "abcdefghijklm"
    assert_same_rows(
        run(
            network.related_communities,
            products=[*map(product, chain + "z")],
            related_products=[*zip(chain, chain[1:])],
        ),
        [
            *((asin, "a", 11) for asin in chain[:11]),
            ("l", "b", 1),
            ("m", "c", 1),
            ("z", "z", 1),
        ],
    )


def test_counts_two_triangles_sharing_an_edge(run):
    edges = ["AB", "BA", "AC", "BC", "AD", "BD", "DE", "EE"]
    assert_same_rows(
        run(
            network.related_triangles,
            products=[*map(product, "ABCDEF")],
            related_products=edges,
        ),
        [("A", 3, 2, 2 / 3), ("B", 3, 2, 2 / 3), ("C", 2, 1, 1.0), ("D", 3, 1, 1 / 3)]
        + [("E", 1, 0, None), ("F", 0, 0, None)],
    )


def test_better_sellers_are_reachable_through_unranked_product(run):
    ranks = {"A": 9, "B": 0, "C": 5, "D": 5, "E": 9, "F": 1}
    assert_same_rows(
        run(
            network.two_hop_better_sellers,
            products=[product(asin, salesrank=rank) for asin, rank in ranks.items()],
            related_products=["AB", "BC", "BD", "AD", "BE", "EF"],
        ),
        [("A", 1, "C", 5, 2), ("A", 2, "D", 5, 1)]
        + [("E", 1, "F", 1, 1), ("E", 2, "C", 5, 2), ("E", 3, "D", 5, 2)],
    )


def test_review_is_matched_to_latest_crawl_as_of_review_date(run):
    def make_crawl(seq: int, rank: int, on: int, hour: int = 0) -> tuple:
        return make_product_version(
            seq, "A", salesrank=rank, at=datetime(2020, 1, 1 + on, hour)
        )

    crawls = [
        make_crawl(1, 50, 1, 9),
        make_crawl(2, 40, 1, 9),
        make_crawl(3, 60, 1),
        make_crawl(4, 0, 2),
    ]
    crawls += [make_crawl(5, 30, 4), make_crawl(6, 20, 6)]
    reviews = [
        (offset, datetime(2022, 1, 1), *review(rating=offset + 1, on=offset))
        for offset in (0, 1, 1, 2, 3)
    ]
    assert_same_rows(
        run(review_stats.salesrank_moves, product_feed=crawls, review_feed=reviews),
        [("A", day(1), day(4), 40, 30, 3, 3.0), ("A", day(4), day(6), 30, 20, 0, None)],
    )


def test_editions_merge_transitively_through_product_with_fewer_reviews(run):
    """Three shared reviews meet the 50% overlap threshold only for A, which links B and C."""
    review_days = {
        "A": [0, 1, 2, 3, 4, 5, 5],
        "B": [0, 1, 2, 10, 11, 12, 13],
        "C": [0, 1, 2, 20, 21, 22, 23],
        "D": [30, 31, 32, 33, 34, 35, 5],
        "E": [30, 31, 32, 40, 41, 42, 43],
    }
    ranks = {"A": 0, "B": 9, "C": 9, "D": 1, "E": None, "F": 2}
    assert_same_rows(
        run(
            network.consolidate_editions,
            [
                review(asin, rating=1 + (offset == 0), on=offset)
                for asin in review_days
                for offset in review_days[asin]
            ],
            products=[product(asin, salesrank=rank) for asin, rank in ranks.items()],
        ),
        [(asin, "B", 3, 14, 1.07) for asin in "ABC"]
        + [("D", "D", 1, 7, 1.0), ("E", "E", 1, 7, 1.0), ("F", "F", 1, 0, None)],
    )


def test_exported_record_lists_fields_related_products_deepest_paths_summary_and_reviews(
    run,
):
    full_record = [
        *(
            "Id: 7",
            "ASIN: B",
            "title: Two lines",
            "group: Book",
            "salesrank: -1",
            "similar: 5 A C",
        ),
        *("|Root[10]|a b[30]", "|Root[10]|Last[20]"),
        "reviews: total: 0 downloaded: 2 avg rating: 4.50",
        "2020-01-09 cutomer: Z rating: 5 votes: 3 helpful: 2",
        "2020-01-01 cutomer: C rating: 4 votes: 0 helpful: 0",
    ]
    minimal_record = [
        "Id: 8",
        "ASIN: A",
        "title: Title",
        "group: Book",
        "salesrank: 3",
        "similar: 0 B",
    ]
    assert_same_rows(
        run(
            exports.catalog_to_dump,
            [review("B", "Z", on=8, votes=3, helpful=2), review("B", rating=4)],
            products=[
                (7, "B", "Two\nlines", "Book", None, None, 2, Decimal("4.5"), 5, 0),
                product("A", 8, salesrank=3),
            ],
            categories=[(1, 10, "Root"), (3, 20, "Last"), (2, 30, "a|b")],
            category_hierarchy=[(1, 2), (1, 3)],
            product_category=[("B", 3), ("B", 1), ("B", 2)],
            related_products=[("B", "C"), ("A", "B")],
        ),
        [(7, *line) for line in enumerate(full_record, 1)]
        + [(8, *line) for line in enumerate(minimal_record, 1)],
    )


def test_removed_related_pair_is_counted_for_both_products(run):
    assert_same_rows(
        run(
            merging.retire_products,
            [review("A"), review("A"), review("B")],
            "Id: 1\nASIN: A\nId: 2\nASIN: B\nId: 2\nASIN: B\ntitle: Back again\nId: 3\nASIN: X",
            products=[product(asin) for asin in "ABC"],
            product_category=[("A", 1), ("B", 1), ("B", 2)],
            related_products=[("A", "B"), ("A", "C"), ("B", "C")],
        ),
        [("A", True, 0, 0, 0, 5), ("B", False, 1, 2, 1, 1), ("C", False, 0, 0, 1, 1)],
    )


def test_only_valid_records_reference_or_define_products(run):
    dump = "Id: 1\nASIN: D\ntitle: T\ngroup: G\nsimilar: 4 X X S F\nId: 2\nASIN: X\nsimilar: 1 N"
    versions = [
        make_product_version(seq, "F", similar=["X", None, "Z" * 21]) for seq in (1, 2)
    ]
    assert_same_rows(
        run(
            audits.missing_products,
            dump=dump,
            products=[product("S")],
            product_feed=[
                *versions,
                make_product_version(3, "Y", title="", similar=["N"]),
            ],
            review_feed=[*map(feed_review, (1, 1, 2, 3, 4), ("Y", "Y", "Y", "s", "D"))],
            category_feed=[(seq, "X", 5 + seq // 3, "Name", None) for seq in (1, 2, 3)],
        ),
        [("X", 2, 0, 2, True), ("Y", 0, 2, 0, True), ("s", 0, 1, 0, False)],
    )


def test_restored_link_distance_is_measured_from_nearest_existing_link(run):
    assert_same_rows(
        run(
            taxonomy.repair_category_links,
            category_hierarchy=[(1, 2), (2, 3), (3, 4), (4, 5), (7, 8), (8, 7)],
            product_category=[("A", 5), ("A", 5), ("A", 2), ("B", 7), ("C", 99)],
        ),
        [("A", 5, 0), ("A", 4, 1), ("A", 3, 2), ("A", 2, 0), ("A", 1, 1)]
        + [("B", 7, 0), ("B", 8, 1), ("C", 99, 0)],
    )


def test_customer_is_retained_in_months_between_reviews(run):
    review_days = {"X": [30, 30, 31], "Y": [0, 91], "Z": [5], "L": [59]}
    reviews = [
        review(customer=customer, on=offset)
        for customer in review_days
        for offset in review_days[customer]
    ]
    assert_same_rows(
        run(review_stats.reviewer_retention, reviews),
        [(day(0), 0, 3, 3, 3, 4, 1.0), (day(0), 1, 3, 1, 2, 1, 1 / 3)]
        + [(day(0), 3, 3, 1, 1, 1, 1 / 3), (day(31), 0, 1, 1, 1, 1, 1.0)],
    )


def test_association_rule_requires_support_of_10_and_lift_uses_all_baskets(run):
    reviewers = {
        "A": range(20),
        "B": range(10),
        "C": [*range(9), 30],
        "D": range(20, 40),
    }
    reviews = [review(asin, f"C{n}") for asin in reviewers for n in reviewers[asin]]
    assert_same_rows(
        run(network.product_association_rules, reviews * 2),
        [("A", "B", 2, 10, 0.5, 2.0), ("B", "A", 2, 10, 1.0, 2.0)],
    )
