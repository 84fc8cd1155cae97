"""Tests for link tables with duplicate keys and for traversal of a long path graph."""

from __future__ import annotations

from itertools import pairwise

import pytest

from shelfloom import schema
from shelfloom.queries import all_queries, expected_sql
from tests import samples
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def repeated_links_dir(tmp_path_factory) -> str:
    tables = samples.make_edge_case_tables()
    for table in (schema.PRODUCT_CATEGORY, schema.RELATED_PRODUCTS):
        tables[table] += tables[table][::3]
    return samples.write_tables(tmp_path_factory.mktemp("repeated"), tables)


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory) -> str:
    asins = [f"{n:02}" for n in range(30)]
    tables = {
        schema.PRODUCTS: [
            samples.product(a, n, salesrank=30 - n) for n, a in enumerate(asins)
        ],
        schema.RELATED_PRODUCTS: pairwise(asins),
    }
    return samples.write_tables(tmp_path_factory.mktemp("chain"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "insert_new_product_category",
        "insert_new_related_products",
        "related_pair_overlap",
    ],
)
def test_deduplicates_links(spark, repeated_links_dir, name):
    result = all_queries()[name](spark, repeated_links_dir)
    assert_matches_sql(result, expected_sql(name), repeated_links_dir)


@pytest.mark.parametrize("name", ["hops_to_top_seller", "better_seller_chain"])
def test_traverses_entire_chain(spark, chain_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, chain_dir), expected_sql(name), chain_dir
    )
