"""Tests for the full load, using synthetic dumps."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from shelfloom import schema
from shelfloom.jobs.load import LOADED_TABLES, CatalogLoad, LoadRefused, load_catalog
from shelfloom.sources.store import NotPublished, TableStore
from shelfloom.sources.tables import open_catalog
from tests.support import assert_same_rows

SINGLE_PRODUCT_DUMP = "Id: 9\nASIN: B009\ntitle: Other\ngroup: Toy\n"
REVIEW_WITH_TWO_ERRORS = "2001-2-30 cutomer: C rating: 6 votes: 0 helpful: 0\n"


def write_dump_file(folder: Path, text: str) -> str:
    (folder / "dump.txt").write_text(text)
    return str(folder / "dump.txt")


def test_loads_products(small_catalog):
    assert_same_rows(
        small_catalog.products,
        [
            (
                1,
                "A001",
                "Rivers: A Field Guide",
                "Book",
                500,
                8,
                6,
                Decimal("3.50"),
                5,
                5,
            ),
            (2, "A002", 'Rivers, "Revised"', "Book", 100, 2, 2, Decimal("4.00"), 1, 3),
            (3, "A003", "Night Songs", "Music", None, 1, 1, Decimal("3.00"), 0, 2),
            (4, "A004", "Day Songs", "Music", 50, 0, 0, Decimal("0.00"), 1, 0),
            (5, "A005", "Unranked", "DVD", 0, 0, 0, None, 1, 0),
        ],
    )


def test_reviews_are_numbered_in_dump_order_and_keep_duplicates(small_catalog):
    asins = ["A001"] * 6 + ["A002"] * 2 + ["A003"]
    customers = ["C1", "C2", "C3", "C1", "C4", "C5", "C1", "C1", "C2"]
    reviews = small_catalog.reviews.select("review_id", "product_asin", "customer_id")
    assert_same_rows(reviews, zip(range(1, 10), asins, customers))


def test_loads_categories_and_links(small_catalog):
    names = ["Books", "Nature", "Rivers", "Travel", "General", "Styles", "General"]
    source_ids = [10, 11, 12, 13, 14, 21, 23]
    assert_same_rows(small_catalog.categories, zip(range(1, 8), source_ids, names))
    assert_same_rows(
        small_catalog.category_hierarchy, [(1, 2), (2, 3), (1, 4), (2, 5), (6, 7)]
    )
    categories_by_asin = {"A001": [1, 2, 3, 4], "A002": [1, 2, 5], "A003": [6, 7]}
    links = [
        (asin, category) for asin, ids in categories_by_asin.items() for category in ids
    ]
    assert_same_rows(small_catalog.product_category, links)
    assert_same_rows(
        small_catalog.related_products, [("A001", f"A00{n}") for n in (2, 3, 4, 5)]
    )


def test_restart_reuses_only_completed_tables(
    spark, small_dump, small_catalog, tmp_path
):
    target = str(tmp_path)
    CatalogLoad(spark, str(small_dump), target).write([schema.PRODUCTS, schema.REVIEWS])
    (incomplete_dir,) = tmp_path.glob("data/reviews-*")
    (incomplete_dir / "_SUCCESS").unlink()
    with pytest.raises(NotPublished):
        open_catalog(spark, target).read(schema.PRODUCTS)

    load_catalog(spark, str(small_dump), target)
    assert TableStore(spark, target).unused_folders() == [str(incomplete_dir)]
    for table in schema.CATALOG_TABLES:
        assert_same_rows(
            open_catalog(spark, target).read(table), small_catalog.read(table)
        )


def test_restart_reuses_no_tables_when_dump_changes(spark, tmp_path):
    target = str(tmp_path / "store")
    CatalogLoad(spark, write_dump_file(tmp_path, SINGLE_PRODUCT_DUMP), target).write(
        [schema.PRODUCTS]
    )
    load_catalog(
        spark,
        write_dump_file(tmp_path, SINGLE_PRODUCT_DUMP + "title: Corrected"),
        target,
    )
    assert open_catalog(spark, target).products.first().title == "Corrected"
