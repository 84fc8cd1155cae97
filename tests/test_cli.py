"""Test CLI command dispatch and exit codes. All feed rows are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shelfloom import schema
from shelfloom.cli import main
from shelfloom.jobs.summaries import CRAWL_WORKLIST
from shelfloom.sources.store import TableStore
from shelfloom.sources.tables import open_catalog
from tests.samples import feed_review, product, to_arrow, write_tables
from tests.support import assert_same_rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_strict_load_fails_and_logs_rejection_counts(run, tmp_path, caplog):
    # A synthetic record without a group.
    (tmp_path / "dump.txt").write_text("Id: 1\nASIN: A\ntitle: T\n")
    assert (
        run(
            "load",
            "--input",
            tmp_path / "dump.txt",
            "--store",
            tmp_path / "s",
            "--strict",
        )
        == 1
    )
    assert "no_group: 1" in caplog.text


def test_missing_dump_fails_and_logs_file_name(run, tmp_path, caplog):
    assert (
        run("load", "--input", tmp_path / "absent.txt", "--store", tmp_path / "store")
        == 1
    )
    assert "absent.txt" in caplog.text


def test_copy_then_merge(spark, run, small_store, tmp_path):
    pq.write_table(
        to_arrow(schema.REVIEW_FEED, [feed_review(1, "A005")]), tmp_path / "feed"
    )
    assert run("copy", "--catalog", small_store, "--store", tmp_path / "store") == 0
    assert (
        run("merge", "--store", tmp_path / "store", "--review-feed", tmp_path / "feed")
        == 0
    )
    assert open_catalog(spark, str(tmp_path / "store")).reviews.count() == 10


def test_audit_fails_on_constraint_violations(run, awkward_dir):
    assert run("audit", "--catalog", awkward_dir) == 1


def test_dashboard_rejects_multiple_product_selectors(run, small_store):
    with pytest.raises(SystemExit):
        run(
            "dashboard",
            "--catalog",
            small_store,
            "--product-id",
            1,
            "--product-asin",
            "A001",
        )


def test_merge_into_linked_tables_does_not_modify_source_files(spark, run, tmp_path):
    tables_dir = write_tables(tmp_path, {schema.PRODUCTS: [product("A")]})
    original_contents = {path: path.read_bytes() for path in tmp_path.iterdir()}
    pq.write_table(
        to_arrow(schema.REVIEW_FEED, [feed_review(1, "A")]), tmp_path / "feed"
    )
    assert run("link", "--tables", tables_dir, "--store", tmp_path / "store") == 0
    assert (
        run("merge", "--store", tmp_path / "store", "--review-feed", tmp_path / "feed")
        == 0
    )
    assert open_catalog(spark, str(tmp_path / "store")).reviews.count() == 1
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


def test_status_reports_previous_summary_version_as_unused(
    run, small_store, tmp_path, capsys
):
    for _ in range(2):
        assert run("summarize", "--catalog", small_store, "--store", tmp_path) == 0
    assert run("status", "--store", tmp_path) == 0
    version_line, unused_line = capsys.readouterr().out.splitlines()
    assert version_line == "version 2: product_review_summary"
    assert "product_review_summary-v1-" in unused_line


def test_listed_query_runs_against_store(spark, run, small_store, tmp_path, capsys):
    assert run("list") == 0
    assert "duplicate_reviews" in capsys.readouterr().out
    output_dir = tmp_path / "result"
    assert (
        run(
            "query",
            "duplicate_reviews",
            "--tables",
            small_store,
            "--parquet",
            output_dir,
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(str(output_dir)), [(8, "A002", 7, 2)])


def test_dump_export_and_load_round_trip(
    spark, run, small_store, small_catalog, tmp_path
):
    for _ in range(2):
        assert (
            run("export_dump", "--catalog", small_store, "--output", tmp_path / "dump")
            == 0
        )
    assert (
        run(
            "load",
            "--input",
            tmp_path / "dump",
            "--store",
            tmp_path / "store",
            "--strict",
        )
        == 0
    )
    loaded = open_catalog(spark, str(tmp_path / "store"))
    for table in (
        schema.PRODUCTS,
        schema.REVIEWS,
        schema.RELATED_PRODUCTS,
        schema.CATEGORIES,
    ):
        derived_cols = "review_id", "category_id", "categories_count"
        assert_same_rows(
            *(
                catalog.read(table).drop(*derived_cols)
                for catalog in (loaded, small_catalog)
            )
        )


def test_retire_cascades_deletes_and_is_idempotent(spark, run, small_store, tmp_path):
    # Synthetic records: A001 is discontinued, and A002 has a title in only one of its two records.
    records = ["Id: 1\nASIN: A001", "Id: 2\nASIN: A002", "Id: 2\nASIN: A002\ntitle: T"]
    (tmp_path / "dump.txt").write_text("\n".join(records))
    store = tmp_path / "store"
    assert run("copy", "--catalog", small_store, "--store", store) == 0
    for _ in range(2):
        assert run("retire", "--input", tmp_path / "dump.txt", "--store", store) == 0
    snapshot = TableStore(spark, store).published()
    assert (snapshot.version, snapshot.read(schema.PRODUCTS).count()) == (2, 4)
    assert run("audit", "--catalog", store) == 0


def test_exports_all_candidates_only_when_title_is_ambiguous(
    run, small_store, tmp_path, caplog
):
    options = ["dashboard", "--catalog", small_store, "--output", tmp_path, "--rows", 1]
    assert run(*options, "--product-title", "songs") == 0
    (csv_path,) = (tmp_path / "candidates").glob("*.csv")
    assert csv_path.read_text() == "asin,title\nA003,Night Songs\nA004,Day Songs\n"
    assert "is ambiguous" in caplog.text
    assert run(*options, "--product-title", "day songs") == 0
    assert not (tmp_path / "candidates").exists()


def test_nearest_returns_all_other_products_in_small_catalog(
    run, small_store, tmp_path
):
    assert (
        run("nearest", "A001", "--catalog", small_store, "--output", tmp_path / "near")
        == 0
    )
    (csv_path,) = (tmp_path / "near").glob("*.csv")
    assert [line[:6] for line in csv_path.read_text().split()[1:]] == [
        f"A001,{n}" for n in "1234"
    ]


def test_repair_links_is_idempotent(spark, run, tmp_path, caplog):
    tables = {schema.CATEGORY_HIERARCHY: [(1, 2)], schema.PRODUCT_CATEGORY: [("A", 2)]}
    store = tmp_path / "store"
    assert (
        run("link", "--tables", write_tables(tmp_path, tables), "--store", store) == 0
    )
    for added_count in (1, 0):
        assert run("repair_links", "--store", store) == 0
        assert f"added {added_count} links" in caplog.text
    assert_same_rows(
        open_catalog(spark, str(store)).product_category, [("A", 1), ("A", 2)]
    )


def test_builds_worklist_from_dump_without_feeds(
    spark, run, small_dump, small_store, tmp_path
):
    input_args = "--catalog", small_store, "--input", small_dump
    assert run("worklist", *input_args, "--store", tmp_path) == 0
    worklist_df = TableStore(spark, tmp_path).published().read(CRAWL_WORKLIST)
    assert_same_rows(worklist_df, [("A000", 1, 0, 0, True), ("Z999", 1, 0, 0, False)])
