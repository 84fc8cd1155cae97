"""Tests for CSV exports and dashboard output, read back with Python's csv module."""

from __future__ import annotations

import csv
import string
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfloom import schema
from shelfloom.jobs.dashboard import run_dashboard, serve_requests
from shelfloom.operators.lookups import Selector
from shelfloom.sources.csv import (
    partition_folder_name,
    number_exported_rows,
    export_position_columns,
    read_csv,
    write_csv,
    write_csv_per_key,
)
from tests.samples import EDGE_CASE_TITLES, frame, make_dataframe
from tests.support import assert_same_rows, settings

CATALOG_REPORTS = {
    "top_sellers_by_group",
    "top_products_by_helpfulness",
    "top_categories_by_helpfulness",
    "top_reviewers_by_group",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_exported_rows(folder: Path) -> list[list[str]]:
    """Return the header followed by the rows of all files, which must share that header."""
    rows_per_file = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows_per_file.append(list(csv.reader(file)))
    (header,) = {tuple(rows[0]) for rows in rows_per_file}
    return [list(header), *(row for rows in rows_per_file for row in rows[1:])]


def list_nonempty_folders(output_dir: Path) -> set[str]:
    folders = {
        str(path.parent.relative_to(output_dir)) for path in output_dir.rglob("*.csv")
    }
    return {folder for folder in folders if not folder.startswith("_replaced")}


def test_multi_file_export_preserves_text_and_order(spark, tmp_path):
    df = make_dataframe(
        spark, enumerate(EDGE_CASE_TITLES, 1), number="int", title="string"
    )
    with settings(spark, NO_COALESCE_CONF):
        write_csv(df.orderBy("number"), str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) > 1
    expected = [
        [str(number), title] for number, title in enumerate(EDGE_CASE_TITLES, 1)
    ]
    assert read_exported_rows(tmp_path) == [["number", "title"], *expected]
    exported_df = read_csv(spark, str(tmp_path), df.schema).select(
        "*", *export_position_columns()
    )
    assert_same_rows(
        number_exported_rows(exported_df),
        [
            (number, title or None, number)
            for number, title in enumerate(EDGE_CASE_TITLES, 1)
        ],
    )


def test_empty_export_overwrites_previous_output_with_header_only(spark, tmp_path):
    write_csv(spark.range(50), str(tmp_path))
    write_csv(spark.range(50).filter("id < 0"), str(tmp_path))
    assert read_exported_rows(tmp_path) == [["id"]]


def test_failed_export_preserves_previous_output(spark, tmp_path):
    write_csv(spark.range(1), str(tmp_path / "export"))
    with pytest.raises(PySparkException):
        write_csv(spark.range(1).selectExpr("1 / id AS id"), str(tmp_path / "export"))
    assert [path.name for path in tmp_path.iterdir()] == ["export"]
    assert read_exported_rows(tmp_path / "export") == [["id"], ["0"]]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_partitioned_export_preserves_row_order(spark, tmp_path):
    df = (
        spark.range(300)
        .selectExpr("IF(id < 200, 'hot', 'cold') AS key", "id")
        .repartition(5)
    )
    keys_df = make_dataframe(spark, [("hot",), ("cold",), ("absent",)], key="string")
    with settings(spark, NO_COALESCE_CONF):
        write_csv_per_key(df.orderBy("key", df.id.desc()), keys_df, str(tmp_path))
    assert read_exported_rows(tmp_path / "key=hot")[1:] == [
        [str(n)] for n in reversed(range(200))
    ]
    assert read_exported_rows(tmp_path / "key=absent") == [["id"]]


def test_single_and_partitioned_exports_use_same_folder_name(spark, tmp_path):
    key = f"{string.punctuation} \t"
    df = make_dataframe(spark, [(key, 1)], key="string", id="int")
    write_csv_per_key(df, df.select("key"), str(tmp_path / "many"))
    write_csv(df.drop("key"), str(tmp_path / "one"), partition_folder_name("key", key))
    for export in ("many", "one"):
        assert read_exported_rows(
            tmp_path / export / partition_folder_name("key", key)
        ) == [["id"], ["1"]]


def test_dashboard_output_files(small_catalog, tmp_path, caplog):
    assert (
        run_dashboard(small_catalog, Selector(title="field"), str(tmp_path)).asin
        == "A001"
    )
    assert len(list_nonempty_folders(tmp_path)) == 8
    assert read_exported_rows(tmp_path / "daily_rating_trend/product=A001") == [
        ["product_asin", "review_date", "review_count", "avg_rating"],
        ["A001", "2001-01-05", "3", "3.33"],
        ["A001", "2001-02-10", "1", "3.00"],
        ["A001", "2002-12-31", "2", "3.50"],
    ]
    best_seller = read_exported_rows(tmp_path / "top_sellers_by_group")[1]
    assert best_seller == ["Book", "1", 'Rivers, "Revised"', "100"]

    ambiguous_result = run_dashboard(
        small_catalog, Selector(title="rivers"), str(tmp_path)
    )
    assert "ambiguous" in caplog.text
    assert ambiguous_result.matches.count() == 2
    assert set(ambiguous_result.reports) == CATALOG_REPORTS
    assert list_nonempty_folders(tmp_path) == {*CATALOG_REPORTS, "candidates"}
    assert [row[0] for row in read_exported_rows(tmp_path / "candidates")] == [
        "asin",
        "A001",
        "A002",
    ]


def test_serve_requests_exports_matched_products_and_candidates(
    spark, small_catalog, tmp_path
):
    requests = [(1, "A004", None, None), (2, None, 4, None)]
    requests += [(3, None, None, "rivers"), (4, "?", None, None)]
    serve_requests(
        small_catalog, frame(spark, schema.PRODUCT_LOOKUPS, requests), str(tmp_path)
    )
    product_folders = list_nonempty_folders(tmp_path) - CATALOG_REPORTS - {"candidates"}
    assert len(product_folders) == 4
    assert all(folder.endswith("/product=A004") for folder in product_folders)
    assert all(
        len(read_exported_rows(tmp_path / folder)) == 1 for folder in product_folders
    )
    assert read_exported_rows(tmp_path / "candidates")[1:] == [
        ["3", "A001", "Rivers: A Field Guide"],
        ["3", "A002", 'Rivers, "Revised"'],
    ]
