"""Test dump reading and parsing. All dump text is synthetic, and much is deliberately malformed."""

from __future__ import annotations

import bz2
import gzip
from datetime import date
from decimal import Decimal

import pytest

from shelfloom import schema
from shelfloom.operators import dump, normalize
from shelfloom.sources.dump import assign_table_blocks, read_dump, write_dump
from shelfloom.sources.tables import read_table
from tests.samples import SMALL_DUMP, frame
from tests.support import assert_same_rows, sample_dir, settings

# Each case holds the lines appended to a valid four-line record and the expected field values.
RECORD_CASES = {
    "labels in any case": ("TITLE: Other", {"title": "Other"}),
    "unusual white space": ("\xa0title:　a  b\x1c", {"title": "a  b"}),
    "space before the colon": ("title : Other", {"title": "Title"}),
    "colons and bars in a title": (
        "title: a: |b[1]",
        {"title": "a: |b[1]", "categories_count": 0},
    ),
    "empty title": ("title:", {"kept": False, "fault": None}),
    "empty group": ("group:", {"group_name": "", "sound": True}),
    "later rank overwrites": (
        "salesrank: 5\nsalesrank: n/a",
        {"salesrank": None, "sound": True},
    ),
    "negative rank": ("salesrank: -1", {"salesrank": None}),
    "zero rank": ("salesrank: 000", {"salesrank": 0}),
    "non-ASCII digits": ("salesrank: ٣", {"salesrank": None, "sound": True}),
    "non-ASCII label": ("salesranK: 3", {"salesrank": None}),
    "oversized rank": ("salesrank: 2147483648", {"fault": "bad_number"}),
    "oversized rank overwritten": (
        "salesrank: 2147483648\nsalesrank: 1",
        {"sound": True},
    ),
    "count and list are set apart": (
        "similar: 9  B\nsimilar: x  C  D\nsimilar: y",
        {"similar_products_count": 9, "similar_asins": ["C", "D"]},
    ),
    "label glued to the count": (
        "similar:2  0012  B",
        {"similar_products_count": 12, "similar_asins": ["B"]},
    ),
    "repeated and unfit nodes": ("|A[1]|[2]|B [x][3]\n|A[1]", {"categories_count": 2}),
    "two spaces before total": (
        "reviews:  total: 1  downloaded: 1  avg rating: 1",
        {"total_reviews": 0, "average_rating": None},
    ),
    "cut-off summary": (
        "reviews: total: 3 downloaded: 2 avg rating: 4.445 stars\nreviews: total: 9",
        {
            "total_reviews": 3,
            "downloaded_reviews": 2,
            "average_rating": Decimal("4.45"),
        },
    ),
    "mean that rounds to ten": (
        "reviews: total: 1 downloaded: 1 avg rating: 9.995",
        {"malformed": True, "fault": "bad_number"},
    ),
    "long ASIN": ("asin: " + "A" * 21, {"fault": "long_asin"}),
}

REVIEW_CASES = {
    "2001-1-5 cutomer: C rating: 5 votes: 2 helpful: 1": (
        date(2001, 1, 5),
        "C",
        5,
        2,
        1,
    ),
    "2001-01-05\tCUTOMERc RATING:05 votes:2 helpful:1 !": (
        date(2001, 1, 5),
        "c",
        5,
        2,
        1,
    ),
    "2001-2-30 cutomer: C rating: 9 votes: 2 helpful: 1": (None, "C", 9, 2, 1),
    "0000-1-1 cutomer: $1\\ rating: 5 votes: 2147483648 helpful: 1": (
        None,
        "$1\\",
        5,
        None,
        1,
    ),
    "2001-1-5 customer: C rating: 5 votes: 2 helpful: 1": None,
    "2001-1-5 cutomer: a|b rating: 5 votes: 2 helpful: 1": None,
    "on 2001-1-5 cutomer: C rating: 5 votes: 2 helpful: 1": None,
}


def parse(spark, text: str, lines_per_block: int = 3):
    rows = [("dump", line_no, line) for line_no, line in enumerate(text.split("\n"))]
    lines_df = dump.classify_lines(frame(spark, schema.DUMP_LINES, rows[::-1]))
    return dump.parse_lines(assign_table_blocks(lines_df, lines_per_block))


def read_record_texts(spark, path):
    return dump.assemble_record_texts(
        dump.number_lines(dump.classify_lines(read_dump(spark, str(path))))
    )


@pytest.fixture(scope="module")
def judged_cases(spark):
    text = "\n".join(
        f"Id: {source_id}\nASIN: A{source_id}\ntitle: Title\ngroup: Book\n{lines}"
        for source_id, (lines, _) in enumerate(RECORD_CASES.values())
    )
    validated_df = normalize.validate_records(dump.records(parse(spark, text)))
    return dict(
        zip(RECORD_CASES, validated_df.orderBy("record_no").collect(), strict=True)
    )


@pytest.mark.parametrize("case", RECORD_CASES)
def test_parses_record_fields(judged_cases, case):
    expected = RECORD_CASES[case][1]
    assert {field: judged_cases[case][field] for field in expected} == expected


def test_parses_review_lines(spark):
    reviews_df = dump.extract_numbered_reviews(
        parse(spark, "\n".join(["Id: 1", *REVIEW_CASES]))
    )
    actual_df = reviews_df.select(
        "review_date", "customer_id", "rating", "votes", "helpful"
    )
    assert_same_rows(actual_df, filter(None, REVIEW_CASES.values()))


def test_id_is_flagged_as_reused_from_second_asin_onward(spark):
    records = [
        ("7", "A", ""),
        ("7", "B", "x"),
        ("07", "B", "x"),
        ("+7", "C", "x"),
        ("7", "B", "x"),
    ]
    text = "\n".join(
        f"Id: {i}\nASIN: {asin}\ntitle: {title}\ngroup:" for i, asin, title in records
    )
    validated_df = normalize.validate_records(dump.records(parse(spark, text))).orderBy(
        "record_no"
    )
    assert [row.fault for row in validated_df.collect()] == [
        None,
        None,
        None,
        "reused_id",
        "reused_id",
    ]


def test_records_are_identical_across_line_endings_compression_and_splits(
    spark, tmp_path
):
    (tmp_path / "lf.txt").write_bytes(SMALL_DUMP.encode())
    (tmp_path / "crlf.txt").write_bytes(SMALL_DUMP.replace("\n", "\r\n").encode())
    (tmp_path / "cr.txt").write_bytes(SMALL_DUMP.replace("\n", "\r").encode())
    (tmp_path / "unterminated.txt").write_bytes(SMALL_DUMP.rstrip().encode())
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(SMALL_DUMP.encode()))
    (tmp_path / "empty.txt").write_bytes(b"")
    raw_records = SMALL_DUMP.split("\n\n")[1:]
    records = ["\n".join(map(str.strip, record.splitlines())) for record in raw_records]
    expected = [
        (file_name, record_no, text)
        for file_name in (
            "lf.txt",
            "crlf.txt",
            "cr.txt",
            "unterminated.txt",
            "packed.txt.gz",
        )
        for record_no, text in enumerate(records, 1)
    ]
    for split_bytes in ("97", "128m"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            actual_df = read_record_texts(spark, tmp_path).select(
                "file_name", "record_no", "record_text"
            )
        assert_same_rows(actual_df, expected)


def test_bzip2_read_preserves_order_across_splits(spark, tmp_path):
    text = "".join(f"Id: {i}\ntitle: Title {i}\n" for i in range(1, 30_001))
    (tmp_path / "dump.txt.bz2").write_bytes(
        bz2.compress(text.encode(), compresslevel=1)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert read_dump(spark, str(tmp_path)).select("block").distinct().count() > 2
        records_df = read_record_texts(spark, tmp_path)
    intact_df = records_df.filter("record_no = id_text AND line_count = 2")
    assert records_df.count() == intact_df.count() == 30_000


def test_invalid_bytes_become_replacement_characters(spark, tmp_path):
    (tmp_path / "dump.txt").write_bytes(b"Id: 1\ntitle: caf\xe9 \xc3\xa9")
    assert (
        read_record_texts(spark, tmp_path).first().record_text == "Id: 1\ntitle: caf� é"
    )


def test_rejects_duplicate_file_names(spark, tmp_path):
    for subdir in ("monday", "tuesday"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "dump.txt").write_text("Id: 1")
    with pytest.raises(ValueError, match="names must differ"):
        read_dump(spark, f"{tmp_path}/*")


def test_dump_with_multiple_part_files_round_trips(spark, tmp_path):
    lines_df = read_table(spark, sample_dir("sf0.001"), schema.DUMP_LINES)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_dump(lines_df, str(tmp_path / "text"))
    assert len(list(tmp_path.glob("text/*/part-*"))) > len(
        list(tmp_path.glob("text/*=*"))
    )
    expected_df = dump.assemble_record_texts(
        dump.number_lines(assign_table_blocks(dump.classify_lines(lines_df)))
    )
    assert_same_rows(read_record_texts(spark, tmp_path / "text"), expected_df)
