"""Synthetic test data, including deliberately malformed dump lines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfloom import schema
from shelfloom.schema import Table

INPUT_TABLES = (
    *schema.CATALOG_TABLES,
    schema.DUMP_LINES,
    schema.PRODUCT_FEED,
    schema.CATEGORY_FEED,
    schema.REVIEW_FEED,
    schema.PRODUCT_LOOKUPS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,2)": pa.decimal128(3, 2),
    "array<string>": pa.list_(pa.string()),
}

SMALL_DUMP = """\
# synthetic product dump
Total items: 6

Id:   0
ASIN: A000
  discontinued product

Id:   1
ASIN: A001
  title: Rivers: A Field Guide
  group: Book
  salesrank: 500
  similar: 5  A002  A003  A001  A000  Z999
  categories: 2
   |Books[10]|Nature[11]|Rivers[12]
   |Books[10]|Travel[13]
  reviews: total: 8  downloaded: 6  avg rating: 3.5
    2001-1-5  cutomer: C1  rating: 5  votes:  12  helpful:  10
    2001-1-5  cutomer: C2  rating: 1  votes:  11  helpful:  10
    2001-1-5  cutomer: C3  rating: 4  votes:   9  helpful:   7
    2001-2-10  cutomer: C1  rating: 3  votes:   4  helpful:   3
    2002-12-31  cutomer: C4  rating: 2  votes:   2  helpful:   1
    2002-12-31  cutomer: C5  rating: 5  votes:   1  helpful:   1

Id:   2
ASIN: A002
  title: Rivers, "Revised"
  group: Book
  salesrank: 100
  similar: 1  A001
  categories: 1
   |Books[10]|Nature[11]|General[14]
  reviews: total: 2  downloaded: 2  avg rating: 4
    2003-3-3  cutomer: C1  rating: 4  votes:   3  helpful:   2
    2003-3-3  cutomer: C1  rating: 4  votes:   3  helpful:   2

Id:   3
ASIN: A003
  title: Night Songs
  group: Music
  salesrank: -1
  similar: 0
  categories: 1
   |[20]|Styles[21]|Doe [guitar][22]|General[23]
  reviews: total: 1  downloaded: 1  avg rating: 3
    2004-4-4  cutomer: C2  rating: 3  votes:   9  helpful:   9

Id:   4
ASIN: A004
  title: Day Songs
  group: Music
  salesrank: 50
  similar: 1  A001
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0

Id:   5
ASIN: A005
  title: Unranked
  group: DVD
  salesrank: 0
  similar: 1  A001
"""

EDGE_CASE_TITLES = [
    "Plain",
    "plain words",
    'Comma, and "quotes"',
    '"',
    "Two\nlines",
    "Carriage\rreturn and\r\nboth",
    " padded\t",
    "100% back\\slash_",
    "ends in \\",
    "NULL",
    "#hash",
    "ÉCOLE Жук ミロ 😀",
    "",
]


def to_arrow(table: Table, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    return frame(spark, Table.of("rows", (), **column_types), rows)


def write_tables(output_dir: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    """Write all input tables to ``output_dir`` as Parquet; omitted tables are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow(table, tables.get(table, ())), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def product(
    asin: str, source_id: int = 0, title="Title", group="Book", salesrank=None
) -> tuple:
    return (source_id, asin, title, group, salesrank, 0, 0, None, 0, 0)


def make_product_version(
    seq: int, *args, at=datetime(2022, 1, 1), similar=None, **kwargs
) -> tuple:
    return (seq, at, *product(*args, **kwargs), similar)


def feed_review(
    seq: int, asin, customer="C", rating=5, at=datetime(2022, 1, 1), helpful=0
):
    return (seq, at, asin, customer, rating, date(2021, 12, 1), helpful, helpful)


def make_edge_case_tables(seed: int = 7) -> dict[Table, list[tuple]]:
    """Generate a small catalog with ties, duplicates, cycles, unusual text and invalid rows."""
    rng = Random(seed)
    pick = rng.choice
    hot_asin = "QBZJD1430O"
    asins = [hot_asin, "a/b=c", "é😀", "Ａ", "p 1", *(f"{i:04}" for i in range(35))]
    unknown_asins = [
        "NEW1",
        "NEW2",
        "NEW3",
        "NEW4",
        "0001 ",
        hot_asin.lower(),
        "",
        "X" * 21,
        None,
    ]
    groups = ["Book", "Book", "book", "", 'Music, "live"']
    customers = ["BUSY"] * 8 + ["busy", "", *(f"C{i}" for i in range(22))]

    def make_product_fields(titles: list, group_names: list) -> tuple:
        rating = pick([None, Decimal("0.00"), Decimal("3.50"), Decimal("4.25")])
        rank = pick([None, 0, -3, *range(1, 12)])
        return (
            pick(titles),
            pick(group_names),
            rank,
            pick(range(9)),
            pick(range(9)),
            rating,
            1,
            2,
        )

    def make_review_fields() -> tuple:
        review_date = date(2020, 12, 1) + timedelta(
            pick([0, 0, 1, 29, 30, 31, 60, 400, -900])
        )
        return (
            pick(customers),
            pick(range(1, 6)),
            review_date,
            pick([0, 3, 40]),
            pick([0, 1, 2, 30]),
        )

    def make_timestamp() -> datetime:
        return datetime(2022, 3, 6, 23) + timedelta(
            pick([0, 1, 7, 8, 14]), 0, pick([0, 0, 1])
        )

    def make_feed_with_duplicates(rows: list[tuple]) -> list[tuple]:
        seq_numbers = rng.sample(range(-50, 10**4), len(rows))
        feed_rows = [(seq * 10**9, *row) for seq, row in zip(seq_numbers, rows)]
        return feed_rows + rng.choices(feed_rows, k=len(rows) // 3)

    reviews = [
        (pick(asins[:30] + [hot_asin] * 15), *make_review_fields()) for _ in range(400)
    ]
    reviews += [(edition, *row[1:]) for row in reviews[:9] for edition in asins[30:33]]
    reviews += reviews[:25] + reviews[:5]

    parents = {child: pick(range(1, child)) for child in range(3, 14)}
    parents |= {child: child - 1 for child in range(14, 24)}
    parents |= {24: 26, 25: 24, 26: 25, 27: 26, 28: 28}
    edges = {(pick(asins[:22] + [hot_asin] * 8), pick(asins[:22])) for _ in range(60)}
    edges |= set(zip(asins[24:36], asins[25:37])) | {
        (hot_asin, hot_asin),
        ("0001", "0002"),
        ("0002", "0001"),
    }
    patterns = [
        "plain",
        "PLAIN W",
        "%",
        "_",
        "___%_",
        "\\%",
        "\\_",
        "\\\\",
        "\\a",
        "in \\",
        "o\nl",
    ]
    patterns += ["école", "ЖУК", "😀", "ミ_ _", "t%s", ".", "null", "missing", ""]

    return {
        schema.PRODUCTS: [
            (i * 3, asin, *make_product_fields(EDGE_CASE_TITLES, groups))
            for i, asin in enumerate(asins)
        ]
        + [(2**40, "ONLY", "One of a kind", "Toy", 4, None, None, None, 0, 0)],
        schema.REVIEWS: [(2**33 + 7 * i, *row) for i, row in enumerate(reviews)],
        schema.CATEGORIES: [
            (n, 10 * (n - 1), pick(["General", "A|B", "", "#1"])) for n in range(1, 31)
        ],
        schema.CATEGORY_HIERARCHY: [
            (parent, child) for child, parent in parents.items()
        ],
        schema.RELATED_PRODUCTS: sorted(edges),
        schema.PRODUCT_CATEGORY: sorted(
            {(pick(asins), pick(range(1, 29))) for _ in range(150)}
        ),
        schema.PRODUCT_FEED: make_feed_with_duplicates(
            [
                (
                    make_timestamp(),
                    pick(range(200)),
                    pick(asins[:4] + unknown_asins),
                    *make_product_fields(
                        ["Same", "Same", "same", "", None], ["Book", "Book", "", None]
                    ),
                    pick([None, [], rng.choices(asins + unknown_asins, k=4)]),
                )
                for _ in range(150)
            ]
        ),
        schema.CATEGORY_FEED: make_feed_with_duplicates(
            [
                (
                    pick(asins + unknown_asins),
                    10 * pick(range(50)),
                    pick(["New", " New ", "General", "", None]),
                    pick([None, 0, 10 * pick(range(25, 55)), 10 * pick(range(55))]),
                )
                for _ in range(150)
            ]
        ),
        schema.REVIEW_FEED: make_feed_with_duplicates(
            [
                (
                    make_timestamp(),
                    pick(asins + unknown_asins * 3 + [hot_asin] * 20),
                    *make_review_fields(),
                )
                for _ in range(200)
            ]
            + [
                (make_timestamp(), hot_asin, "C" * length, 3, date(2022, 1, 1), 0, 0)
                for length in (20, 21)
            ]
            + [
                (make_timestamp(), hot_asin, "C1", rating, date(2022, 1, 1), 0, 0)
                for rating in (0, 6, None)
            ]
            + [(make_timestamp(), "NEW1", "C1", 9, None, None, 0)]
        ),
        schema.PRODUCT_LOOKUPS: [
            (lookup_id, *selectors)
            for lookup_id, selectors in enumerate(
                [(asin, None, None) for asin in asins[:6] + unknown_asins + [hot_asin]]
                + [(None, source_id, None) for source_id in (0, 1, 3, 2**40)]
                + [
                    (None, None, pattern)
                    for pattern in [*patterns, "of a KIND", "plain"]
                ]
                + [(hot_asin, 0, None), ("", 0, ""), (hot_asin, None, "plain")]
            )
        ],
        schema.DUMP_LINES: [
            (file_name, 1 + 9000 * i, line)
            for file_name, lines in make_edge_case_dump(rng).items()
            for i, line in enumerate(lines)
        ],
    }


def make_edge_case_dump(rng: Random) -> dict[str, list[str]]:
    """Generate dump lines by file name, mixing all line types, format variants and errors."""
    pick = rng.choice

    def make_asin() -> str:
        return pick(["QBZJD1430O", "é😀", *(f"{i:04}" for i in range(25))])

    def make_category_path() -> str:
        names = ["Books", " Books ", "General", " ", "", "Doe [flute]"]
        return "".join(
            f"|{pick(names)}[{pick(range(60)):02}]" for _ in range(pick(range(1, 5)))
        )

    def make_review_line() -> str:
        review_date = pick(
            ["2020-1-5", "2020-02-29", "0001-1-1"] * 4 + ["2021-2-30", "0000-1-1"]
        )
        label = pick(["cutomer: "] * 6 + ["CUTOMER", "cutomer:", "customer: "])
        customer = pick(["C1", "C2", "c2", "Ж"] * 3 + ["C" * 21, "a|b"])
        rating = pick([1, 3, 5, "04"] * 3 + [0, 6, 2**31])
        votes = pick([0, 7] * 6 + [2**31 - 1, 2**31])
        helpful = pick(range(9))
        return f" {review_date} {label}{customer}\trating: {rating} votes:{votes} helpful: {helpful}x"

    def make_summary_line() -> str:
        avg_rating = pick(
            ["3", "3.", ".5", "4.445", "9.994"] * 4 + ["9.995", "10", "3.5.2", "."]
        )
        return f"reviews: total: {pick([4] * 20 + [2**31])}  downloaded: 2  avg rating: {avg_rating}"

    def make_noise_line() -> str:
        return pick(
            [
                "",
                "\x1c\xa0",
                "categories: 2",
                "an Id: 5 inside",
                "TITLE:",
                f"\xa0Title:　Mix: {make_category_path()}\x85",
                "title : ignored",
                "Group:",
                f"salesrank: {pick(['-1', '0', '007', 'n/a', '٣', '+4', '1 2', str(2**31)])}",
                f"similar: {pick(['x', '9', str(2**31)])}",
                f"Similar:2\t{make_asin()}\x1f{make_asin()}",
                "reviews: total: 5",
                "reviews:  total: 1  downloaded: 1  avg rating: 1",
                f"ASIN: {pick(['', 'X' * 21, make_asin()])}",
            ]
        )

    def make_record(source_id: int) -> list[str]:
        raw_id = pick(
            [source_id] * 12
            + [f"+00{source_id}", -source_id, 3, 4, "x1", "", "1.0", 2**63]
        )
        body = [
            f"ASIN: {make_asin()}",
            f"  title: {pick(['One', 'Two, too'])}",
            f"salesrank: {source_id}",
        ]
        body += [f"  group: {pick(['Book', 'Toy'])}"] * pick([1] * 9 + [0])
        body += [
            f"  similar: 3  {make_asin()}  {make_asin()}  {make_asin()}",
            make_summary_line(),
        ]
        body += [
            make_line()
            for make_line in (
                make_category_path,
                make_review_line,
                make_review_line,
                make_noise_line,
            )
            for _ in range(pick(range(3)))
        ]
        rng.shuffle(body)
        return [f"{pick(['Id:   ', '  ID:', 'id:'])}{raw_id}", *body]

    def make_records(source_ids: range) -> list[str]:
        return [line for source_id in source_ids for line in make_record(source_id)]

    return {
        "007": [
            "|Preamble[900]|Inside[901]",
            make_review_line(),
            *make_records(range(25)),
        ],
        "Z part=2%.txt": [f"{line}\r" for line in make_records(range(25, 50))],
        "a-only-preamble.txt": ["title: nobody's", ""],
        "é.txt": make_records(range(50, 80)),
    }
