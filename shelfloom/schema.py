"""Table definitions: columns, keys and constraints.

Readers, writers, the data quality audit and the database DDL all use these definitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame

MAX_CODE_LENGTH = 20
MIN_RATING = 1
MAX_RATING = 5


@dataclass(frozen=True)
class Field:
    """A column. ``is_code`` marks an ASIN or customer id (up to ``MAX_CODE_LENGTH`` characters)."""

    name: str
    type: str
    required: bool = True
    is_code: bool = False
    default: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of ``parent``."""

    column: str
    parent: Table


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints. Files are sorted by ``sorted_by`` to speed up lookups."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, ForeignKey] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, key: tuple[str, ...], /, **types: str) -> Table:
        """Define a derived table from its primary key and column types."""
        fields = tuple(
            Field(column, dtype, column in key) for column, dtype in types.items()
        )
        return cls(name, fields, key, sorted_by=key)

    def extended(self, name: str, /, **types: str) -> Table:
        """Define a table with the same primary key and columns, plus extra nullable columns."""
        extra = tuple(
            Field(column, dtype, required=False) for column, dtype in types.items()
        )
        return Table(
            name, self.fields + extra, self.primary_key, sorted_by=self.sorted_by
        )

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )

    def for_writing(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` and sort within partitions to enable Parquet page skipping."""
        df = self.conform(df)
        return df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df


def _code_field(name: str, required: bool = True) -> Field:
    return Field(name, "string", required, is_code=True)


def _optional_field(name: str, type_name: str) -> Field:
    return Field(name, type_name, required=False)


def _counter_field(name: str, required: bool = True) -> Field:
    return Field(name, "int", required, default=0)


PRODUCTS = Table(
    "products",
    (
        Field("source_id", "bigint"),
        _code_field("asin"),
        Field("title", "string"),
        Field("group_name", "string"),
        _optional_field("salesrank", "int"),
        _counter_field("total_reviews", required=False),
        _counter_field("downloaded_reviews", required=False),
        _optional_field("average_rating", "decimal(3,2)"),
        _counter_field("similar_products_count"),
        _counter_field("categories_count"),
    ),
    primary_key=("asin",),
    unique={"unique_source_id": ("source_id",)},
    sorted_by=("asin",),
)

# Columns overwritten by a product upsert: all except the two identifiers.
PRODUCT_ATTRIBUTES = [
    name for name in PRODUCTS.columns if name not in ("source_id", "asin")
]

CATEGORIES = Table(
    "categories",
    (
        Field("category_id", "bigint"),
        Field("category_source_id", "bigint"),
        Field("category_name", "string"),
    ),
    primary_key=("category_id",),
    unique={"unique_source_id": ("category_source_id",)},
    sorted_by=("category_id",),
)

REVIEWS = Table(
    "reviews",
    (
        Field("review_id", "bigint"),
        _code_field("product_asin"),
        _code_field("customer_id"),
        Field("rating", "smallint"),
        Field("review_date", "date"),
        _counter_field("votes"),
        _counter_field("helpful"),
    ),
    primary_key=("review_id",),
    checks={"rating_range": f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}"},
    foreign_keys={"foreign_key": ForeignKey("product_asin", PRODUCTS)},
    sorted_by=("product_asin",),
)

# The non-key columns of a review: all except its id and product ASIN.
REVIEW_CONTENT_COLUMNS = ["customer_id", "rating", "review_date", "votes", "helpful"]

CATEGORY_HIERARCHY = Table(
    "category_hierarchy",
    (Field("parent_category_id", "bigint"), Field("child_category_id", "bigint")),
    primary_key=("parent_category_id", "child_category_id"),
    checks={"check": "parent_category_id <> child_category_id"},
    foreign_keys={
        "first_foreign_key": ForeignKey("parent_category_id", CATEGORIES),
        "second_foreign_key": ForeignKey("child_category_id", CATEGORIES),
    },
    sorted_by=("parent_category_id",),
)

RELATED_PRODUCTS = Table(
    "related_products",
    (_code_field("product1_asin"), _code_field("product2_asin")),
    primary_key=("product1_asin", "product2_asin"),
    checks={"check": "product1_asin < product2_asin"},
    foreign_keys={
        "first_foreign_key": ForeignKey("product1_asin", PRODUCTS),
        "second_foreign_key": ForeignKey("product2_asin", PRODUCTS),
    },
    sorted_by=("product1_asin",),
)

PRODUCT_CATEGORY = Table(
    "product_category",
    (_code_field("product_asin"), Field("category_id", "bigint")),
    primary_key=("product_asin", "category_id"),
    foreign_keys={
        "first_foreign_key": ForeignKey("product_asin", PRODUCTS),
        "second_foreign_key": ForeignKey("category_id", CATEGORIES),
    },
    sorted_by=("product_asin",),
)

# In dependency order: parent tables precede the tables that reference them.
CATALOG_TABLES = (
    PRODUCTS,
    CATEGORIES,
    REVIEWS,
    CATEGORY_HIERARCHY,
    RELATED_PRODUCTS,
    PRODUCT_CATEGORY,
)

REJECTS = Table.of(
    "rejects",
    ("file_name", "record_no", "review_no"),
    file_name="string",
    record_no="bigint",
    review_no="bigint",
    asin="string",
    fault="string",
)

DUMP_LINES = Table.of(
    "dump_lines",
    ("file_name", "line_no"),
    file_name="string",
    line_no="bigint",
    line_text="string",
)

PRODUCT_FEED = Table(
    "product_feed",
    (
        Field("feed_seq", "bigint"),
        Field("crawled_at", "timestamp_ntz"),
        Field("source_id", "bigint"),
        _code_field("asin", required=False),
        _optional_field("title", "string"),
        _optional_field("group_name", "string"),
        _optional_field("salesrank", "int"),
        Field("total_reviews", "int"),
        Field("downloaded_reviews", "int"),
        _optional_field("average_rating", "decimal(3,2)"),
        Field("similar_products_count", "int"),
        Field("categories_count", "int"),
        _optional_field("similar_asins", "array<string>"),
    ),
    primary_key=("feed_seq",),
)

CATEGORY_FEED = Table(
    "category_feed",
    (
        Field("feed_seq", "bigint"),
        _code_field("product_asin", required=False),
        Field("category_source_id", "bigint"),
        _optional_field("category_name", "string"),
        _optional_field("parent_source_id", "bigint"),
    ),
    primary_key=("feed_seq",),
)

REVIEW_FEED = Table(
    "review_feed",
    (
        Field("feed_seq", "bigint"),
        Field("crawled_at", "timestamp_ntz"),
        _code_field("product_asin", required=False),
        _code_field("customer_id", required=False),
        _optional_field("rating", "smallint"),
        _optional_field("review_date", "date"),
        _optional_field("votes", "int"),
        _optional_field("helpful", "int"),
    ),
    primary_key=("feed_seq",),
)

PRODUCT_LOOKUPS = Table(
    "product_lookups",
    (
        Field("lookup_id", "bigint"),
        _optional_field("product_asin", "string"),
        _optional_field("product_id", "bigint"),
        _optional_field("product_title", "string"),
    ),
)


class Catalog:
    """The six catalog tables, each loaded lazily through ``read`` on first access."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = cache(read)

    def with_tables(self, overrides: Mapping[Table, DataFrame]) -> Catalog:
        """Return a copy of this catalog with the given tables overridden."""
        return Catalog(
            lambda table: overrides[table] if table in overrides else self.read(table)
        )

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def categories(self) -> DataFrame:
        return self.read(CATEGORIES)

    @property
    def reviews(self) -> DataFrame:
        return self.read(REVIEWS)

    @property
    def category_hierarchy(self) -> DataFrame:
        return self.read(CATEGORY_HIERARCHY)

    @property
    def related_products(self) -> DataFrame:
        return self.read(RELATED_PRODUCTS)

    @property
    def product_category(self) -> DataFrame:
        return self.read(PRODUCT_CATEGORY)
