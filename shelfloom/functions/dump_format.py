"""Column expressions for parsing the lines of a product dump.

A record looks like this::

    Id:   7
    ASIN: 0000000007
      title: Rivers: A Field Guide
      group: Book
      salesrank: 500
      similar: 2  0000000008  0000000009
      categories: 1
       |Books[10]|Nature[11]|Rivers[12]
      reviews: total: 8  downloaded: 1  avg rating: 3.5
        2001-1-5  cutomer: C1  rating: 5  votes:  12  helpful:  10

All functions except ``strip`` and ``may_match_line_types`` expect an already stripped line.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dump labels and patterns. Labels are ASCII case-insensitive and digits are ASCII only. The
# misspelling "cutomer" is intentional: it matches the source data.
RECORD_START_LABEL = "id"
FIELD_LABELS = ("asin", "title", "group", "salesrank", "similar")
SUMMARY_LABEL = "reviews: total:"
SUMMARY_PATTERN = (
    r"reviews:\s+total:\s+(\d+)\s+downloaded:\s+(\d+)\s+avg\srating:\s+([0-9.]+)"
)
REVIEW_PATTERN = (
    r"(\d{4}-\d{1,2}-\d{1,2})\s+cutomer:?\s*(\S+)"
    r"\s+rating:\s*(\d+)\s+votes:\s*(\d+)\s+helpful:\s*(\d+)"
)
SIMILAR_COUNT_PATTERN = r"^\S+\s+(\d+)(?!\S)"
SIMILAR_LIST_PREFIX_PATTERN = r"^\S+\s+\S+\s+"
CATEGORY_TOKEN_PATTERN = r"\|([^|\[]+)\[(\d{1,18})\]"

# Whitespace in the dump format: Unicode whitespace plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_CLASS = r"\x1c-\x20\p{IsWhite_Space}"


def _build_regex(pattern: str) -> str:
    """Make a pattern ignore ASCII case and use the dump format's whitespace class."""
    return "(?is)" + pattern.replace(r"\s", f"[{_WHITESPACE_CLASS}]").replace(
        r"\S", f"[^{_WHITESPACE_CLASS}]"
    )


def strip(text: Column) -> Column:
    """Trim whitespace from both ends, removing plain spaces first because that is much faster."""
    return F.btrim(F.trim(text), F.lit(WHITESPACE))


def kind(line: Column) -> Column:
    """Return the line type: its lowercase label, ``path``, ``review``, ``summary`` or ``other``."""
    labels = "|".join((RECORD_START_LABEL, *FIELD_LABELS))
    return (
        F.when(
            line.rlike(_build_regex(f"^(?:{labels}):")),
            F.lower(F.substring_index(line, ":", 1)),
        )
        .when(line.contains("|"), "path")
        .when(line.rlike(_build_regex(f"^{REVIEW_PATTERN}")), "review")
        .when(line.rlike(_build_regex(f"^{SUMMARY_LABEL}")), "summary")
        .otherwise("other")
    )


def may_match_line_types(raw_line: Column, line_types: Collection[str]) -> Column:
    """Cheaply prefilter unstripped lines by type: no false negatives and few false positives."""
    prefixes = {"review": r"\d", "summary": SUMMARY_LABEL}
    prefix_pattern = "|".join(prefixes.get(name, f"{name}:") for name in line_types)
    has_prefix = raw_line.rlike(_build_regex(rf"^\s*+(?:{prefix_pattern})"))
    return raw_line.contains("|") | has_prefix if "path" in line_types else has_prefix


def extract_field_value(line: Column) -> Column:
    """Extract the stripped text after the first colon."""
    return strip(F.substr(line, F.instr(line, ":") + 1))


def has_similar_count(line: Column) -> Column:
    return line.rlike(_build_regex(SIMILAR_COUNT_PATTERN))


def extract_similar_count(line: Column) -> Column:
    """Extract the count as a string from a line that satisfies ``has_similar_count``."""
    return F.regexp_extract(line, _build_regex(SIMILAR_COUNT_PATTERN), 1)


def has_similar_list(line: Column) -> Column:
    return line.rlike(_build_regex(SIMILAR_LIST_PREFIX_PATTERN))


def extract_similar_asins(line: Column) -> Column:
    """Extract the ASINs from a line that satisfies ``has_similar_list``."""
    return F.split(
        F.regexp_replace(line, _build_regex(SIMILAR_LIST_PREFIX_PATTERN), ""),
        _build_regex(r"\s+"),
    )


def has_summary(line: Column) -> Column:
    return line.rlike(_build_regex(SUMMARY_PATTERN))


def summary(line: Column) -> Column:
    """Parse a line that satisfies ``has_summary`` into a struct. Failed casts yield null fields."""
    pattern = _build_regex(SUMMARY_PATTERN)
    return F.when(
        line.isNotNull(),
        F.struct(
            F.regexp_extract(line, pattern, 1).try_cast("int").alias("total_reviews"),
            F.regexp_extract(line, pattern, 2)
            .try_cast("int")
            .alias("downloaded_reviews"),
            F.regexp_extract(line, pattern, 3)
            .try_cast("decimal(3,2)")
            .alias("average_rating"),
        ),
    )


def extract_review_fields(line: Column) -> Column:
    """Extract the five fields of a review line as an array of strings.

    Review lines are the bulk of a dump, so the regex runs once per line instead of once per field.
    """
    return F.split(
        F.regexp_replace(line, _build_regex(f"^{REVIEW_PATTERN}.*"), "$1 $2 $3 $4 $5"),
        " ",
    )


def review(fields: Column) -> Column:
    """Cast ``extract_review_fields`` output to a struct. Invalid dates and overflows yield null."""
    return F.struct(
        F.when(~fields[0].startswith("0000"), fields[0].try_cast("date")).alias(
            "review_date"
        ),
        fields[1].alias("customer_id"),
        fields[2].try_cast("int").alias("rating"),
        fields[3].try_cast("int").alias("votes"),
        fields[4].try_cast("int").alias("helpful"),
    )


def token_count(line: Column) -> Column:
    return F.regexp_count(line, F.lit(CATEGORY_TOKEN_PATTERN))


def extract_category_names(line: Column) -> Column:
    """Extract the unstripped names of the line's category tokens, from left to right."""
    return F.regexp_extract_all(line, F.lit(CATEGORY_TOKEN_PATTERN), 1)


def extract_category_ids(line: Column) -> Column:
    """Extract the source ids of the line's category tokens, from left to right."""
    return F.regexp_extract_all(line, F.lit(CATEGORY_TOKEN_PATTERN), 2).cast(
        "array<bigint>"
    )


def is_digits(text: Column) -> Column:
    return text.rlike(r"^\d+\z")


def source_id(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))
