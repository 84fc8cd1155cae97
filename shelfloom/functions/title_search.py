"""Case-insensitive title search with ``%`` and ``_`` wildcards and backslash escapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NGRAM_BYTES = 4


def build_search_pattern(text: Column) -> Column:
    """Build a LIKE pattern that matches ``text`` anywhere in a lowercase title."""
    return F.lower(F.concat(F.lit("%"), text, F.lit("%")))


def extract_literal_segments(pattern: Column | str) -> Column:
    """Extract the literal segments of ``pattern``, all of which a matching title must contain."""
    segments = F.regexp_extract_all(pattern, F.lit(r"(?s)(?:[^%_\\]++|\\.)++"), 0)
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def matcher(pattern: Column | str) -> Column:
    """Compile a pattern for ``matches_title``: its longest ``literal`` and, if needed, a ``regex``.

    Atomic groups match each segment between two ``%`` at its first occurrence without backtracking,
    so matching costs O(title length * pattern length). LIKE would try every possible alignment.
    """

    def token_to_regex(token: Column) -> Column:
        literal = F.regexp_replace(F.right(token, F.lit(1)), r"\p{Punct}", r"\\$0")
        return (
            F.when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(literal)
        )

    tokens = F.regexp_extract_all(pattern, F.lit(r"(?s)\\.|."), 0)
    regex = F.format_string(
        r"(?s)\A(?>%s\z)", F.array_join(F.transform(tokens, token_to_regex), "")
    )
    segments = extract_literal_segments(pattern)
    segments_with_length = F.transform(
        segments, lambda segment: F.struct(F.length(segment), segment.alias("run"))
    )
    literal = F.ifnull(F.array_max(segments_with_length)["run"], F.lit(""))
    is_substring_search = F.equal_null(
        pattern, F.concat(F.lit("%"), literal, F.lit("%"))
    )
    return F.struct(
        literal.alias("literal"), F.when(~is_substring_search, regex).alias("regex")
    )


def matches_title(lowercase_title: Column, matcher: Column) -> Column:
    passes_regex = matcher.regex.isNull() | F.rlike(lowercase_title, matcher.regex)
    return lowercase_title.contains(matcher.literal) & passes_regex


def byte_ngrams(data: Column, width: Column | int) -> Column:
    """Return all n-grams of ``width`` bytes. Unlike characters, bytes are indexed in O(1) time."""
    starts = F.sequence(F.lit(1), F.length(data) - width + 1)
    ngrams = F.transform(starts, lambda start: F.substring(data, start, width))
    return F.when(F.length(data) >= width, ngrams).otherwise(F.array())
