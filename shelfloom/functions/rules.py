"""Column expressions for identifying which validation rule a row violates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfloom.schema import MAX_RATING, MIN_RATING, MAX_CODE_LENGTH


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def is_blank(column: str) -> Column:
    """Check whether the value is null or an empty string."""
    return F.col(column).isNull() | (F.col(column) == "")


def is_id_too_long(column: str) -> Column:
    """Check whether the value exceeds the maximum length of an ASIN or customer id."""
    return F.length(column) > MAX_CODE_LENGTH


def is_invalid_rating(column: str) -> Column:
    """Check whether the rating is null or out of range."""
    return F.col(column).isNull() | ~F.col(column).between(MIN_RATING, MAX_RATING)
