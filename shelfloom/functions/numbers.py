"""Exact arithmetic for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Divide two integers exactly and round half away from zero. Return null if ``count`` is 0.

    Rounding a floating-point mean turns 201/200 into 1.00, and Spark's decimal mean rounds twice
    and turns 202/201 into 1.01. Integer division avoids both errors and is cheaper than decimals.
    """
    total = _as_bigint(total)
    count = F.nullifzero(_as_bigint(count))
    scale_factor = 10**places
    integer_part = _integer_divide(F.abs(total), count)
    fractional_part = _integer_divide(
        F.abs(total) % count * (2 * scale_factor) + count, count * 2
    )
    magnitude = integer_part * scale_factor + fractional_part
    return F.when(total < 0, -magnitude).otherwise(magnitude) / scale_factor


def _as_bigint(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("bigint")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
