"""Null-safe arithmetic, safe division and exact rounding."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName, as_column


def _zero_if_null(value: ColumnOrName) -> Column:
    # The bigint zero also widens int operands, whose sum could overflow.
    return F.coalesce(as_column(value), F.lit(0).cast("bigint"))


def safe_add(*values: ColumnOrName) -> Column:
    """Add the values, treating nulls as 0."""
    return reduce(operator.add, map(_zero_if_null, values))


def safe_subtract(*values: ColumnOrName) -> Column:
    """Subtract the remaining values from the first, treating nulls as 0."""
    return reduce(operator.sub, map(_zero_if_null, values))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def count_as_decimal(count: ColumnOrName) -> Column:
    """Cast a count to decimal so that the product of two counts is exact and cannot overflow."""
    return as_column(count).cast("decimal(18,0)")


def rounded_ratio(total: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Return ``total / count`` rounded half away from zero to ``scale`` decimal places, or null if the count is 0.

    Rounding uses integer division, so floating-point error cannot affect ties.
    """
    total = as_column(total)
    count = count_as_decimal(count)
    factor = 10**scale
    scaled_ratio = F.call_function(
        "div", F.abs(total) * (2 * factor) + count, count * 2
    )
    return F.when(
        count > 0,
        F.when(total < 0, -scaled_ratio).otherwise(scaled_ratio) / float(factor),
    )


def width_bucket(
    value: ColumnOrName, low: float, high: float, num_buckets: int
) -> Column:
    """Return the 1-based equal-width bucket: 0 below ``low`` and ``num_buckets + 1`` at or above ``high``."""
    return F.width_bucket(value, F.lit(low), F.lit(high), num_buckets).cast("int")
