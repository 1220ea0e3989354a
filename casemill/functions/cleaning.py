"""Column-level cleaning functions and data quality flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName, as_column


def normalize_category(
    text: ColumnOrName, aliases: Mapping[str, str] | None = None
) -> Column:
    """Trim spaces, then map aliases to their canonical values and title-case everything else."""
    trimmed = F.trim(text)
    alias_cases = [
        F.when(trimmed == alias, canonical)
        for alias, canonical in (aliases or {}).items()
    ]
    return F.coalesce(*alias_cases, F.initcap(trimmed))


def normalize_missing(
    text: ColumnOrName, missing_values: Sequence[str], fill_value: str | None = None
) -> Column:
    """Replace nulls and any of ``missing_values`` with ``fill_value``, which defaults to null."""
    text = as_column(text)
    return F.when(~text.isin(*missing_values), text).otherwise(fill_value)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def out_of_range(
    value: ColumnOrName, low=None, high=None, inclusive: str = "both"
) -> Column:
    """Return whether the value is outside the bounds, or null if the value is null.

    ``inclusive`` selects which bounds are part of the range: both, low, high or neither. A bound of None leaves that
    side unbounded. NaN compares greater than any number.
    """
    if inclusive not in ("both", "low", "high", "neither"):
        raise ValueError(
            f"inclusive must be both, low, high or neither, not {inclusive!r}"
        )
    value = as_column(value)
    is_outside = F.when(value.isNotNull(), False)
    if low is not None:
        is_outside |= value < low if inclusive in ("both", "low") else value <= low
    if high is not None:
        is_outside |= value > high if inclusive in ("both", "high") else value >= high
    return is_outside


def null_out_of_range(
    value: ColumnOrName, low=None, high=None, inclusive: str = "both"
) -> Column:
    """Replace values outside the bounds with null. See :func:`out_of_range` for how bounds are interpreted."""
    return F.when(~out_of_range(value, low, high, inclusive), as_column(value))


def ends_before_start(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whether ``end`` precedes ``start``: false if ``end`` is null, and null if only ``start`` is null."""
    end = as_column(end)
    return end.isNotNull() & (end < as_column(start))
