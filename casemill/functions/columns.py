"""Helpers shared by the other column functions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
