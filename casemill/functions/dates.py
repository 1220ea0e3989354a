"""Calendar attributes derived from ``timestamp_ntz`` columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName, as_column, flag

SATURDAY = 5

# Day part labels, keyed by start hour.
DAY_PARTS = {6: "morning", 12: "afternoon", 18: "evening", 22: "night"}


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def quarter_label(timestamp: ColumnOrName) -> Column:
    """Format the calendar quarter as a label such as ``2024-Q3``."""
    return F.concat(
        F.year(timestamp).cast("string"),
        F.lit("-Q"),
        F.quarter(timestamp).cast("string"),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def calendar_features(timestamp: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Return hour, day of week (Monday is 0), month, month start and ``is_weekend`` columns, keyed by name.

    ``is_weekend`` is 0 for a null timestamp.
    """
    return {
        f"{prefix}_hour": F.hour(timestamp),
        f"{prefix}_dow": F.weekday(timestamp),
        f"{prefix}_month": F.month(timestamp),
        f"{prefix}_month_start": month_start(timestamp),
        "is_weekend": flag(F.weekday(timestamp) >= SATURDAY),
    }


def day_part(hour: ColumnOrName, starts: Mapping[int, str] = DAY_PARTS) -> Column:
    """Map an hour to its day part. The last part wraps around midnight until the first one starts."""
    hour = as_column(hour)
    parts_desc = sorted(starts.items(), reverse=True)
    cases = [F.when(hour >= start, name) for start, name in parts_desc]
    return F.coalesce(*cases, F.when(hour.isNotNull(), parts_desc[0][1]))
