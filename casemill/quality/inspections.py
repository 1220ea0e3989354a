"""Data quality diagnostics that return detailed results rather than just a failure count."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.columns import (
    ColumnOrName,
    flag,
    null_as_false,
    timestamp_ntz_literal,
)
from casemill.functions.dates import seconds_between
from casemill.operators.joins import compare_group_counts, lookup_join
from casemill.operators.ordering import with_adjacent_row

# Required comparison between a range's upper bound and the next range's lower bound, per gap rule.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def freshness_columns(
    latest_timestamp: ColumnOrName,
    as_of: datetime,
    warn_after: timedelta,
    error_after: timedelta,
) -> dict[str, Column]:
    """Return the latest record's ``age_seconds`` and a ``status`` of pass, warn or error.

    The status is error if there are no records.
    """
    age = seconds_between(latest_timestamp, timestamp_ntz_literal(as_of))
    status = F.when(age <= warn_after.total_seconds(), "pass").when(
        age <= error_after.total_seconds(), "warn"
    )
    return {"age_seconds": age, "status": status.otherwise("error")}


def reconcile_counts(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return both tables' row counts per group, their absolute ``difference``, and the ``excess`` of ``left``.

    ``excess`` tests whether ``left`` has strictly fewer rows: 0 if it does, 1 if the counts are equal, and otherwise
    the number of extra rows.
    """
    count_diff = F.col("left_rows") - F.col("right_rows")
    excess = F.when(count_diff < 0, 0).otherwise(F.greatest(count_diff, F.lit(1)))
    return compare_group_counts(left, right, by).withColumns(
        {"difference": F.abs(count_diff), "excess": excess}
    )


def find_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows that are duplicates on ``columns``, treating nulls as equal."""
    keyed_df = df.withColumn("_combination", F.struct(*columns))
    duplicate_keys = (
        keyed_df.groupBy("_combination").count().filter("count > 1").drop("count")
    )
    return lookup_join(keyed_df, duplicate_keys, "_combination", "left_semi").drop(
        "_combination"
    )


def flag_range_violations(
    df: DataFrame,
    lower: str,
    upper: str,
    by: Sequence[str] = (),
    *,
    gaps: str = "allowed",
    zero_length: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``next_<lower>``, ``is_last``, ``bad_range`` and ``overlaps_next``, ordering ranges within each group.

    ``bad_range`` flags a range that is inverted, has a null bound or is empty (unless ``zero_length`` is set).
    ``overlaps_next`` flags a range whose boundary with the next one violates the ``gaps`` rule: allowed, not_allowed
    or required.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {list(GAP_RULES)}, not {gaps!r}")
    start = F.col(lower)
    end = F.col(upper)
    next_row = F.col("_next")
    return with_adjacent_row(
        df, [lower, upper, *tie_break], by, following=True, name="_next"
    ).select(
        *df.columns,
        next_row[lower].alias(f"next_{lower}"),
        next_row.isNull().alias("is_last"),
        (~null_as_false(start <= end if zero_length else start < end)).alias(
            "bad_range"
        ),
        (
            next_row.isNotNull() & ~null_as_false(GAP_RULES[gaps](end, next_row[lower]))
        ).alias("overlaps_next"),
    )


def find_sequence_breaks(
    df: DataFrame,
    column: str,
    step: int = 1,
    period: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct values that are duplicated or follow a gap in the sequence.

    Each has its ``previous`` value, an ``after_gap`` flag and the number of out-of-sequence rows in ``breaks``. A
    value follows a gap unless it equals the previous value plus ``step``, in units of ``period`` for timestamps.
    """
    value_counts = (
        df.dropna(subset=column).groupBy(*by, column).agg(F.count("*").alias("_copies"))
    )
    previous = F.col("_previous")[column]
    expected = (
        F.timestamp_add(period, F.lit(step), previous) if period else previous + step
    )
    after_gap = null_as_false(F.col(column) != expected)
    return (
        with_adjacent_row(value_counts, [column], by, following=False, name="_previous")
        .select(
            *by,
            column,
            previous.alias("previous"),
            after_gap.alias("after_gap"),
            (flag(after_gap) + F.col("_copies") - 1).alias("breaks"),
        )
        .filter("breaks > 0")
    )
