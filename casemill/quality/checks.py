"""Built-in data quality checks. Each function only declares a check; no data is read until it is run on a table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from casemill.functions.arithmetic import safe_divide
from casemill.functions.cleaning import ends_before_start, out_of_range
from casemill.functions.columns import timestamp_ntz_literal
from casemill.operators.projection import star_except
from casemill.operators.sets import symmetric_difference
from casemill.quality.inspections import (
    flag_range_violations,
    reconcile_counts,
    find_sequence_breaks,
)
from casemill.quality.rules import Check, GroupCheck, RowCheck, TableCheck, ValueCheck


def check_not_null(column: str) -> RowCheck:
    """Check that the column contains no nulls."""
    return RowCheck("not_null", column, F.isnull(column))


def check_not_empty_string(column: str, trim: bool = True) -> RowCheck:
    """Check that no value is an empty string, by default after trimming spaces."""
    return RowCheck(
        "not_empty_string", column, (F.trim(column) if trim else F.col(column)) == ""
    )


def check_accepted_range(
    column: str, low=None, high=None, inclusive: str = "both"
) -> RowCheck:
    """Check that every value is within the bounds. Either bound may be omitted."""
    return RowCheck(
        "accepted_range", column, out_of_range(column, low, high, inclusive)
    )


def check_positive_duration(column: str) -> RowCheck:
    """Check that every duration is greater than zero."""
    return RowCheck("positive", column, F.col(column) <= 0)


def check_expression(column: str, condition: Column | str) -> RowCheck:
    """Check that a condition, given as a Column or a SQL expression, is never false."""
    return RowCheck(
        "expression",
        column,
        ~(F.expr(condition) if isinstance(condition, str) else condition),
    )


def check_time_order(start: str, end: str) -> RowCheck:
    """Check that ``end`` is never earlier than ``start``."""
    return RowCheck("time_order", end, ends_before_start(start, end))


def check_sla_consistent(
    flag_column: str, hours_column: str, target_column: str
) -> RowCheck:
    """Check that the 0/1 SLA flag is consistent with the actual and target hours."""
    return RowCheck(
        "consistent",
        flag_column,
        (F.col(flag_column) == 1) != (F.col(hours_column) <= F.col(target_column)),
    )


def check_at_least_one(column: str, by: Sequence[str] = ()) -> GroupCheck:
    """Check that each group has at least one non-null value. An empty, ungrouped table fails."""
    return GroupCheck("at_least_one", column, F.count(column) == 0, by)


def check_not_constant(column: str, by: Sequence[str] = ()) -> GroupCheck:
    """Check that no group has exactly one distinct value. An all-null group passes."""
    return GroupCheck("not_constant", column, F.min(column) == F.max(column), by)


def check_not_null_proportion(
    column: str, at_least: float, at_most: float = 1.0, by: Sequence[str] = ()
) -> GroupCheck:
    """Check that the proportion of non-null values in each group is within the bounds."""
    proportion = safe_divide(F.count(column), F.count("*"))
    return GroupCheck(
        "not_null_proportion", column, out_of_range(proportion, at_least, at_most), by
    )


def check_recency(
    column: str,
    as_of: datetime,
    period: str,
    num_periods: int,
    by: Sequence[str] = (),
    whole_days: bool = False,
) -> GroupCheck:
    """Check that each group's latest timestamp is at most ``num_periods`` before ``as_of``. All-null groups pass."""
    cast_type = "date" if whole_days else "timestamp_ntz"
    threshold = F.timestamp_add(
        period, F.lit(-num_periods), timestamp_ntz_literal(as_of)
    )
    return GroupCheck(
        "recency", column, F.max(column).cast(cast_type) < threshold.cast(cast_type), by
    )


def _count_rows_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def check_unique_combination(*columns: str) -> TableCheck:
    """Check that the columns are unique together, treating nulls as equal. Fails once per duplicated combination."""
    return TableCheck(
        "unique_combination",
        columns[0],
        lambda df: _count_rows_by(df, *columns).filter("row_count > 1"),
    )


def check_unique(column: str) -> ValueCheck:
    """Check that non-null values are unique. Fails once per duplicated value."""
    return ValueCheck("unique", column, F.isnotnull(column), min_rows=2)


def check_key(column: str) -> list[Check]:
    """Return the unique and not-null checks for a primary key column."""
    return [check_unique(column), check_not_null(column)]


def check_accepted_values(column: str, values: Sequence) -> ValueCheck:
    """Check that every non-null value is in ``values``. Fails once per distinct unexpected value."""
    return ValueCheck("accepted_values", column, ~F.col(column).isin(*values))


def check_rejected_values(column: str, values: Sequence) -> ValueCheck:
    """Check that the column contains none of ``values``. Fails once per distinct rejected value found."""
    return ValueCheck("rejected_values", column, F.col(column).isin(*values))


def check_relationships(
    column: str,
    parent_df: DataFrame,
    parent_column: str | None = None,
    parents_where: Column | None = None,
) -> ValueCheck:
    """Check that non-null foreign keys match a parent row meeting ``parents_where``. Fails once per orphaned row."""
    eligible_df = (
        parent_df if parents_where is None else parent_df.filter(parents_where)
    )
    parent_keys_df = eligible_df.select(parent_column or column)
    return ValueCheck(
        "relationships",
        column,
        F.isnotnull(column),
        excused=parent_keys_df,
        per_row=True,
    )


def check_dense_spine(column: str, spine_df: DataFrame, period: str) -> TableCheck:
    """Check that every value has a row for each ``period`` in the spine. Fails once per value with a gap."""

    def find_gaps(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            spine_df.select(period, F.col(period).alias("_on_spine")), period, "left"
        )
        period_counts_df = joined_df.groupBy(column).agg(
            F.count_distinct("_on_spine").alias("periods")
        )
        return period_counts_df.filter(
            F.col("periods") < spine_df.agg(F.count("*")).scalar()
        )

    return TableCheck("dense", column, find_gaps)


def check_equal_rowcount(other_df: DataFrame, by: Sequence[str] = ()) -> TableCheck:
    """Check that each group has the same row count as in ``other_df``. Fails once per missing or extra row."""

    def find_count_mismatches(df: DataFrame) -> DataFrame:
        return reconcile_counts(df, other_df, by).filter("difference > 0")

    return TableCheck("equal_rowcount", "*", find_count_mismatches, weight="difference")


def check_fewer_rows(other_df: DataFrame, by: Sequence[str] = ()) -> TableCheck:
    """Check that each group has fewer rows than in ``other_df``. Fails once per excess row, and once for a tie."""

    def find_oversized_groups(df: DataFrame) -> DataFrame:
        return reconcile_counts(df, other_df, by).filter("excess > 0")

    return TableCheck("fewer_rows", "*", find_oversized_groups, weight="excess")


def check_cardinality_equality(
    column: str, other_df: DataFrame, other_column: str | None = None
) -> TableCheck:
    """Check that value counts match ``other_df``. Fails once per (value, count) pair found on only one side."""
    expected_df = _count_rows_by(
        other_df.select(F.col(other_column or column).alias(column)), column
    )

    def find_differences(df: DataFrame) -> DataFrame:
        return symmetric_difference(
            _count_rows_by(df, column), expected_df, ("checked", "other")
        )

    return TableCheck("cardinality_equality", column, find_differences)


def check_equality(
    other_df: DataFrame,
    *,
    columns: Sequence[str] = (),
    exclude: Sequence[str] = (),
    precision: int | None = None,
    sides: tuple[str, str] = ("checked", "other"),
) -> TableCheck:
    """Check that both tables have the same set of rows.

    Compares ``columns``, or all columns except ``exclude``. Fractional columns are rounded to ``precision`` if given.
    """
    if columns and exclude:
        raise ValueError("give columns or exclude, not both")

    def select_and_round(df: DataFrame) -> DataFrame:
        selected_df = df.select(*columns) if columns else star_except(df, exclude)
        if precision is None:
            return selected_df
        fractional_fields = [
            field
            for field in selected_df.schema
            if isinstance(field.dataType, FractionalType)
        ]
        return selected_df.withColumns(
            {
                f.name: F.round(f.name, precision).cast(f.dataType)
                for f in fractional_fields
            }
        )

    def find_differences(df: DataFrame) -> DataFrame:
        actual_df = select_and_round(df)
        expected_df = select_and_round(other_df)
        if set(actual_df.columns) != set(expected_df.columns):
            raise ValueError(
                f"the tables differ in columns {sorted(set(actual_df.columns) ^ set(expected_df.columns))}"
            )
        return symmetric_difference(actual_df, expected_df, sides)

    return TableCheck("equality", "*", find_differences)


def check_exclusive_ranges(
    lower: str,
    upper: str,
    by: Sequence[str] = (),
    *,
    gaps: str = "allowed",
    zero_length: bool = False,
    tie_break: Sequence[str] = (),
) -> TableCheck:
    """Check that each group's ranges are valid and do not overlap. See :func:`flag_range_violations` for options."""

    def find_violations(df: DataFrame) -> DataFrame:
        flagged_df = flag_range_violations(
            df,
            lower,
            upper,
            by,
            gaps=gaps,
            zero_length=zero_length,
            tie_break=tie_break,
        )
        return flagged_df.filter(F.col("bad_range") | F.col("overlaps_next"))

    return TableCheck("exclusive_ranges", lower, find_violations)


def check_sequential(
    column: str, step: int = 1, period: str | None = None, by: Sequence[str] = ()
) -> TableCheck:
    """Check that sorted values increase by ``step``, in units of ``period`` if given. Fails once per violating row."""
    return TableCheck(
        "sequential",
        column,
        lambda df: find_sequence_breaks(df, column, step, period, by),
        weight="breaks",
    )
