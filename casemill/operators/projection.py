"""Column selection, renaming and type casting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.arithmetic import safe_divide
from casemill.functions.cleaning import is_blank


def star_except(
    df: DataFrame, excluded: Sequence[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except ``excluded`` (case-insensitive), adding ``prefix`` and ``suffix`` to each name."""
    excluded_lower = {name.lower() for name in excluded}
    return df.select(
        *[
            df[name].alias(prefix + name + suffix)
            for name in df.columns
            if name.lower() not in excluded_lower
        ]
    )


def coerce_types(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast columns to ``types``. A value that cannot be cast becomes null, or fails the job if ``strict``."""

    def cast_column(name: str, data_type: str) -> Column:
        value = F.col(name).try_cast(data_type)
        if not strict:
            return value
        cast_error = F.raise_error(
            F.concat(F.lit(f"{name} is not {data_type}: "), F.col(name).cast("string"))
        )
        return F.when(F.col(name).isNotNull(), F.coalesce(value, cast_error))

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is not trimmed."""
    return df.withColumns(
        {
            name: F.nullif(F.col(name), F.lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def audit_coercion_loss(
    df: DataFrame, conversions: Sequence[tuple[str, str, Column]]
) -> DataFrame:
    """Count the values that each type conversion would lose, in a single scan.

    Each conversion is a tuple of a string column's name, a label and the expression that parses the column. The
    result has one row per conversion, with counts of the ``already_missing``, ``parsed`` and ``lost`` values.
    """
    conversion_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(label).alias("reading"),
            F.count("*").alias("row_count"),
            F.count_if(is_blank(name)).alias("already_missing"),
            F.count(parsed).alias("parsed"),
        )
        for name, label, parsed in conversions
    ]
    return (
        df.agg(F.array(*conversion_stats).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn(
            "lost", F.col("row_count") - F.col("already_missing") - F.col("parsed")
        )
        .withColumn("lost_share", safe_divide("lost", "row_count"))
    )
