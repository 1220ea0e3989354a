"""Column summary statistics and table profiling."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from casemill.operators.joins import join_group_summaries
from casemill.operators.quantiles import (
    FREQUENCY_COLUMN,
    QUARTILES,
    quantiles,
    quantiles_from_frequencies,
)
from casemill.operators.ranking import top_k
from casemill.scratch import checkpoint
from casemill.session import create_small_df

# The field that holds values of each data type during profiling. This avoids casting IDs and timestamps to strings.
_VALUE_FIELDS_BY_TYPE = {
    "double": "number",
    "string": "text",
    "bigint": "id",
    "timestamp_ntz": "time",
}


def skewness(column: str) -> Column:
    """Return an aggregate for bias-corrected sample skewness; null for fewer than three values or a constant column."""
    n = F.count(column).cast("double")
    return F.when(
        (n > 2) & (F.min(column) < F.max(column)),
        F.skewness(column) * F.sqrt(n * (n - 1)) / (n - 2),
    )


def describe(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, mean, stddev, exact quantiles, IQR and skewness of a column's non-null values."""
    value = F.col(column).cast("double")
    moments_df = df.agg(
        F.count(column).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        skewness(column).alias("skewness"),
    )
    quantiles_df = quantiles(df, column, {**QUARTILES, "p95": 0.95}).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    quantile_cols = [
        F.col(name).cast("double") for name in ("q1", "median", "q3", "iqr", "p95")
    ]
    return join_group_summaries([moments_df, quantiles_df], []).select(
        "n", "mean", "stddev", *quantile_cols, "skewness"
    )


def _classify_column(field: StructField, ids: Sequence[str]) -> str:
    if field.name in ids:
        return "id"
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        return "time"
    return "number" if isinstance(field.dataType, NumericType) else "text"


def _to_typed_struct(field: StructField, kind: str) -> Column:
    """Build a struct with the column's name, and its value in the matching ``_VALUE_FIELDS_BY_TYPE`` field."""
    target = (
        "number"
        if kind == "number"
        else _VALUE_FIELDS_BY_TYPE.get(field.dataType.simpleString(), "text")
    )
    value_cols = [
        F.lit(F.col(field.name) if name == target else None).cast(dtype).alias(name)
        for dtype, name in _VALUE_FIELDS_BY_TYPE.items()
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *value_cols)


def profile(df: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with completeness, exact distinct count, and numeric statistics or the text mode.

    The input is scanned once to count the frequency of each value per column; all metrics derive from those counts.
    """
    kinds = {field.name: _classify_column(field, ids) for field in df.schema}
    values_df = df.select(
        F.inline(
            F.array(
                *[_to_typed_struct(field, kinds[field.name]) for field in df.schema]
            )
        )
    )
    freq_df = checkpoint(
        values_df.groupBy(*values_df.columns).agg(F.count("*").alias(FREQUENCY_COLUMN))
    )
    is_not_null = reduce(operator.or_, map(F.isnotnull, _VALUE_FIELDS_BY_TYPE.values()))
    counts_df = freq_df.groupBy("column_name").agg(
        F.sum(FREQUENCY_COLUMN).alias("row_count"),
        F.sum(F.when(is_not_null, F.col(FREQUENCY_COLUMN))).alias("non_null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
    )
    numeric_df = freq_df.filter(F.isnotnull("number"))
    text_df = freq_df.filter(
        F.isnotnull("text")
        & F.col("column_name").isin([n for n in kinds if kinds[n] == "text"])
    )
    mode_df = top_k(text_df, 1, [F.desc(FREQUENCY_COLUMN), "text"], ["column_name"])
    summaries = [
        create_small_df(
            df.sparkSession, kinds.items(), "column_name string, kind string"
        ),
        counts_df,
        _weighted_moments(numeric_df),
        quantiles_from_frequencies(
            numeric_df,
            "number",
            {"min_value": 0, **QUARTILES, "max_value": 1},
            ["column_name"],
        ),
        mode_df.select(
            "column_name",
            F.col("text").alias("top_value"),
            F.col(FREQUENCY_COLUMN).alias("top_count"),
        ),
    ]
    return join_group_summaries(summaries, ["column_name"]).fillna(
        0, counts_df.columns[1:]
    )


def _weighted_moments(numeric_df: DataFrame) -> DataFrame:
    """Compute the frequency-weighted mean and sample standard deviation per column.

    Values are centred on the mean first, because a raw sum of squares would lose precision.
    """
    value = F.col("number")
    weight = F.col(FREQUENCY_COLUMN)
    means_df = numeric_df.groupBy("column_name").agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    variance = F.try_divide(
        F.sum((value - F.col("mean")) ** 2 * weight), F.sum(weight) - 1
    )
    # Safe to broadcast: there is only one mean per profiled column.
    with_means_df = numeric_df.join(F.broadcast(means_df), "column_name")
    return with_means_df.groupBy("column_name", "mean").agg(
        F.sqrt(variance).alias("stddev")
    )
