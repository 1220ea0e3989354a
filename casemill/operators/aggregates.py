"""Grouped counts, rates and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.arithmetic import rounded_ratio
from casemill.operators.joins import join_group_summaries
from casemill.operators.quantiles import MEDIAN, quantiles
from casemill.operators.ranking import top_k
from casemill.operators.reshape import unpivot
from casemill.scratch import checkpoint


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` of each value in each column in one scan. Values are cast to string; nulls count."""
    long_df = unpivot(df.select(*columns), field_name="column_name")
    return long_df.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def most_frequent_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return each column's top ``k`` :func:`value_counts`, with its exact count of distinct non-null values."""
    counts = checkpoint(value_counts(df, columns))
    top_values = top_k(
        counts, k, [F.desc("row_count"), F.asc_nulls_last("value")], ["column_name"]
    )
    distinct_counts = counts.groupBy("column_name").agg(
        F.count("value").alias("distinct_values")
    )
    return top_values.join(distinct_counts, "column_name").select(
        "column_name", "position", "value", "row_count", "distinct_values"
    )


def group_stats(
    df: DataFrame, column: str, by: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute a column's ``n``, ``mean``, exact ``median`` and sample ``stddev`` per group, plus any ``extra_aggs``."""
    value = F.col(column).cast("double")
    moments = df.groupBy(*by).agg(
        F.count(column).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        *extra_aggs,
    )
    medians = quantiles(df, column, MEDIAN, by).withColumn(
        "median", F.col("median").cast("double")
    )
    return join_group_summaries([moments, medians], by)


def group_rate(flag_col: str) -> Column:
    """Return an aggregate expression for the percentage of ones among the non-null values of a 0/1 column."""
    return F.avg(flag_col) * 100


def rate_rollup(
    mart: DataFrame,
    by: Sequence[str],
    numerator: str,
    denominator: str,
    decimals: int = 1,
) -> DataFrame:
    """Roll counts up to a coarser grain as ``met``, ``judged`` and ``pct`` (a ratio of sums, not a mean of rates)."""
    totals = mart.groupBy(*by).agg(
        F.sum(numerator).alias("met"), F.sum(denominator).alias("judged")
    )
    return totals.withColumn(
        "pct", rounded_ratio(F.col("met") * 100, "judged", decimals)
    )


def with_overall_group(
    df: DataFrame, column: str, levels: Sequence[str], name: str, overall: str = "all"
) -> DataFrame:
    """Emit each row once in group ``overall``, and again under its value of ``column`` if that is in ``levels``."""
    both_groups = F.array(F.lit(overall), F.col(column))
    overall_only = F.array(F.lit(overall))
    return df.withColumn(
        name,
        F.explode_outer(
            F.when(F.col(column).isin(*levels), both_groups).otherwise(overall_only)
        ),
    )
