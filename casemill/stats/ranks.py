"""Two-sample rank statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.arithmetic import count_as_decimal
from casemill.operators.joins import join_group_summaries
from casemill.operators.ordering import log_scale_block, with_cumulative_sum
from casemill.operators.quantiles import (
    FREQUENCY_COLUMN,
    MEDIAN,
    quantiles_from_frequencies,
)
from casemill.scratch import checkpoint


def count_sample_values(
    df: DataFrame, column: str, in_first_sample: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count each value in the ``first`` sample, where ``in_first_sample`` is true, and in the ``second``."""
    is_not_null = F.isnotnull(column)
    return df.groupBy(*by, column).agg(
        F.count_if(is_not_null & in_first_sample).alias("first"),
        F.count_if(is_not_null & ~in_first_sample).alias("second"),
    )


def rank_sums(
    counts_df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Compute the sample sizes ``n1`` and ``n2``, the tie correction term and the Mann-Whitney statistic ``u``.

    ``u`` is the number of pairs in which the first sample's value is larger, with ties counting as half. ``block``
    partitions the values for :func:`with_cumulative_sum`; by default they are partitioned by magnitude.
    """
    cumulative_df = with_cumulative_sum(
        counts_df,
        "second",
        column,
        log_scale_block(column) if block is None else block,
        by,
    )
    doubled_u = count_as_decimal("first") * count_as_decimal(
        2 * F.col("cumulative") - F.col("second")
    )
    tie_size = (F.col("first") + F.col("second")).cast("double")
    return cumulative_df.groupBy(*by).agg(
        F.zeroifnull(F.sum("first")).alias("n1"),
        F.zeroifnull(F.sum("second")).alias("n2"),
        (F.sum(doubled_u).cast("double") / 2).alias("u"),
        F.sum(tie_size**3 - tie_size).alias("tie_term"),
        F.count_if(tie_size > 0).alias("distinct_values"),
    )


def _two_sided_p_value(z: Column) -> Column:
    """Return twice the normal tail probability above z. Spark SQL has no erfc, so use the bundled Commons Math."""
    p_value = F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), z / math.sqrt(2)
    )
    return F.when(z.isNotNull(), F.least(p_value.cast("double"), F.lit(1.0)))


def median_gap(counts_df: DataFrame, column: str) -> DataFrame:
    """Compute the exact ``median1``, ``median2`` and ``median_gap`` (second minus first) from sample value counts."""
    long_df = counts_df.unpivot(column, ["first", "second"], "sample", FREQUENCY_COLUMN)
    median1, median2 = (
        F.max(F.when(F.col("sample") == name, F.col("median")))
        for name in ("first", "second")
    )
    return quantiles_from_frequencies(long_df, column, MEDIAN, ["sample"]).agg(
        median1.cast("double").alias("median1"),
        median2.cast("double").alias("median2"),
        (median2 - median1).cast("double").alias("median_gap"),
    )


def mann_whitney(df: DataFrame, column: str, in_first_sample: Column) -> DataFrame:
    """Run a two-sided Mann-Whitney U test, using the normal approximation with tie and continuity corrections.

    Rows where ``in_first_sample`` is null are excluded. Returns one row with the sample sizes, the medians, ``u``,
    ``z`` and ``p_value``. The last three are null if a sample is empty, and the last two if all values are tied.
    """
    counts_df = checkpoint(count_sample_values(df, column, in_first_sample))
    n_pairs = F.col("n1").cast("double") * F.col("n2")
    n = (F.col("n1") + F.col("n2")).cast("double")
    u_stddev = F.sqrt(n_pairs / 12 * (n + 1 - F.col("tie_term") / (n * (n - 1))))
    z = F.when(
        (n_pairs > 0) & (F.col("distinct_values") > 1),
        (F.abs(F.col("u") - n_pairs / 2) - 0.5) / u_stddev,
    )
    u = F.when(n_pairs > 0, F.col("u"))
    return (
        join_group_summaries(
            [rank_sums(counts_df, column), median_gap(counts_df, column)], []
        )
        .select(
            "n1", "n2", "median1", "median2", "median_gap", u.alias("u"), z.alias("z")
        )
        .withColumn("p_value", _two_sided_p_value(F.col("z")))
    )
