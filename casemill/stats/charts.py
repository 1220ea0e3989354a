"""Small aggregate tables for plotting distributions.

Each is computed from a frequency table of the distinct values, so the input is scanned only once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.operators.joins import lookup_join
from casemill.operators.quantiles import (
    FREQUENCY_COLUMN,
    QUARTILES,
    count_frequencies,
    quantiles_from_frequencies,
)
from casemill.operators.series import generate_series
from casemill.scratch import checkpoint


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Count rows in equal-width bins between the minimum and maximum value, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. Integers and decimals are binned with
    exact arithmetic. If all values are equal, the bins cover a range of width 1 centred on that value.
    """
    freq_df = checkpoint(count_frequencies(df, column))
    low, high = freq_df.agg(F.min(column), F.max(column)).first()
    value = F.col(column)
    if low == high:
        start = float(low or 0) - 0.5
        span = 1.0
        index = F.lit(bins // 2)
    else:
        start = float(low)
        span = float(high - low)
        scaled = (value - F.lit(low)) * F.lit(bins).cast("bigint")
        index = (
            F.floor(scaled / span)
            if isinstance(low, float)
            else F.call_function("div", scaled, F.lit(high - low))
        )
    counts_df = freq_df.groupBy(F.least(index + 1, F.lit(bins)).alias("bin")).agg(
        F.sum(FREQUENCY_COLUMN).alias("row_count")
    )
    all_bins_df = generate_series(df.sparkSession, bins, "bin").filter(
        F.lit(low is not None)
    )
    return all_bins_df.join(counts_df, "bin", "left").select(
        F.col("bin").cast("int"),
        (start + span * (F.col("bin") - 1) / bins).alias("lower_edge"),
        (start + span * F.col("bin") / bins).alias("upper_edge"),
        F.zeroifnull("row_count").alias("row_count"),
    )


def density(df: DataFrame, column: str, by: str, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, at evenly spaced points from its minimum to its maximum.

    The bandwidth follows Scott's rule: the sample standard deviation times n^(-1/5). Groups with only one distinct
    value are excluded.
    """
    freq_df = checkpoint(
        count_frequencies(df, column, [by]).withColumn(
            column, F.col(column).cast("double")
        )
    )
    freq_df = freq_df.withColumn("_group", F.struct(by)).drop(by)
    value = F.col(column)
    weight = F.col(FREQUENCY_COLUMN)
    n = F.sum(FREQUENCY_COLUMN)
    means_df = freq_df.groupBy("_group").agg((F.sum(value * weight) / n).alias("mean"))
    stddev = F.sqrt(F.try_divide(F.sum((value - F.col("mean")) ** 2 * weight), n - 1))
    group_stats_df = (
        lookup_join(freq_df, means_df, "_group", "inner")
        .groupBy("_group")
        .agg(
            n.alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            stddev.alias("deviation"),
        )
        .filter("low < high")
        .withColumn("bandwidth", F.col("deviation") * F.col("n") ** -0.2)
    )
    grid_fraction = (F.col("point") - 1) / (num_points - 1)
    distance = (F.col("at") - value) / F.col("bandwidth")
    kernel = (
        weight
        / F.col("n")
        * F.exp(-0.5 * distance * distance)
        / (F.col("bandwidth") * math.sqrt(2 * math.pi))
    )
    # Every value contributes to every grid point, so repartition before the explode multiplies the row count.
    return (
        lookup_join(freq_df, group_stats_df, "_group", "inner")
        .repartition(df.sparkSession.sparkContext.defaultParallelism, column)
        .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(num_points))))
        .withColumn(
            "at", F.col("low") * (1 - grid_fraction) + F.col("high") * grid_fraction
        )
        .groupBy(F.col("_group")[by].alias(by), "point")
        .agg(
            F.max("at").alias(column),
            F.max("bandwidth").alias("bandwidth"),
            F.sum(kernel).alias("density"),
        )
    )


def box_stats(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each non-null group.

    The whiskers extend to the most extreme values within 1.5 IQR of the quartiles.
    """
    freq_df = checkpoint(count_frequencies(df, column, [by]))
    quartiles_df = quantiles_from_frequencies(freq_df, column, QUARTILES, [by])
    value = F.col(column)
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = 2 * F.greatest(q1 - value, value - q3) <= 3 * (q3 - q1)
    return (
        lookup_join(freq_df, quartiles_df, by, "inner")
        .groupBy(by)
        .agg(
            F.sum(FREQUENCY_COLUMN).alias("n"),
            *[F.max(name).cast("double").alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, value)).cast("double").alias("whisker_low"),
            F.max(F.when(is_inlier, value)).cast("double").alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col(FREQUENCY_COLUMN))).alias(
                "outliers"
            ),
        )
    )
