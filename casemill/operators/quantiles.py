"""Exact quantiles computed without collecting a group's values in one task.

Rows are first aggregated to the frequency of each distinct value. Per-block totals then identify the few blocks of
values that contain the target ranks, and only those blocks are sorted.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.operators.ordering import log_scale_block, with_cumulative_sum

FREQUENCY_COLUMN = "frequency"
MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_frequencies(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``frequency`` of each non-null value of a column in each group."""
    # Drop nulls by filtering on the count: a filter on the column would be pushed down and parse its strings twice.
    return (
        df.groupBy(*by, column)
        .agg(F.count(column).alias(FREQUENCY_COLUMN))
        .filter(F.col(FREQUENCY_COLUMN) > 0)
    )


def quantiles(
    df: DataFrame, column: str, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles, one column per named level, for each group with non-null values.

    Level p of n sorted values is linearly interpolated at position 1 + p(n - 1). Integer and decimal inputs return
    exact decimals, and double inputs return doubles.
    """
    return quantiles_from_frequencies(
        count_frequencies(df, column, by), column, levels, by
    )


def quantiles_from_frequencies(
    frequencies: DataFrame,
    column: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`quantiles` from a frequency table, where each row represents ``frequency`` equal values."""
    if not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError("quantile levels must lie between 0 and 1")
    ranks = {
        name: (F.col("total") - 1) * F.lit(Decimal(str(level)))
        for name, level in levels.items()
    }
    contains_rank = [
        (F.ceil(rank) >= F.col("block_start")) & (F.floor(rank) < F.col("block_end"))
        for rank in ranks.values()
    ]
    values = frequencies.filter(F.col(FREQUENCY_COLUMN) > 0).select(
        *by, column, FREQUENCY_COLUMN
    )
    ranked = with_cumulative_sum(
        values,
        FREQUENCY_COLUMN,
        column,
        log_scale_block(column),
        by,
        reduce(operator.or_, contains_rank),
    )

    def value_at(integer_rank: Column) -> Column:
        return F.min(F.when(F.col("cumulative") > integer_rank, F.col(column)))

    def interpolate(rank: Column) -> Column:
        low = value_at(F.floor(rank))
        high = value_at(F.ceil(rank))
        fraction = F.max(rank % 1).cast("decimal(7,6)")
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    return ranked.groupBy(*by).agg(
        *[interpolate(rank).alias(name) for name, rank in ranks.items()]
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the count ``n`` and approximate quantiles for each group with non-null values.

    Each estimate is within ``rank_error * n`` ranks of the exact quantile.
    """
    estimates = F.percentile_approx(
        F.col(column).cast("double"), list(levels.values()), round(1 / rank_error)
    )
    return (
        df.groupBy(*by)
        .agg(F.count(column).alias("n"), estimates.alias("_estimates"))
        .filter(F.col("n") > 0)
        .select(
            *by,
            "n",
            *[
                F.col("_estimates")[index].alias(name)
                for index, name in enumerate(levels)
            ],
        )
    )
