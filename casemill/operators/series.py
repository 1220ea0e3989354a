"""Gap-free time series: date spines, dense entity-by-period grids, running totals and period-over-period changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemill.functions.columns import timestamp_ntz_literal
from casemill.functions.dates import month_start
from casemill.scratch import checkpoint

# Maps each Spark time unit to the pandas frequency used to count period boundaries.
PERIODS = {
    "year": "Y",
    "quarter": "Q",
    "month": "M",
    "week": "W",
    "day": "D",
    "hour": "h",
    "minute": "min",
    "second": "s",
}


def generate_series(
    spark: SparkSession, upper_bound: int, name: str = "generated_number"
) -> DataFrame:
    """Generate the integers from 1 to ``upper_bound``, inclusive."""
    if upper_bound <= 0:
        raise ValueError("the upper bound of a series must be positive")
    return spark.range(1, upper_bound + 1).toDF(name)


def date_spine(
    spark: SparkSession, period: str, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Generate ``period_no`` and ``date_<period>`` for each period from ``start``, excluding the period of ``end``."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {list(PERIODS)}, not {period!r}")
    num_periods = (
        pd.Period(end, PERIODS[period]) - pd.Period(start, PERIODS[period])
    ).n
    timestamp = F.timestamp_add(
        period, F.col("period_no") - 1, timestamp_ntz_literal(start)
    )
    return generate_series(spark, num_periods, "period_no").withColumn(
        f"date_{period}", timestamp
    )


def month_spine(df: DataFrame, column: str) -> DataFrame:
    """Generate ``month_start`` for every month from the earliest to the latest in ``column``, inclusive."""
    months = F.sequence(
        month_start(F.min(column)),
        month_start(F.max(column)),
        F.expr("interval 1 month"),
    )
    return df.agg(months.alias("months")).select(
        F.explode("months").alias("month_start")
    )


def dense_grid(entities: DataFrame, spine: DataFrame) -> DataFrame:
    """Cross join ``entities`` with ``spine``, a calendar whose size does not depend on the data volume.

    The spine is collected into an array and exploded per entity, which preserves the partitioning of ``entities``.
    """
    periods = spine.agg(F.collect_list(F.struct(*spine.columns))).scalar()
    return entities.withColumn("_periods", periods).select(
        *entities.columns, F.inline("_periods")
    )


def fill_grid(
    entities: DataFrame, spine: DataFrame, activity: DataFrame, key: str, period: str
) -> DataFrame:
    """Build the :func:`dense_grid` with the measures of ``activity``, filling gaps with 0.

    ``activity`` must have one row per ``key`` and ``period``. It is joined before the grid is exploded, so only the
    sparse rows are shuffled.
    """
    measures = [name for name in activity.columns if name not in (key, period)]
    period_map = F.map_from_entries(
        F.collect_list(F.struct(period, F.struct(*measures)))
    )
    activity_by_key = (
        activity.dropna(subset=period).groupBy(key).agg(period_map.alias("_activity"))
    )
    grid = dense_grid(entities.join(activity_by_key, key, "left"), spine)
    period_values = F.try_element_at("_activity", F.col(period))
    return grid.select(
        *entities.columns,
        *spine.columns,
        *[F.zeroifnull(period_values[name]).alias(name) for name in measures],
    )


def resample_counts(df: DataFrame, column: str, name: str = "row_count") -> DataFrame:
    """Count rows per calendar month of a time column, filling empty months between the first and last with 0."""
    counts = checkpoint(
        df.groupBy(month_start(column).alias("month_start")).agg(
            F.count("*").alias(name)
        )
    )
    return (
        month_spine(counts, "month_start")
        .join(counts, "month_start", "left")
        .fillna(0, [name])
    )


def running_total(measure: str, period: str, by: Sequence[str] = ()) -> Column:
    """Return the cumulative sum of ``measure`` over a series with one row per period."""
    window = (
        Window.partitionBy(*by)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(measure).over(window)


def period_change(measure: str, period: str, by: Sequence[str] = ()) -> Column:
    """Return the period-over-period change in ``measure`` for a series with one row per period; null in the first."""
    return F.col(measure) - F.lag(measure).over(Window.partitionBy(*by).orderBy(period))
