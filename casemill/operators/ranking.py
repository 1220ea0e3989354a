"""Top-k selection, ranking and deduplication, over a whole table or per group.

Spark applies the per-group limit before the shuffle, so each map task emits at most k rows per group regardless of
group size. This applies for k up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order``, with a 1-based row number."""
    ranked = df.withColumn(
        position, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(position) <= k)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row per key when sorted by ``order``."""
    return top_k(df, 1, order, keys, "_choice").drop("_choice")


def rank_summary_rows(
    summary: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Add a 1-based row number to a small summary table, such as one with a row per channel or per model.

    For a table that grows with the data, use :func:`casemill.operators.ordering.sort_with_row_number`.
    """
    return summary.withColumn(
        position, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def top_values(
    df: DataFrame, column: str, k: int, measure: Column | None = None
) -> DataFrame:
    """Return the ``k`` values of a column with the highest ``measure``, an aggregate that defaults to the row count."""
    aggregated = df.groupBy(column).agg(
        (F.count("*") if measure is None else measure).alias("measure")
    )
    return top_k(
        aggregated, k, [F.desc_nulls_last("measure"), F.asc_nulls_last(column)]
    )
