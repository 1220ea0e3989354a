"""Row numbers, lead/lag and cumulative sums over data too large to sort in one task.

A window function processes each group in a single task. These operators instead split the sort order into contiguous
blocks, process the blocks in parallel and combine the results using a summary table with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName, as_column
from casemill.scratch import checkpoint
from casemill.session import get_shuffle_partitions

BLOCK_COLUMN = "_block"
BLOCKS_PER_LOG_UNIT = 10


def ascending_nulls_last(columns: Sequence[ColumnOrName]) -> list[Column]:
    """Return sort keys for ascending order with nulls last."""
    return [as_column(column).asc_nulls_last() for column in columns]


def log_scale_block(value: ColumnOrName) -> Column:
    """Return a log-scale block ID that is non-decreasing in ``value`` and requires no scan of the data.

    A block spans about a tenth of ``1 + |value|``. That bounds both the number of blocks and the distinct values in
    one block for measures of fixed precision, such as counts, amounts and durations.
    """
    value = as_column(value).cast("double")
    return F.signum(value).cast("int") * F.floor(
        F.log1p(F.abs(value)) * BLOCKS_PER_LOG_UNIT
    )


def range_partition_into_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ``df`` into blocks of roughly equal size, one per shuffle partition, with the ID in ``BLOCK_COLUMN``.

    Spark resamples the range boundaries on each evaluation, so the result is checkpointed to keep them stable.
    """
    keys = ascending_nulls_last(order)
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return checkpoint(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def sort_with_row_number(
    df: DataFrame, order: Sequence[str], position: str = "position"
) -> DataFrame:
    """Sort ``df`` ascending with nulls last and add a 1-based row number. Files written from it preserve the order."""
    blocks = range_partition_into_blocks(df, order)
    block_sizes = dict(blocks.groupBy(BLOCK_COLUMN).count().collect())
    block_starts = [1]
    for block_id in range(max(block_sizes, default=0)):
        block_starts.append(block_starts[-1] + block_sizes.get(block_id, 0))
    block_start = F.from_json(F.lit(str(block_starts)), "array<bigint>")[
        F.col(BLOCK_COLUMN)
    ]
    # The low 33 bits of this ID are the row index within the partition.
    index_in_block = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return blocks.select((block_start + index_in_block).alias(position), *df.columns)


def with_adjacent_row(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    following: bool,
    name: str,
) -> DataFrame:
    """Add a struct of the ``by`` and ``order`` columns of the group's next or previous row; null if there is none.

    Rows that tie on ``order`` fall in the same block, so end ``order`` with a unique key if ties are common.
    """
    keys = [*by, *order]
    blocks = range_partition_into_blocks(df, keys)
    offset_fn, boundary_fn = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    row_key = F.struct(*keys)
    nulls_last_key = F.struct(
        *[field for key in keys for field in (F.isnull(key), F.col(key))]
    )
    # There is one boundary row per shuffle partition, few enough to sort in one task and broadcast.
    boundaries = blocks.groupBy(BLOCK_COLUMN).agg(
        boundary_fn(row_key, nulls_last_key).alias("_edge")
    )
    adjacent_boundaries = boundaries.select(
        BLOCK_COLUMN,
        offset_fn("_edge").over(Window.orderBy(BLOCK_COLUMN)).alias("_beyond"),
    )
    adjacent_in_block = offset_fn(row_key).over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(*ascending_nulls_last(keys))
    )
    joined = blocks.withColumn(name, adjacent_in_block).join(
        F.broadcast(adjacent_boundaries), BLOCK_COLUMN
    )

    adjacent_row = F.coalesce(name, "_beyond")
    same_group = F.lit(True)
    for key in by:
        same_group &= adjacent_row[key].eqNullSafe(F.col(key))
    return joined.select(*df.columns, F.when(same_group, adjacent_row).alias(name))


def with_cumulative_sum(
    df: DataFrame,
    weight: str,
    order: str,
    block: Column,
    by: Sequence[str] = (),
    block_filter: Column | None = None,
) -> DataFrame:
    """Add ``cumulative``, the group's running sum of ``weight`` including the current row, and the group ``total``.

    ``block`` must be non-decreasing in ``order`` within a group. ``block_filter`` is a predicate on ``total`` and on
    ``block_start`` and ``block_end``, the cumulative weight before and after a block. Blocks that do not match are
    pruned before their rows are sorted.
    """
    keyed = df.withColumn("_part", F.struct(*by, block.alias(BLOCK_COLUMN)))
    group_window = Window.partitionBy(*[F.col("_part")[key] for key in by]).orderBy(
        F.col("_part")[BLOCK_COLUMN]
    )
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        keyed.groupBy("_part")
        .agg(F.sum(weight).alias("_size"))
        .withColumns(
            {
                "block_end": F.sum("_size").over(group_window),
                "total": F.sum("_size").over(total_window),
            }
        )
        .withColumn("block_start", F.col("block_end") - F.col("_size"))
    )
    if block_filter is not None:
        offsets = offsets.filter(block_filter)
    block_window = (
        Window.partitionBy("_part")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = F.col("block_start") + F.sum(weight).over(block_window)
    return keyed.join(offsets, "_part").select(
        *df.columns, cumulative.alias("cumulative"), "total"
    )
