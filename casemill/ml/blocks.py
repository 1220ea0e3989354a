"""Vectorised NumPy operations on blocks of rows inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.scratch import checkpoint

# Sized so that a block's intermediate values fit in the CPU cache.
VALUES_PER_BLOCK = 65_536

# Small enough to keep an Arrow batch of packed records at around 10 MB.
VALUES_PER_PACK = 128

Statistic = Callable[[np.ndarray], np.ndarray]


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns of an Arrow batch to a column-major matrix of doubles, one row per record."""
    return np.array([np.asarray(batch[name], dtype=float) for name in columns]).T


def row_blocks(num_rows: int, values_per_row: int) -> Iterator[slice]:
    """Return consecutive slices covering ``num_rows``, sized for ``values_per_row`` intermediate values per row."""
    block_size = max(VALUES_PER_BLOCK // max(values_per_row, 32), 1)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between ``points`` (rows) and ``other_points`` (columns)."""
    total = np.zeros((len(points), len(other_points)))
    diffs = np.empty((len(points), len(other_points)))
    for axis in range(points.shape[1]):
        np.subtract.outer(
            points[:, axis], np.ascontiguousarray(other_points[:, axis]), out=diffs
        )
        total += np.square(diffs, out=diffs)
    return total


def sum_over_rows(
    df: DataFrame, columns: Sequence[str], statistic: Statistic, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``statistic``, which maps a block of rows to an array of ``shape``, over the whole table in one scan.

    Each task computes a partial sum and Spark aggregates them, so only one array is collected to the driver
    regardless of the number of tasks.
    """
    return _sum_statistic(
        df.select(*columns),
        lambda batch: as_matrix(batch, columns),
        statistic,
        shape,
        shape[0],
    )


class PackedRows:
    """Numeric rows packed into multi-row binary records to reduce Spark's per-record overhead on repeated scans."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        rows_per_pack = max(VALUES_PER_PACK // len(columns), 1)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                rows = np.ascontiguousarray(as_matrix(batch, columns))
                yield pa.record_batch(
                    {
                        "pack": [
                            rows[start : start + rows_per_pack].tobytes()
                            for start in range(0, len(rows), rows_per_pack)
                        ]
                    }
                )

        self.width = len(columns)
        self.packs = checkpoint(df.select(*columns).mapInArrow(pack, "pack binary"))

    def sum(
        self, statistic: Statistic, shape: tuple[int, ...], values_per_row: int
    ) -> np.ndarray:
        """Sum ``statistic`` over the packed rows, as in :func:`sum_over_rows`.

        ``values_per_row`` is the number of intermediate values the statistic holds in memory for each row.
        """
        width = self.width

        def unpack(batch: pa.RecordBatch) -> np.ndarray:
            return np.asfortranarray(
                np.frombuffer(b"".join(batch["pack"].to_pylist())).reshape(-1, width)
            )

        return _sum_statistic(self.packs, unpack, statistic, shape, values_per_row)


def _sum_statistic(
    df: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    statistic: Statistic,
    shape: tuple[int, ...],
    values_per_row: int,
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            rows = batch_to_matrix(batch)
            for block in row_blocks(len(rows), values_per_row):
                total += statistic(rows[block])
        yield pa.record_batch({"slot": np.arange(total.size), "amount": total.ravel()})

    partial_sums_df = df.mapInArrow(sum_partition, "slot long, amount double")
    sums = (
        partial_sums_df.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[np.asarray(sums["slot"])] = np.asarray(sums["amount"])
    return total
