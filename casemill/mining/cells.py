"""Summarise all points of a dataset by aggregating them into the non-empty cells of a grid.

Spark bins the points into cells, and the grid is refined until the quantisation error is within a tolerance. The number
of cells depends on that tolerance and the data distribution, not on the number of points. Cells widen with distance
from the mean, so outliers that sampling would miss get their own cells while the dense centre keeps a fine resolution.
Intended for low-dimensional clustering inputs, such as principal components.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.reporting import report

# The summary is collected to the driver, so a tolerance that needs more cells than this is rejected.
MAX_CELLS = 100_000

# Offsets the grid so the mean is not on a cell boundary, where floating-point error would determine its cell.
MARGIN = 0.001

# The initial cell size as a multiple of the tolerance (just fine enough for a 2D Gaussian), and its refinement factor.
INITIAL_CELL_SIZE = 1.7
REFINEMENT_FACTOR = 0.75


@dataclass(frozen=True)
class GridSummary:
    """The non-empty cells in a deterministic order. ``cell`` is the expression that maps a point to its cell key."""

    cell: Column
    table: pa.Table
    dimensions: int

    def __len__(self) -> int:
        return self.table.num_rows

    @property
    def sizes(self) -> np.ndarray:
        """The number of points in each cell."""
        return np.asarray(self.table["size"], dtype=float)

    @property
    def centres(self) -> np.ndarray:
        """The centroid of each cell's points."""
        return np.array(self.table["centre"].to_pylist()).reshape(
            len(self), self.dimensions
        )

    @property
    def spreads(self) -> np.ndarray:
        """The mean squared distance of each cell's points from their centroid."""
        return np.asarray(self.table["spread"])

    @property
    def error(self) -> float:
        """A bound on the points' mean distance to their cell centroids, relative to that to the global mean."""
        if not self.spreads.any():
            return 0.0
        offsets = self.centres - np.average(self.centres, axis=0, weights=self.sizes)
        return float(
            self.sizes
            @ np.sqrt(self.spreads)
            / (self.sizes @ np.sqrt((offsets**2).sum(1) + self.spreads))
        )


def summarise_points(
    df: DataFrame,
    columns: Sequence[str],
    tolerance: float,
    group_by: Sequence[str] = (),
) -> GridSummary:
    """Bin all points into a grid with ``error`` within ``tolerance``, split by low-cardinality ``group_by`` columns.

    Reports the final error. Raises ``ValueError`` if more than ``MAX_CELLS`` cells are needed.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    axes = [F.col(name).cast("double") for name in columns]
    moments = df.agg(*[F.array(F.avg(axis), F.var_pop(axis)) for axis in axes]).first()
    means, variances = np.nan_to_num(np.array(moments, dtype=float)).T
    # asinh is roughly linear within one standard deviation of the mean and logarithmic beyond it.
    scaled_axes = [
        F.asinh((axis - mean) / (math.sqrt(variances.sum()) or 1.0))
        for axis, mean in zip(axes, means.tolist())
    ]
    cell_size = INITIAL_CELL_SIZE * tolerance
    while True:
        cell_key = F.array(
            *[F.floor(scaled_axis / cell_size + MARGIN) for scaled_axis in scaled_axes]
        )
        summary = GridSummary(
            cell_key, _count_cells(df, axes, cell_key, group_by), len(columns)
        )
        if summary.error <= tolerance:
            report(
                "point_summary",
                cells=len(summary),
                error=summary.error,
                tolerance=tolerance,
            )
            return summary
        # Refine in integer steps to keep the grid reproducible, since floating-point sums vary slightly between runs.
        cell_size *= REFINEMENT_FACTOR ** math.ceil(
            math.log(tolerance / summary.error, REFINEMENT_FACTOR)
        )


def _count_cells(
    df: DataFrame, axes: Sequence[Column], cell_key: Column, group_by: Sequence[str]
) -> pa.Table:
    def aggregate_unless_constant(
        axis: Column, aggregate: Column, fallback: Column | float
    ) -> Column:
        return F.when(F.min(axis) < F.max(axis), aggregate).otherwise(fallback)

    cell_stats_df = df.groupBy(*group_by, cell_key.alias("cell")).agg(
        F.count("*").alias("size"),
        F.array(
            *[
                aggregate_unless_constant(axis, F.avg(axis), F.min(axis))
                for axis in axes
            ]
        ).alias("centre"),
        sum(
            aggregate_unless_constant(axis, F.var_pop(axis), 0.0) for axis in axes
        ).alias("spread"),
    )
    table = cell_stats_df.limit(MAX_CELLS + 1).toArrow()
    if table.num_rows > MAX_CELLS:
        raise ValueError(
            f"the tolerance needs more than {MAX_CELLS} cells; loosen it or project the points first"
        )
    keys = table["cell"].to_pylist()
    return table.take(
        pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64())
    )
