"""Approximate silhouette scores using unsquared Euclidean distance, in time linear in the number of points.

Exact scores require all pairwise distances. Here a point's mean distance to a cluster is estimated from the size,
centre and spread of that cluster's grid cells. Every point is counted and scored, with no sampling. In two
dimensions the scores are typically within 0.001 of the exact values, or within 0.01 for heavy-tailed data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from casemill.mining.cells import summarise_points
from casemill.ml.blocks import as_matrix, row_blocks, squared_distances

TOLERANCE = 0.035

# Minimum spread, relative to a cell's squared distance from the mean, for matrix product rounding to be negligible.
_MIN_SPREAD = 1e-8


def with_silhouettes(
    df: DataFrame,
    columns: Sequence[str],
    clusterings: Mapping[str, str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a silhouette score column for each clustering, given as ``{output column: cluster column}``.

    The score is ``(b - a) / max(a, b)``, where a is the mean distance to the rest of the point's cluster and b is the
    mean distance to the nearest other cluster. It is 0 for a singleton cluster, and null if there is only one cluster.
    ``tolerance`` is passed to :func:`casemill.mining.cells.summarise_points`.
    """
    cells = summarise_points(df, columns, tolerance, list(clusterings.values()))
    centres, sizes = cells.centres, cells.sizes
    # Only the spread perpendicular to the point-to-cell direction increases the mean distance.
    lateral_spreads = cells.spreads * max(1 - 1 / len(columns), 0.5)
    labels = {
        name: np.asarray(cells.table[cluster_col])
        for name, cluster_col in clusterings.items()
    }
    cluster_ids = {name: np.unique(cell_labels) for name, cell_labels in labels.items()}
    weights = {
        name: (cell_labels[:, None] == cluster_ids[name]) * sizes[:, None]
        for name, cell_labels in labels.items()
    }
    all_weights = np.hstack(list(weights.values()))
    end_offsets = np.cumsum([len(ids) for ids in cluster_ids.values()])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _distance_sums(
                as_matrix(batch, columns), centres, lateral_spreads, all_weights
            )
            for (name, cluster_col), distance_sums in zip(
                clusterings.items(), np.hsplit(sums, end_offsets[:-1])
            ):
                assignments = np.searchsorted(
                    cluster_ids[name], np.asarray(batch[cluster_col])
                )
                scores = _silhouette_scores(
                    distance_sums, weights[name].sum(axis=0), assignments
                )
                batch = batch.append_column(name, pa.array(scores, from_pandas=True))
            yield batch

    score_fields = [StructField(name, DoubleType()) for name in clusterings]
    return df.mapInArrow(score_batches, StructType(df.schema.fields + score_fields))


def mean_silhouettes(
    df: DataFrame,
    columns: Sequence[str],
    cluster_cols: Sequence[str],
    tolerance: float = TOLERANCE,
) -> dict[str, float | None]:
    """Return the mean silhouette score over all points for each column in ``cluster_cols``."""
    clusterings = {f"{name}_score": name for name in cluster_cols}
    scored_df = with_silhouettes(
        df.select(*columns, *cluster_cols), columns, clusterings, tolerance
    )
    return (
        scored_df.agg(*[F.avg(f"{name}_score").alias(name) for name in cluster_cols])
        .first()
        .asDict()
    )


def _distance_sums(
    points: np.ndarray,
    centres: np.ndarray,
    lateral_spreads: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the weighted sum of each point's distances to the cells, for each column of ``weights``.

    Squared distances come from a single matrix product. Its rounding error only matters near cells with almost no
    spread, so distances to those cells are computed from coordinate differences instead.
    """
    origin = np.average(centres, axis=0, weights=weights.sum(axis=1))
    shifted_points = points - origin
    shifted_centres = centres - origin
    squared_norms = np.square(shifted_centres).sum(axis=1)
    is_wide = lateral_spreads > _MIN_SPREAD * squared_norms
    left = np.column_stack(
        [shifted_points, np.square(shifted_points).sum(axis=1), np.ones(len(points))]
    )
    right = np.ascontiguousarray(
        np.column_stack(
            [
                -2 * shifted_centres,
                np.ones(len(shifted_centres)),
                squared_norms + lateral_spreads,
            ]
        )[is_wide].T
    )
    wide_weights = weights[is_wide]
    sums = np.empty((len(points), weights.shape[1]))
    for block in row_blocks(len(points), len(wide_weights)):
        sq_distances = left[block] @ right
        sums[block] = np.sqrt(sq_distances, out=sq_distances) @ wide_weights
    centres = centres[~is_wide]
    lateral_spreads = lateral_spreads[~is_wide]
    weights = weights[~is_wide]
    for block in row_blocks(len(points), len(centres)):
        sums[block] += (
            np.sqrt(squared_distances(points[block], centres) + lateral_spreads)
            @ weights
        )
    return sums


def _silhouette_scores(
    distance_sums: np.ndarray, cluster_sizes: np.ndarray, assignments: np.ndarray
) -> np.ndarray:
    """Compute silhouette scores from each point's total distance to every cluster and its assigned cluster index."""
    if len(cluster_sizes) < 2:
        return np.full(len(assignments), np.nan)
    rows = np.arange(len(assignments))
    other_member_counts = cluster_sizes[assignments] - 1
    intra_distances = distance_sums[rows, assignments] / np.maximum(
        other_member_counts, 1
    )
    mean_distances = distance_sums / cluster_sizes
    mean_distances[rows, assignments] = np.inf
    inter_distances = mean_distances.min(axis=1)
    scale = np.maximum(intra_distances, inter_distances)
    return np.divide(
        inter_distances - intra_distances,
        scale,
        out=np.zeros(len(assignments)),
        where=(other_member_counts > 0) & (scale > 0),
    )
