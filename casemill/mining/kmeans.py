"""k-means with multiple initialisations and several values of k, sharing scans between runs.

Fitting each run separately takes tens of scans per run. Here every run is first warm-started on the grid summary of
all points. Lloyd's algorithm then refines all distinct runs on the full dataset, with one scan per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.mining.cells import summarise_points
from casemill.ml.blocks import PackedRows, squared_distances
from casemill.operators.sampling import SEED

SUMMARY_TOLERANCE = 0.03
MAX_ITERATIONS = 300

# A run has converged once no centre would move by more than this fraction of the RMS point-to-centre distance.
TOLERANCE = 3e-3


@dataclass(frozen=True)
class Clustering:
    """A k-means result: ``centres`` sorted by first coordinate, the ``inertia`` and the number of ``points``."""

    columns: Sequence[str]
    centres: np.ndarray
    inertia: float
    points: int

    def nearest(self) -> Column:
        """Return a struct of the ``squared_distance`` to the nearest centre and its zero-based ``cluster`` index."""
        distance_exprs = [
            sum((F.col(name) - coord) ** 2 for name, coord in zip(self.columns, centre))
            for centre in self.centres.tolist()
        ]
        distances = F.array(*distance_exprs).cast("array<double>")
        min_distance = F.array_min(distances)
        cluster = F.zeroifnull(F.array_position(distances, min_distance) - 1).cast(
            "int"
        )
        return F.struct(
            min_distance.alias("squared_distance"), cluster.alias("cluster")
        )


def kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    num_starts: int = 10,
    seed: int = SEED,
) -> Clustering:
    """Return the clustering with the lowest inertia across ``num_starts`` initialisations.

    The result has fewer than k centres only if there are fewer than k distinct points.
    """
    return kmeans_sweep(df, columns, [k], num_starts, seed)[k]


def kmeans_sweep(
    df: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    num_starts: int = 10,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Run :func:`kmeans` for each k in ``k_values``."""
    cells = summarise_points(df, columns, SUMMARY_TOLERANCE)
    if not len(cells):
        return {k: Clustering(columns, cells.centres, 0.0, 0) for k in k_values}
    candidates = [
        (k, centres)
        for k in k_values
        for centres in _find_candidate_centres(
            cells.centres, cells.sizes, k, num_starts, seed
        )
    ]
    results = _finish(df, columns, [centres for _, centres in candidates])
    return {
        k: min(
            (run for (run_k, _), run in zip(candidates, results) if run_k == k),
            key=lambda run: run.inertia,
        )
        for k in k_values
    }


def _find_candidate_centres(
    points: np.ndarray, weights: np.ndarray, k: int, num_starts: int, seed: int
) -> list[np.ndarray]:
    """Warm-start each initialisation on the grid summary and return the distinct sets of centres."""
    rng = np.random.default_rng([seed, k])
    candidates = [
        _warm_start_centres(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng)
        )
        for _ in range(num_starts)
    ]
    return list({centres.tobytes(): centres for centres in candidates}.values())


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.T[::-1])]


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray | float, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and its weighted sums of squared distances and coordinates."""
    distances = squared_distances(centres, points)
    min_distances = distances.min(axis=0)
    is_nearest = distances == min_distances
    is_unassigned = np.ones(len(points), bool)
    for members in is_nearest:
        members &= is_unassigned
        is_unassigned ^= members
    return (is_nearest * weights) @ np.vstack(
        [np.ones(len(points)), min_distances, points.T]
    ).T


def _update_centres(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their current centre."""
    return np.divide(
        sums[:, 2:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centres with k-means++, weighting by squared distance to the nearest centre already chosen."""
    chosen, sampling_weights = [], weights
    while len(chosen) < k and sampling_weights.any():
        chosen.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[chosen], points).min(
            axis=0
        )
    return points[chosen]


def _warm_start_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on the grid summary to warm-start :func:`_finish`, which alone determines convergence."""
    for _ in range(MAX_ITERATIONS):
        centres, previous_centres = (
            _update_centres(_cluster_sums(points, weights, centres), centres),
            centres,
        )
        if np.array_equal(centres, previous_centres):
            break
    return _sort_centres(centres)


def _finish(
    df: DataFrame, columns: Sequence[str], initial_centres: Sequence[np.ndarray]
) -> list[Clustering]:
    """Run Lloyd's algorithm on the full dataset, updating every unconverged run in each scan."""
    packed = PackedRows(df, columns)
    active_runs = dict(enumerate(initial_centres))
    results = {}
    for _ in range(MAX_ITERATIONS):
        for (run_id, centres), sums in zip(
            list(active_runs.items()),
            _scan_cluster_sums(packed, list(active_runs.values())),
        ):
            num_points, inertia = sums[:, :2].sum(axis=0)
            results[run_id] = Clustering(
                columns, _sort_centres(centres), float(inertia), int(num_points)
            )
            active_runs[run_id] = _update_centres(sums, centres)
            if (
                np.linalg.norm(active_runs[run_id] - centres, axis=1).max()
                <= TOLERANCE * np.sqrt(inertia / num_points) + 1e-12
            ):
                del active_runs[run_id]
        if not active_runs:
            return list(results.values())
    raise ArithmeticError(f"k-means did not converge in {MAX_ITERATIONS} iterations")


def _scan_cluster_sums(
    packed: PackedRows, centres_by_run: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute :func:`_cluster_sums` over all points for every run in a single scan."""

    def compute_block_sums(points: np.ndarray) -> np.ndarray:
        return np.vstack(
            [_cluster_sums(points, 1.0, centres) for centres in centres_by_run]
        )

    end_offsets = np.cumsum([len(centres) for centres in centres_by_run])
    return np.split(
        packed.sum(
            compute_block_sums,
            (end_offsets[-1], packed.width + 2),
            max(map(len, centres_by_run)),
        ),
        end_offsets[:-1],
    )
