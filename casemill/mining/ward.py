"""Agglomerative clustering of all points using Ward's minimum-variance linkage.

Spark replaces the many low-level merges by aggregating the points into grid cells. Ward's criterion only needs each
cell's exact size and mean, so the remaining merges up to the root are exact for those initial clusters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.mining.cells import GridSummary, summarise_points
from casemill.ml.blocks import squared_distances
from casemill.session import create_small_df

TOLERANCE = 0.01

_NODE_SCHEMA = "node int, left_node int, right_node int, size long, centre array<double>, height double, above_cut boolean"


class Merge(NamedTuple):
    """A merge of cell ``absorbed``'s cluster into cell ``kept``'s, at height sqrt(2 * increase in sum of squares)."""

    kept: int
    absorbed: int
    height: float


@dataclass(frozen=True)
class Hierarchy:
    """The merges that combine the grid cells into a single cluster, in ascending order of height."""

    cells: GridSummary
    merges: Sequence[Merge]

    def with_clusters(self, df: DataFrame, cuts: Mapping[str, int]) -> DataFrame:
        """Add a label column to the clustered points for each cut, given as ``{column: number of clusters}``.

        Labels start at 0 and are ordered by the cluster's mean first coordinate.
        """
        labels = [self._cut(num_clusters)[0].tolist() for num_clusters in cuts.values()]
        schema = ", ".join(["_cell array<bigint>", *[f"{name} int" for name in cuts]])
        lookup_df = create_small_df(
            df.sparkSession, zip(self.cells.table["cell"].to_pylist(), *labels), schema
        )
        return (
            df.withColumn("_cell", self.cells.cell)
            .join(F.broadcast(lookup_df), "_cell")
            .drop("_cell")
        )

    def merge_tree(
        self, spark: SparkSession, leaves: int = 30, cut_fraction: float = 0.7
    ) -> DataFrame:
        """Return the nodes of a truncated dendrogram, numbered from 1: the leaves first, then the merges in order.

        ``above_cut`` flags merges higher than ``cut_fraction`` of the final merge height, suggesting where to cut.
        """
        labels, sizes, centres = self._cut(leaves)
        nodes = [
            (leaf + 1, None, None, sizes[leaf], centres[leaf], None, False)
            for leaf in range(len(sizes))
        ]
        node_by_cell = (labels + 1).tolist()
        for target, source, height in self.merges[len(self.cells) - len(sizes) :]:
            children = sorted([node_by_cell[target], node_by_cell[source]])
            weights = [sizes[child - 1] for child in children]
            centres.append(
                np.average(
                    [centres[child - 1] for child in children], axis=0, weights=weights
                )
            )
            sizes.append(sum(weights))
            node_by_cell[target] = len(sizes)
            above_cut = height > cut_fraction * self.merges[-1].height
            nodes.append(
                (len(sizes), *children, sizes[-1], centres[-1], height, above_cut)
            )
        return create_small_df(spark, nodes, _NODE_SCHEMA)

    def _cut(self, num_clusters: int) -> tuple[np.ndarray, list[int], list[np.ndarray]]:
        """Cut the tree at ``num_clusters``. Return the cell labels, and the cluster sizes and centres by label."""
        roots = np.arange(len(self.cells))
        for target, source, _ in reversed(
            self.merges[: max(len(self.cells) - num_clusters, 0)]
        ):
            roots[source] = roots[target]
        membership = (np.unique(roots)[:, None] == roots) * self.cells.sizes
        sizes = membership.sum(axis=1)
        centres = membership @ self.cells.centres / sizes[:, None]
        order = np.lexsort(centres.T[::-1])
        labels = np.argsort(order)[np.searchsorted(np.unique(roots), roots)]
        return labels, sizes[order].astype(int).tolist(), list(centres[order])


def ward_hierarchy(
    df: DataFrame, columns: Sequence[str], tolerance: float = TOLERANCE
) -> Hierarchy:
    """Build the Ward hierarchy from grid cells within ``tolerance``. Identical points always share a cluster."""
    cells = summarise_points(df, columns, tolerance)
    return Hierarchy(cells, _agglomerate(cells.centres, cells.sizes.copy()))


def _agglomerate(centres: np.ndarray, sizes: np.ndarray) -> list[Merge]:
    """Repeatedly merge the pair of clusters with the lowest Ward cost.

    Joining a merged cluster never costs less than joining the cheaper of its two parts, so after each merge only
    clusters whose nearest neighbour was involved need to be updated.
    """
    neighbours = np.zeros(len(sizes), dtype=int)
    costs = np.full(len(sizes), np.inf)
    inactive_penalty = np.zeros(len(sizes))

    def update_nearest_neighbour(cluster: int) -> None:
        distances = squared_distances(centres[cluster : cluster + 1], centres)[0]
        merge_costs = (
            distances * sizes * sizes[cluster] / (sizes + sizes[cluster])
            + inactive_penalty
        )
        merge_costs[cluster] = np.inf
        neighbours[cluster] = merge_costs.argmin()
        costs[cluster] = merge_costs[neighbours[cluster]]

    merges = []
    height = 0.0
    stale_clusters = range(len(sizes))
    for _ in range(len(sizes) - 1):
        for cluster in stale_clusters:
            update_nearest_neighbour(cluster)
        target = int(costs.argmin())
        source = int(neighbours[target])
        height = max(height, float(np.sqrt(2 * costs[target])))
        merges.append(Merge(target, source, height))
        centres[target] = np.average(
            centres[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        inactive_penalty[source] = costs[source] = np.inf
        stale_clusters = np.flatnonzero(
            ((neighbours == target) | (neighbours == source)) & (inactive_penalty == 0)
        )
    return merges
