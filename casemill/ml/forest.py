"""A random forest whose trees are trained in parallel Spark tasks, each on its own bootstrap sample.

MLlib stores every node as an object in one JVM and exchanges a histogram per node and level, which suits shallow
trees. Unpruned trees have millions of tiny nodes. Here the training rows are replicated to tasks that each train a few
trees and return them as flat arrays, and rows are scored in Arrow batches. There is no depth limit and no binning.

For scoring, rows that differ in only one feature are sorted by it and traverse a tree together as a run, which is
split wherever a threshold falls inside it. Most features have low cardinality, so a large table has far fewer runs
than rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.ml.blocks import as_matrix
from casemill.operators.sampling import SEED
from casemill.scratch import columnar_checkpoint

TREES_PER_TASK = 15
BATCHES_PER_PREDICTION = 8

# Per node: split feature (-1 for a leaf), threshold, left child index (right is left + 1) and class probabilities.
_NODE_FIELDS = ("feature", "threshold", "child", "shares")
_TREES_SCHEMA = (
    "tree int, feature array<smallint>, threshold array<double>, child array<int>, shares array<float>, "
    "importances array<double>"
)


class Forest(Estimator):
    """Random forest classifier using Gini impurity, for zero-based labels.

    Each node evaluates every threshold of sqrt(number of features) randomly chosen features. Each task holds all
    training rows in memory, so the caller must limit their number. Rows are sorted by ``key`` for reproducibility.
    """

    def __init__(
        self,
        inputs: Sequence[str],
        label: str,
        key: str,
        trees: int,
        min_leaf_rows: int = 1,
    ):
        super().__init__()
        self.inputs = list(inputs)
        self.label = label
        self.key = key
        self.trees = trees
        self.min_leaf_rows = min_leaf_rows

    def _fit(self, dataset: DataFrame) -> ForestModel:
        inputs = self.inputs
        label = self.label
        key = self.key
        num_trees = self.trees
        min_leaf_rows = self.min_leaf_rows
        # Round the task count up to a multiple of the parallelism so no slot is idle while the last trees train.
        parallelism = dataset.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            num_trees, parallelism * math.ceil(num_trees / TREES_PER_TASK / parallelism)
        )

        def train_trees(task_key: tuple, table: pa.Table) -> pa.Table:
            table, tree_records = table.sort_by(key), []
            values = as_matrix(table, inputs)
            labels = np.asarray(table[label])
            ranks = np.column_stack(
                [np.unique(column, return_inverse=True)[1] for column in values.T]
            )
            for tree_id in range(task_key[0].as_py(), num_trees, num_tasks):
                arrays = _grow_tree(
                    values,
                    ranks,
                    labels,
                    min_leaf_rows,
                    np.random.default_rng([SEED, tree_id]),
                )
                tree_records.append({"tree": np.int32(tree_id), **arrays})
            return pa.Table.from_pylist(tree_records)

        replicated_df = dataset.select(
            key,
            label,
            *inputs,
            F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1))).alias("_task"),
        )
        trees_df = (
            replicated_df.repartitionById(num_tasks, "_task")
            .groupBy("_task")
            .applyInArrow(train_trees, _TREES_SCHEMA)
        )
        return ForestModel(inputs, columnar_checkpoint(trees_df))


class ForestModel(Model, MLReadable, MLWritable):
    """Adds ``probability``, averaged over the trees, and ``prediction`` to a batch or streaming DataFrame.

    ``class_shares`` holds the same probabilities as a plain array, which is much cheaper to read than a vector.
    """

    inputs = Param(Params._dummy(), "inputs", "the columns that the trees test")

    def __init__(self, inputs: Sequence[str] = (), trees: DataFrame | None = None):
        super().__init__()
        self._set(inputs=list(inputs))
        self.trees, self._broadcast = trees, None

    @property
    def importances(self) -> np.ndarray:
        """Feature importances: each feature's fraction of the impurity decrease, averaged over the trees."""
        totals = np.sum(
            [
                tree_importances
                for _, tree_importances in sorted(
                    self.trees.select("tree", "importances").collect()
                )
            ],
            axis=0,
        )
        return totals / (totals.sum() or 1)

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)

    def _shared_trees(self) -> Broadcast:
        """Broadcast the trees on first use. Each tree has at most two nodes per training row."""
        if self._broadcast is None:
            table = self.trees.select("tree", *_NODE_FIELDS).toArrow().sort_by("tree")
            trees = [
                tuple(field.values.to_numpy() for field in tree)
                for tree in zip(*table.select(_NODE_FIELDS).columns)
            ]
            self._broadcast = self.trees.sparkSession.sparkContext.broadcast(trees)
        return self._broadcast

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_trees = self._shared_trees()
        inputs = [F.col(name).cast("double") for name in self.getOrDefault(self.inputs)]
        feature, threshold, *_ = broadcast_trees.value[0]
        run_feature = max(
            range(len(inputs)),
            key=lambda index: len(np.unique(threshold[feature == index])),
        )

        @F.arrow_udf("array<double>")
        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            while buffered_batches := list(islice(batches, BATCHES_PER_PREDICTION)):
                probabilities = _mean_class_probabilities(
                    np.vstack(pa.concat_arrays(buffered_batches).flatten()),
                    run_feature,
                    broadcast_trees.value,
                )
                yield pa.ListArray.from_arrays(
                    np.arange(len(probabilities) + 1) * probabilities.shape[1],
                    probabilities.ravel(),
                )

        input_df = (
            dataset
            if dataset.isStreaming
            else _repartition_by_inputs(
                dataset, inputs[:run_feature] + inputs[run_feature + 1 :]
            )
        )
        scored_df = input_df.withColumn(
            "class_shares", predict_probabilities(F.struct(*inputs))
        )
        prediction = (
            F.array_position("class_shares", F.array_max("class_shares")) - 1
        ).cast("double")
        return scored_df.withColumns(
            {
                "probability": array_to_vector(F.col("class_shares")),
                "prediction": prediction,
            }
        )


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.trees.write.parquet(f"{path}/trees")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        model.trees = self.sparkSession.read.schema(_TREES_SCHEMA).parquet(
            f"{path}/trees"
        )
        return model


def _grow_tree(
    values: np.ndarray,
    ranks: np.ndarray,
    labels: np.ndarray,
    min_leaf_rows: int,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Grow one tree breadth-first on a bootstrap sample.

    At each level, ``rows`` holds the sampled row indices ordered by node, and ``sizes`` holds the row count per node.
    """
    sample_counts = np.bincount(
        rng.integers(len(labels), size=len(labels)), minlength=len(labels)
    )
    class_counts = sample_counts[:, None] * (
        labels[:, None] == np.arange(labels.max() + 1)
    )
    rows = np.flatnonzero(sample_counts)
    sizes = np.array([len(rows)])
    levels = []
    num_nodes = 0
    gains = np.zeros(values.shape[1])
    while len(rows):
        level_ranks = ranks.take(rows, axis=0)
        level_counts = class_counts.take(rows, axis=0)
        totals = np.add.reduceat(level_counts, np.cumsum(sizes) - sizes)
        num_nodes = num_nodes + len(sizes)
        split_nodes, split_features, below, above, purity = _find_best_splits(
            level_ranks, level_counts, sizes, totals, min_leaf_rows, rng
        )
        np.add.at(gains, split_features, purity - _purity(totals[split_nodes]))
        feature = np.full(len(sizes), -1, np.int16)
        child_offset = np.zeros(len(sizes), np.int32)
        feature[split_nodes], child_offset[split_nodes] = split_features, 2 * np.arange(
            len(split_nodes)
        )
        threshold = np.zeros(len(sizes))
        probabilities = totals / totals.sum(axis=1)[:, None]
        threshold[split_nodes] = (
            values[rows[below], split_features] + values[rows[above], split_features]
        ) / 2
        levels.append(
            (
                feature,
                threshold,
                num_nodes + child_offset,
                probabilities.astype(np.float32).ravel(),
            )
        )

        rows = rows[np.repeat(feature >= 0, sizes)]
        node = np.repeat(split_nodes, sizes[split_nodes])
        child = child_offset[node] + (values[rows, feature[node]] > threshold[node])
        rows = rows[np.argsort(child)]
        sizes = np.bincount(child)
    return {
        **dict(zip(_NODE_FIELDS, map(np.concatenate, zip(*levels)))),
        "importances": gains / (gains.sum() or 1),
    }


def _find_best_splits(
    ranks: np.ndarray,
    class_counts: np.ndarray,
    sizes: np.ndarray,
    totals: np.ndarray,
    min_leaf_rows: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Find the best split for each splittable node.

    Return the node indices, the split features, the rows just below and just above each threshold, and the purity.
    """
    starts = np.cumsum(sizes) - sizes
    max_features = math.isqrt(ranks.shape[1])
    is_constant = np.minimum.reduceat(ranks, starts) == np.maximum.reduceat(
        ranks, starts
    )
    candidate_features = np.argsort(rng.random(is_constant.shape) + is_constant)[
        :, :max_features
    ]

    # A single sort on a composite key orders each node's rows by each of its candidate features.
    node = np.repeat(np.arange(len(sizes)), sizes)
    keys = (
        (node[:, None] * max_features + np.arange(max_features)) << 32
        | np.take_along_axis(ranks, candidate_features[node], 1)
    ).ravel()
    order = np.argsort(keys)
    keys, order = keys[order], order // max_features
    cumulative_counts = np.cumsum(
        np.vstack([0 * class_counts[:1], class_counts.take(order, axis=0)]), axis=0
    )

    split_pos = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    node, candidate = np.divmod(keys[split_pos] >> 32, max_features)
    group_start = starts[node] * max_features + sizes[node] * candidate
    is_impure = np.count_nonzero(totals, axis=1) > 1
    is_valid = (
        np.minimum(split_pos - group_start, group_start + sizes[node] - split_pos)
        >= min_leaf_rows
    ) & is_impure[node]
    split_pos = split_pos[is_valid]
    node = node[is_valid]
    candidate = candidate[is_valid]
    group_start = group_start[is_valid]
    left_counts = cumulative_counts.take(split_pos, axis=0) - cumulative_counts.take(
        group_start, axis=0
    )
    purity = _purity(left_counts) + _purity(totals.take(node, axis=0) - left_counts)
    max_purity = np.zeros(len(sizes))
    np.maximum.at(max_purity, node, purity)
    best = np.flatnonzero(purity == max_purity[node])
    best = best[np.flatnonzero(np.diff(node[best], prepend=-1))]
    return (
        node[best],
        candidate_features[node[best], candidate[best]],
        order[split_pos[best] - 1],
        order[split_pos[best]],
        purity[best],
    )


def _purity(counts: np.ndarray) -> np.ndarray:
    """Return ``total count * (1 - Gini impurity)`` for each row of class counts."""
    return np.einsum("ij,ij->i", counts, counts) / np.einsum("ij->i", counts)


def _repartition_by_inputs(df: DataFrame, inputs: Sequence[Column]) -> DataFrame:
    """Repartition ``df`` evenly, keeping rows with equal ``inputs`` adjacent. Skewed keys span several partitions."""
    num_partitions = max(
        df.rdd.getNumPartitions(), 2 * df.sparkSession.sparkContext.defaultParallelism
    )
    keys = {
        "_alike": F.xxhash64(F.lit(SEED), *inputs),
        "_origin": F.spark_partition_id(),
    }
    return (
        df.withColumns(keys)
        .repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions("_alike")
        .drop(*keys)
    )


class _SortedRuns:
    """Rows sorted into runs in which only feature ``along`` varies, ascending. ``values`` has one row per feature.

    Rows are deduplicated, and ``place`` maps each original row to its index among the distinct rows.
    """

    def __init__(self, values: np.ndarray, along: int):
        # Treat missing values as -inf so they always go to the left child.
        values = np.where(np.isnan(values), -np.inf, values)
        order = np.lexsort([values[along], *np.delete(values, along, axis=0)])
        values = values.take(order, axis=1)
        differs = values[:, 1:] != values[:, :-1]
        is_distinct = np.append(True, differs.any(axis=0))
        is_run_start = np.append(True, np.delete(differs, along, axis=0).any(axis=0))[
            is_distinct
        ]
        self.along = along
        self.rows = np.ascontiguousarray(values.T[is_distinct])
        self.starts = np.flatnonzero(is_run_start)
        self.place = np.empty_like(order)
        self.place[order] = np.cumsum(is_distinct) - 1
        # Pack the run ID and value rank into one key, so a single binary search finds a value within a run.
        self.levels, ranks = np.unique(self.rows[:, along], return_inverse=True)
        self.keys = np.cumsum(is_run_start) << 32 | ranks

    def leaves(
        self, feature: np.ndarray, threshold: np.ndarray, child: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse a tree and return the sorted rows' leaves, run-length encoded as leaf indices and row counts."""
        (num_rows, num_features), feature, child = (
            self.rows.shape,
            feature.astype(np.intp),
            child.astype(np.intp),
        )
        run_split_nodes = np.flatnonzero(feature == self.along)
        threshold_rank = np.zeros_like(feature)
        threshold_rank[run_split_nodes] = self.levels.searchsorted(
            threshold[run_split_nodes], "right"
        )
        start = self.starts
        node = np.zeros_like(self.starts)
        leaf_keys = []
        last_row = np.empty(num_rows, np.intp)
        last_row[start] = np.append(start[1:], num_rows) - 1
        while len(node):
            split_feature = feature.take(node)
            if len(at_leaf := (split_feature < 0).nonzero()[0]):
                leaf_keys.append(start.take(at_leaf) << 32 | node.take(at_leaf))
                active = (split_feature >= 0).nonzero()[0]
                start = start.take(active)
                node = node.take(active)
                split_feature = split_feature.take(active)
            is_above = self.rows.take(
                start * num_features + split_feature
            ) > threshold.take(node)
            below = ((split_feature == self.along) & ~is_above).nonzero()[0]
            first_row = start.take(below)
            search_keys = self.keys.take(first_row) >> 32 << 32 | threshold_rank.take(
                node.take(below)
            )
            node = child.take(node) + is_above
            if len(
                split_runs := (
                    self.keys.take(last_row.take(first_row)) >= search_keys
                ).nonzero()[0]
            ):
                first_row = first_row.take(split_runs)
                split_pos = self.keys.searchsorted(search_keys.take(split_runs))
                last_row[split_pos], last_row[first_row] = (
                    last_row.take(first_row),
                    split_pos - 1,
                )
                start = np.concatenate([start, split_pos])
                node = np.concatenate([node, node.take(below.take(split_runs)) + 1])
        leaf_keys = np.sort(np.concatenate(leaf_keys))
        return leaf_keys & 0xFFFFFFFF, np.diff(leaf_keys >> 32, append=num_rows)


def _mean_class_probabilities(
    values: np.ndarray, along: int, trees: Sequence[tuple]
) -> np.ndarray:
    """Return the class probabilities for each sample (column) of ``values``, averaged over the trees.

    Each tree adds only the probability deltas between consecutive leaves, which avoids per-row work. Probabilities
    are stored in single precision, so their deltas can be summed in double precision without rounding error.
    """
    runs = _SortedRuns(values, along)
    num_classes = len(trees[0][-1]) // len(trees[0][0])
    deltas = np.zeros((num_classes, len(runs.rows)))
    for feature, threshold, child, probabilities in trees:
        leaves, sizes = runs.leaves(feature, threshold, child)
        starts = np.cumsum(sizes) - sizes
        for label in range(num_classes):
            np.add.at(
                deltas[label],
                starts,
                np.diff(
                    probabilities.take(leaves * num_classes + label).astype(float),
                    prepend=0,
                ),
            )
    return deltas.cumsum(axis=1).T[runs.place] / len(trees)
