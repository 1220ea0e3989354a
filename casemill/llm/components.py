"""Connected components using union-find within partitions and pointer jumping across partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.llm.batches import map_batches
from casemill.llm.tables import broadcast_if_small, stored

EDGE_SCHEMA = "node bigint, root bigint"
_MAX_BUFFERED_EDGES = 1 << 20


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of the ``left``-``right`` edges and their roots (each component's smallest node)."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = node_indices.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[parent] != nodes
    return nodes[is_child], nodes[parent[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of an ``EDGE_SCHEMA`` table to its ``root``, the smallest node in its component.

    Each iteration reduces every partition's edges to star graphs and then points each node at its root's root, so a
    chain of length n converges in about log(n) iterations. Edges are partitioned by their larger endpoint rather than
    by root, which avoids skew by spreading a large component across all tasks.
    """
    while True:
        partitioned = (
            edges.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        forest = stored(map_batches(partitioned, _reduce_to_stars, EDGE_SCHEMA))
        shortcuts = stored(_find_shortcuts(forest))
        if shortcuts.isEmpty():
            return forest
        joined = forest.join(broadcast_if_small(shortcuts), "root", "left")
        edges = joined.select("node", F.coalesce("higher", "root").alias("root"))


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_stars(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        return pa.record_batch(list(union_find(*endpoints)), names=["node", "root"])

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _MAX_BUFFERED_EDGES:
            yield build_stars(buffered)
            buffered = []
    if buffered:
        yield build_stars(buffered)


def _find_shortcuts(forest: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots or are both child and ``root``, with their smallest root as ``higher``."""
    grouped = forest.selectExpr(
        "stack(2, node, root, root, NULL) AS (root, higher)"
    ).groupBy("root")
    node_stats = grouped.agg(
        F.min("higher").alias("higher"), F.count("*").alias("mentions")
    )
    return node_stats.filter("higher IS NOT NULL AND mentions > 1").drop("mentions")
