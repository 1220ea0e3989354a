"""Exact k-nearest-neighbour search by Euclidean distance, without a cross join.

A k-d tree partitions the space into regions with roughly equal row counts, and both tables are shuffled by region.
Each query first searches its own region, which gives an upper bound on the distance to its neighbours. It then
searches only the other regions within that radius. Each task applies the same two steps to smaller subregions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from casemill.ml import regions
from casemill.ml.blocks import as_matrix, row_blocks, squared_distances
from casemill.operators.joins import compare_group_counts
from casemill.operators.ranking import top_k
from casemill.operators.sampling import SEED
from casemill.scratch import checkpoint, columnar_checkpoint
from casemill.session import get_shuffle_partitions

MAX_REGIONS = 2**15
SAMPLE_PER_REGION = 32
ROWS_PER_REGION = 200_000
ROWS_PER_TASK = 400_000
ROWS_PER_SUBREGION = 96

_AXIS = "axis_"
_FOUND = (
    "_query bigint, is_first boolean, reach double, elsewhere array<int>, distance array<double>, id array<bigint>, "
    "label array<bigint>"
)


def nearest_neighbours(
    train_df: DataFrame,
    queries: DataFrame,
    inputs: Sequence[str],
    key: str,
    label: str,
    k: int,
) -> DataFrame:
    """Add ``neighbours`` to each query: the squared ``distance``, ``id`` and ``label`` of its k nearest training rows.

    Neighbours are sorted nearest first, and ties are broken arbitrarily. ``inputs`` must be non-null, and ``key``
    and ``label`` must be integer columns.
    """
    # Spark sorts and joins scalar columns far faster than arrays, so use one column per coordinate and a query ID.
    coords = [
        F.col(name).cast("double").alias(f"{_AXIS}{axis}")
        for axis, name in enumerate(inputs)
    ]
    points = train_df.select(
        *coords,
        F.col(key).cast("bigint").alias("id"),
        F.col(label).cast("bigint").alias("label"),
    )
    # Rows with identical coordinates are interchangeable, so keep at most k per point.
    candidates = checkpoint(
        top_k(points, k, ["id"], _coordinate_columns(points)).drop("position")
    )
    tree = _partition_space(candidates, k)
    candidates = columnar_checkpoint(_with_region(candidates, tree))
    indexed_df = columnar_checkpoint(
        queries.withColumn("_query", F.monotonically_increasing_id())
    )
    query_points = _with_region(indexed_df.select("_query", *coords), tree).withColumn(
        "reach", F.lit(float("inf"))
    )

    first_pass = checkpoint(
        _search_regions(candidates, columnar_checkpoint(query_points), k, tree)
    )
    probes = first_pass.select(
        "_query",
        *_coordinate_columns(points),
        F.explode("elsewhere").alias("region"),
        "reach",
    )
    second_pass = _search_regions(candidates, probes, k, regions.SINGLE_REGION)
    matches = F.arrays_zip("distance", "id", "label")
    other_results = (
        first_pass.filter("NOT is_first")
        .unionByName(second_pass)
        .filter(F.size("id") > 0)
    )
    extra_matches = other_results.groupBy("_query").agg(
        F.flatten(F.collect_list(matches)).alias("further")
    )
    k_nearest = F.slice(
        F.sort_array(F.concat(matches, F.coalesce("further", F.array()))), 1, k
    ).alias("neighbours")
    knn_df = (
        first_pass.filter("is_first")
        .join(extra_matches.hint("merge"), "_query", "left")
        .select("_query", k_nearest)
    )
    return indexed_df.join(knn_df.hint("merge"), "_query", "left").drop("_query")


def knn_classify(
    train_df: DataFrame,
    queries: DataFrame,
    inputs: Sequence[str],
    key: str,
    label: str,
    k: int = 15,
) -> DataFrame:
    """Run :func:`nearest_neighbours` and add ``predicted`` by majority vote. Ties go to the smallest label."""
    labels = F.col("neighbours.label")

    def vote_sort_key(candidate: Column) -> Column:
        return F.struct(
            F.size(F.array_remove(labels, candidate)).alias("votes_against"),
            candidate.alias("label"),
        )

    majority = F.array_min(F.transform(F.array_distinct(labels), vote_sort_key))
    return nearest_neighbours(train_df, queries, inputs, key, label, k).withColumn(
        "predicted", majority["label"]
    )


def _coordinate_columns(rows: DataFrame | pa.RecordBatch | pa.Table) -> list[str]:
    return [name for name in rows.schema.names if name.startswith(_AXIS)]


def _to_point_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.ascontiguousarray(as_matrix(batch, _coordinate_columns(batch)))


def _partition_space(candidates: DataFrame, k: int) -> regions.KdTree:
    """Build a k-d tree from a bounded sample. Each region holds at least k candidates, if there are that many."""
    spark = candidates.sparkSession
    num_candidates = candidates.count()
    target_regions = min(
        MAX_REGIONS,
        max(2 * get_shuffle_partitions(spark), num_candidates // ROWS_PER_REGION),
    )
    samples_per_region = max(SAMPLE_PER_REGION, k)
    fraction = min(
        1.0, 1.5 * target_regions * samples_per_region / max(num_candidates, 1)
    )
    sample = (
        candidates.sample(fraction=fraction, seed=SEED)
        .select(*_coordinate_columns(candidates))
        .toArrow()
    )
    return regions.build_kd_tree(
        np.unique(_to_point_matrix(sample), axis=0), samples_per_region
    )


def _with_region(df: DataFrame, tree: regions.KdTree) -> DataFrame:
    def append_region_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region_ids = np.zeros(batch.num_rows, dtype=np.int32)
            for region, indices in regions.assign_regions(
                tree, _to_point_matrix(batch)
            ):
                region_ids[indices] = region
            yield batch.append_column("region", pa.array(region_ids))

    return df.mapInArrow(append_region_ids, df.withColumn("region", F.lit(0)).schema)


def _group_by_task(
    queries: DataFrame, candidates: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Split both tables into bounded groups that pair each query with each candidate in its region exactly once.

    Skewed regions are salted: queries and candidates are each hashed into buckets, and every pair of buckets forms
    a group. The per-region counts are safe to broadcast because ``MAX_REGIONS`` bounds the number of regions.
    """
    region_counts = compare_group_counts(queries, candidates, ["region"]).filter(
        "left_rows > 0"
    )
    num_buckets = [
        F.greatest(F.ceil(F.col(name) / ROWS_PER_TASK), F.lit(1))
        for name in ("left_rows", "right_rows")
    ]

    def salt_and_group(df: DataFrame, side: int, hash_col: str) -> GroupedData:
        return (
            df.join(F.broadcast(region_counts), "region")
            .withColumn(f"part_{side}", F.pmod(F.xxhash64(hash_col), num_buckets[side]))
            .withColumn(
                f"part_{1 - side}",
                F.explode(F.sequence(F.lit(0), num_buckets[1 - side] - 1)),
            )
            .drop("left_rows", "right_rows")
            .groupBy("region", "part_0", "part_1")
        )

    return salt_and_group(queries, 0, "_query"), salt_and_group(candidates, 1, "id")


def _search_regions(
    candidates: DataFrame, queries: DataFrame, k: int, tree: regions.KdTree
) -> DataFrame:
    """Find each query's nearest candidates in its ``region``, within the squared search radius ``reach``.

    The regions of ``tree`` to search next are returned in ``elsewhere``. Only a region's first candidate bucket
    (``is_first``) lists them, so that no region is searched twice.
    """

    def search_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table, points = candidate_table.sort_by("id"), _to_point_matrix(
            query_table
        )
        reach = query_table["reach"].to_numpy().copy()
        distances, indices = _find_k_nearest(
            points, _to_point_matrix(candidate_table), reach, k
        )
        is_match = indices >= 0
        is_later_bucket = np.any(query_table["part_1"])
        flat_values = {
            name: np.asarray(candidate_table[name])[indices[is_match]]
            for name in ("id", "label")
        }
        offsets = pa.array(np.append(0, is_match.sum(axis=1).cumsum()), pa.int32())
        return pa.table(
            {
                **{
                    name: query_table[name]
                    for name in (*_coordinate_columns(query_table), "_query")
                },
                "is_first": np.full(len(points), not is_later_bucket),
                "reach": reach,
                "elsewhere": _regions_to_visit(
                    regions.SINGLE_REGION if is_later_bucket else tree, points, reach
                ),
                "distance": pa.ListArray.from_arrays(offsets, distances[is_match]),
                **{
                    name: pa.ListArray.from_arrays(offsets, values)
                    for name, values in flat_values.items()
                },
            }
        )

    query_groups, candidate_groups = _group_by_task(queries, candidates)
    schema = ", ".join(
        [*(f"{name} double" for name in _coordinate_columns(queries)), _FOUND]
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(search_group, schema)


def _regions_to_visit(
    tree: regions.KdTree, points: np.ndarray, reach: np.ndarray
) -> pa.Array:
    regions_per_point = [[] for _ in points]
    for region, point_indices in regions.find_regions_in_radius(tree, points, reach):
        for point_idx in point_indices.tolist():
            regions_per_point[point_idx].append(region)
    return pa.array(regions_per_point, pa.list_(pa.int32()))


def _find_k_nearest(
    points: np.ndarray, candidates: np.ndarray, reach: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and row indices of each point's k nearest candidates within ``reach``.

    Missing neighbours are padded with index -1. ``reach`` is reduced in place to the k-th squared distance.
    """
    distances = np.repeat(reach[:, None], k, axis=1)
    indices = np.full((len(points), k), -1)
    tree = regions.build_kd_tree(candidates, max(ROWS_PER_SUBREGION, k))
    region_members = dict(regions.assign_regions(tree, candidates))
    for search_pass in (
        (
            regions.assign_regions(tree, points),
            regions.find_regions_in_radius(tree, points, reach),
        )
        if region_members
        else ()
    ):
        for region, point_indices in search_pass:
            for block in row_blocks(len(point_indices), len(region_members[region])):
                batch = point_indices[block]
                members = region_members[region]
                merged_distances = np.hstack(
                    [
                        distances[batch],
                        squared_distances(points[batch], candidates[members]),
                    ]
                )
                merged_indices = np.hstack(
                    [
                        indices[batch],
                        np.broadcast_to(members, (len(batch), len(members))),
                    ]
                )
                k_nearest = np.argpartition(merged_distances, k - 1, axis=1)[:, :k]
                distances[batch] = np.take_along_axis(
                    merged_distances, k_nearest, axis=1
                )
                indices[batch] = np.take_along_axis(merged_indices, k_nearest, axis=1)
                reach[batch] = distances[batch, -1]
    return distances, indices
