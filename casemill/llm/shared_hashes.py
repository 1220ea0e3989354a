"""Find hashes that occur in multiple documents, for tables with many hashes per row.

Each row has an integer ``id``, ``hashes`` as packed 64-bit integers and, optionally, their positions in ``places`` as
packed 32-bit integers. Most hashes in a corpus occur once, and exploding them into Spark rows would cost far more than
computing them. Instead, consecutive rows are grouped into blocks and pre-aggregated per block. The partial counts are
shuffled by hash bucket and merged, and the totals for shared hashes are regrouped by block. This limits skew: a hash
present in every document sends its bucket one record per block rather than one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.llm.batches import (
    map_batches,
    map_key_batches,
    pack_binary_column,
    unpack_binary_column,
)
from casemill.llm.hashing import distinct
from casemill.session import get_shuffle_partitions

# Target number of hashes per block and per bucket, which bounds the size of the in-memory arrays.
_BLOCK_HASHES = 1 << 18
_BUCKET_HASHES = 1 << 18
_TALLY = np.dtype(
    [
        ("hash", "i8"),
        ("place", "i4"),
        ("first", "i8"),
        ("holders", "i8"),
        ("is_shared", "?"),
    ]
)


class SharedHashes(NamedTuple):
    """A table's occurrences of shared hashes. ``row`` is the row index and ``at`` the index into the flattened hashes.

    ``first`` is the smallest id containing the hash, ``place`` is the hash's lowest position in that document, and
    ``holders`` is the number of rows containing it.
    """

    row: np.ndarray
    at: np.ndarray
    first: np.ndarray
    place: np.ndarray
    holders: np.ndarray


def map_into_blocks(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply :func:`map_batches` and add a ``block`` id. Block ids depend on row order, so checkpoint the result."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in filter(len, function(batches)):
            _, sizes = unpack_binary_column(batch["hashes"], np.int64)
            yield batch.append_column(
                "block", pa.array((offset + sizes.cumsum() - sizes) // _BLOCK_HASHES)
            )
            offset += sizes.sum()

    blocks_df = map_batches(df, assign_blocks, f"{schema}, block long")
    return blocks_df.withColumn(
        "block", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")
    )


def count_shared_hashes(rows: DataFrame) -> DataFrame:
    """Return the global counts (``tallies``) of the shared hashes in each ``block`` of the checkpointed ``rows``."""
    num_hashes = rows.agg(F.zeroifnull(F.sum(F.octet_length("hashes")))).first()[0] // 8
    num_buckets = max(
        get_shuffle_partitions(rows.sparkSession), -(-num_hashes // _BUCKET_HASHES)
    )

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in _group_consecutive_blocks(batches):
            tallies = _count_hashes(table)
            hash_buckets = tallies["hash"] % num_buckets
            bucket_ids, sizes = np.unique(hash_buckets, return_counts=True)
            packed = pack_binary_column(tallies.take(hash_buckets.argsort()), sizes)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "block": np.full(len(bucket_ids), block),
                    "tallies": packed,
                }
            )

    def merge_partial_counts(table: pa.Table) -> Iterator[pa.RecordBatch]:
        tallies, sizes = unpack_binary_column(table["tallies"], _TALLY)
        totals, group_ids = _merge_hash_counts(tallies)
        shared_idx = np.flatnonzero(totals["is_shared"][group_ids])
        sizes = np.diff(shared_idx.searchsorted(sizes.cumsum()), prepend=0)
        columns = {
            "block": table["block"].to_numpy(),
            "tallies": pack_binary_column(totals.take(group_ids[shared_idx]), sizes),
        }
        yield pa.record_batch(columns).filter(sizes > 0)

    projected_df = rows.select(
        *(name for name in ("block", "id", "hashes", "places") if name in rows.columns)
    )
    partial_counts_df = map_batches(
        projected_df, count_per_block, "bucket long, block long, tallies binary"
    )
    return map_key_batches(
        partial_counts_df, "bucket", merge_partial_counts, "block long, tallies binary"
    )


def map_shared_hashes(
    rows: DataFrame,
    tallies: DataFrame,
    function: Callable[[pa.Table, SharedHashes], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to batches of complete blocks of ``rows``, using counts from :func:`count_shared_hashes`."""

    def process_blocks(combined: pa.Table) -> Iterator[pa.RecordBatch]:
        shared_counts, _ = unpack_binary_column(combined["tallies"].drop_null(), _TALLY)
        if not len(shared_counts):
            return
        table = combined.drop_columns(["block", "tallies"]).filter(
            combined["tallies"].is_null()
        )
        hashes, sizes = unpack_binary_column(table["hashes"], np.int64)
        lookup_idx = (
            pc.index_in(hashes, pa.array(shared_counts["hash"]))
            .fill_null(-1)
            .to_numpy()
        )
        hash_idx = np.flatnonzero(lookup_idx >= 0)
        row_idx = np.arange(len(sizes)).repeat(sizes)[hash_idx]
        matches = shared_counts.take(lookup_idx[hash_idx])
        yield from function(
            table,
            SharedHashes(
                row_idx,
                hash_idx,
                matches["first"],
                matches["place"],
                matches["holders"],
            ),
        ).to_batches()

    return map_key_batches(
        rows.unionByName(tallies, allowMissingColumns=True),
        "block",
        process_blocks,
        schema,
    )


def _group_consecutive_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Group consecutive rows by block. A block split across several groups just produces more partial counts."""

    def split_by_block() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    for block, block_batches in groupby(
        split_by_block(), lambda chunk: chunk["block"][0].as_py()
    ):
        yield block, pa.Table.from_batches(block_batches)


def _count_hashes(table: pa.Table) -> np.ndarray:
    """Return one count record per distinct hash in ``table``."""
    hashes, sizes = unpack_binary_column(table["hashes"], np.int64)
    occurrences = np.zeros(len(hashes), _TALLY)
    occurrences["hash"], occurrences["first"] = hashes, table["id"].to_numpy().repeat(
        sizes
    )
    if "places" in table.column_names:
        occurrences["place"], _ = unpack_binary_column(table["places"], np.int32)
    tallies, group_ids = _merge_hash_counts(occurrences)
    tallies["holders"] = np.bincount(
        distinct(group_ids << 32 | np.arange(len(sizes)).repeat(sizes)) >> 32
    )
    return tallies


def _merge_hash_counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge count records by hash. Return the merged records and each input record's index into them."""
    order = tallies["hash"].argsort()
    sorted_tallies = tallies.take(order)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = sorted_tallies["hash"][1:] != sorted_tallies["hash"][:-1]
    group_ids = np.empty_like(order)
    group_ids[order] = sorted_group_ids = is_group_start.cumsum() - 1
    totals = sorted_tallies.compress(is_group_start)
    duplicates = sorted_tallies.compress(~is_group_start)
    merge_idx = sorted_group_ids[~is_group_start]
    min_ids, min_positions, row_counts = (
        totals[name].copy() for name in ("first", "place", "holders")
    )
    totals["is_shared"][
        merge_idx[duplicates["is_shared"] | (duplicates["first"] != min_ids[merge_idx])]
    ] = True
    np.minimum.at(min_ids, merge_idx, duplicates["first"].copy())
    np.add.at(row_counts, merge_idx, duplicates["holders"].copy())
    min_positions[min_ids != totals["first"]] = np.iinfo(np.int32).max
    has_min_id = duplicates["first"] == min_ids[merge_idx]
    np.minimum.at(min_positions, merge_idx[has_min_id], duplicates["place"][has_min_id])
    totals["first"], totals["place"], totals["holders"] = (
        min_ids,
        min_positions,
        row_counts,
    )
    return totals, group_ids
