"""Deterministic samples, train/test splits and folds of exact sizes.

Rows are ranked by a seeded hash of their key. The hash thresholds at the target ranks are found by iteratively
refining histograms, after which each row is assigned by a simple comparison. No sort is needed, and the result is
independent of row order and file layout. Distinct integer keys have distinct hashes; other keys tie only when their
64-bit hashes collide.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
MAX_CLASSES = 100

# Number of low hash bits that each successive histogram ignores. A pass divides a range into at most 4096 buckets.
BUCKET_SHIFTS = (52, 40, 28, 16, 4, 0)
NUM_BUCKETS = 4096


@dataclass
class _RankSearch:
    """State of the search for the hash with the given ``rank`` among a class's hashes from ``low`` to ``high``."""

    label: Hashable
    rank: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def narrow(self, histogram: Sequence[tuple[int, int]], shift: int) -> bool:
        """Narrow the range to the bucket that contains the target hash.

        Return True if the target is the largest hash in that bucket, in which case ``high`` is the final threshold.
        """
        for bucket, size in histogram:
            if self.low <= bucket << shift <= self.high:
                if size >= self.rank:
                    self.low, self.high = bucket << shift, ((bucket + 1) << shift) - 1
                    return size == self.rank
                self.rank -= size
        raise RuntimeError("the table changed while lots were being drawn")


def _collect_histograms(
    hashes: DataFrame, shift: int, num_ranges: int
) -> dict[Hashable, list[tuple[int, int]]]:
    """Collect the ``(bucket, row count)`` pairs of each class, in ascending bucket order."""
    rows = (
        hashes.groupBy("label", F.shiftright("lot", shift))
        .count()
        .take(MAX_CLASSES * NUM_BUCKETS * num_ranges + 1)
    )
    histograms: dict[Hashable, list[tuple[int, int]]] = {}
    for label, bucket, size in sorted(rows):
        histograms.setdefault(label, []).append((bucket, size))
    if len(histograms) > MAX_CLASSES:
        raise ValueError(f"cannot stratify by more than {MAX_CLASSES} classes")
    return histograms


def _stratified_rank_bucket(
    df: DataFrame,
    key: str,
    label: Column,
    cutoff_fn: Callable[[int], Sequence[int]],
    seed: int,
) -> Column:
    """Return the number of cutoffs that each row's hash rank exceeds within its class; null if the label is null.

    ``cutoff_fn`` maps the size of a class to cutoff ranks between 1 and that size.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    hashes = df.select(label.alias("label"), key_hash.alias("lot")).filter(
        F.isnotnull("label")
    )
    histograms = _collect_histograms(hashes, BUCKET_SHIFTS[0], 1)
    searches = {
        value: [
            _RankSearch(value, rank)
            for rank in cutoff_fn(sum(size for _, size in histogram))
        ]
        for value, histogram in histograms.items()
    }
    pending = [
        search for class_searches in searches.values() for search in class_searches
    ]
    for shift in BUCKET_SHIFTS:
        if pending and shift != BUCKET_SHIFTS[0]:
            in_range = reduce(
                operator.or_,
                [F.col("lot").between(search.low, search.high) for search in pending],
            )
            histograms = _collect_histograms(
                hashes.filter(in_range), shift, len(pending)
            )
        pending = [
            search
            for search in pending
            if not search.narrow(histograms[search.label], shift)
        ]

    bucket_exprs = [
        F.when(
            label == value,
            sum((key_hash > search.high).cast("int") for search in class_searches),
        )
        for value, class_searches in searches.items()
    ]
    return F.coalesce(*bucket_exprs, F.lit(None).cast("int"))


def sample_condition(df: DataFrame, key: str, size: int, seed: int = SEED) -> Column:
    """Return a predicate on ``key`` that matches exactly ``size`` rows of ``df``, or all rows if it has fewer."""
    if size <= 0:
        raise ValueError("the sample size must be positive")
    return (
        _stratified_rank_bucket(
            df, key, F.lit(0), lambda num_rows: [min(size, num_rows)], seed
        )
        == 0
    )


def sample_rows(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement from a table with one row per ``key``."""
    return df.filter(sample_condition(df, key, size, seed))


def stratified_sample(
    df: DataFrame, key: str, stratify: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample about ``size`` rows, taking the same fraction of each class, rounded down but at least one row."""
    if size <= 0:
        raise ValueError("the sample size must be positive")
    labelled = df.filter(F.isnotnull(stratify))
    total = labelled.count()
    if total <= size:
        return labelled
    return labelled.filter(
        _stratified_rank_bucket(
            df,
            key,
            F.col(stratify),
            lambda num_rows: [max(num_rows * size // total, 1)],
            seed,
        )
        == 0
    )


def train_test_split(
    df: DataFrame,
    key: str,
    stratify: str | None = None,
    test_fraction: float = 0.25,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' for ``test_fraction`` of each class, rounded up, and 'train' for the rest.

    Rows with a null class are marked 'unlabelled'.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("the test share must lie strictly between 0 and 1")
    label = F.col(stratify) if stratify else F.lit(0)
    bucket = _stratified_rank_bucket(
        df, key, label, lambda num_rows: [math.ceil(num_rows * test_fraction)], seed
    )
    return df.withColumn(
        "split",
        F.when(bucket == 0, "test").when(bucket == 1, "train").otherwise("unlabelled"),
    )


def assign_folds(
    df: DataFrame, key: str, stratify: str, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based stratified ``fold`` column, such that each class's counts differ by at most 1 between folds."""
    if num_folds < 2:
        raise ValueError("there must be at least two folds")

    def fold_cutoffs(num_rows: int) -> list[int]:
        return [
            (num_rows * fold + num_folds - 1) // num_folds
            for fold in range(1, num_folds)
        ]

    return df.withColumn(
        "fold",
        _stratified_rank_bucket(df, key, F.col(stratify), fold_cutoffs, seed) + 1,
    )
