"""Type 2 slowly changing dimension (SCD2) history and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.columns import null_as_false
from casemill.operators.joins import lookup_join
from casemill.scratch import checkpoint


def scd2_snapshot(
    history: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    captured_at: str = "captured_at",
) -> DataFrame:
    """Merge full snapshots of a dimension into its SCD2 history of ``[valid_from, valid_to)`` versions.

    A new or returning key opens a version, a change in a ``tracked`` column closes one and opens the next, and a
    key missing from a snapshot has its version closed. Snapshots at or before the history's latest change are
    ignored, so the merge is idempotent. All snapshots are merged in one pass; keys must be unique within each.
    """
    if history is None:
        snapshot_ts = F.col(captured_at)
        history = snapshots.select(
            key,
            snapshot_ts.alias("valid_from"),
            snapshot_ts.alias("valid_to"),
            *tracked,
        ).limit(0)
    watermark = history.agg(F.max(F.greatest("valid_from", "valid_to"))).scalar()
    new_rows = snapshots.filter(
        ~null_as_false(F.col(captured_at) <= watermark)
    ).withColumnRenamed(captured_at, "valid_from")

    # A snapshot row is valid until the next snapshot, and an open version until the first new snapshot.
    # The timeline has one row per snapshot regardless of dimension size, so the unpartitioned window is safe.
    timestamps = new_rows.select("valid_from").distinct()
    timeline = checkpoint(
        timestamps.withColumn(
            "valid_to", F.lead("valid_from").over(Window.orderBy("valid_from"))
        )
    )
    first_snapshot_ts = timeline.agg(F.min("valid_from")).scalar()
    open_versions = history.filter(F.isnull("valid_to")).withColumn(
        "valid_to", first_snapshot_ts
    )
    intervals = open_versions.unionByName(
        lookup_join(new_rows, timeline, "valid_from").select(*history.columns)
    )
    return history.filter(F.isnotnull("valid_to")).unionByName(
        _merge_unchanged(intervals, key, tracked)
    )


def _merge_unchanged(
    intervals: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Merge each key's adjacent intervals that have identical tracked values into a single version."""
    window = Window.partitionBy(key).orderBy("valid_from")
    values = F.struct(*tracked)
    valid_from = F.col("valid_from")
    is_unchanged = (F.lag("valid_to").over(window) == valid_from) & (
        F.lag(values).over(window) == values
    )
    is_duplicate = F.lag(valid_from).over(window) == valid_from
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"a capture repeats {key} "), F.col(key).cast("string"))
    )
    return (
        intervals.withColumn(
            "_opens",
            F.when(is_duplicate, duplicate_error).when(
                ~null_as_false(is_unchanged), valid_from
            ),
        )
        .withColumn("_version", F.max("_opens").over(window))
        .groupBy(key, "_version", *tracked)
        .agg(F.max_by("valid_to", "valid_from").alias("valid_to"))
        .withColumnRenamed("_version", "valid_from")
    )


def as_of_join(
    facts: DataFrame, history: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Join each fact to the attributes of the version valid at ``timestamp_col``, or to nulls if there is none.

    A key's first version also covers all earlier times, since the history starts later than the facts. Each key's
    versions are collected into one array, bounded by the number of snapshots, so the join never duplicates a fact.
    """
    attributes = [
        name for name in history.columns if name not in (key, "valid_from", "valid_to")
    ]
    sorted_versions = F.sort_array(
        F.collect_list(F.struct("valid_from", "valid_to", *attributes))
    )
    versions = history.groupBy(key).agg(sorted_versions.alias("_versions"))
    ts = F.col(timestamp_col)

    def is_valid_version(version, index):
        return (
            ts.isNotNull()
            & ((index == 0) | (version.valid_from <= ts))
            & ~null_as_false(version.valid_to <= ts)
        )

    joined_df = lookup_join(facts, versions, key).withColumn(
        "_valid", F.get(F.filter("_versions", is_valid_version), 0)
    )
    return joined_df.select(
        *facts.columns, *[F.col("_valid")[name].alias(name) for name in attributes]
    )
