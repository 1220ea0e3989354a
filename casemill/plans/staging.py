"""Staging rules for the warehouse: one typed row per request, with data quality issues flagged rather than hidden.

Nearly every job depends on this module. Building the column expressions takes hundreds of JVM calls, so they are
memoized. No data is cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill import files
from casemill.functions.cleaning import (
    ends_before_start,
    normalize_missing,
    normalize_category,
    out_of_range,
)
from casemill.functions.parsing import (
    parse_decimal,
    parse_iso_timestamp,
    parse_mixed_timestamp,
)
from casemill.operators.ordering import ascending_nulls_last
from casemill.operators.ranking import dedupe_by_key
from casemill.plans.inputs import REQUEST_COLUMNS, Inputs, StagedInputs, read_input
from casemill.plans.registry import job
from casemill.sources.keyed_table import UpsertResult, KeyedTable
from casemill.sources.store import Store

STAGED = "staging.stg_service_requests"
STAGED_COLUMNS = (
    "request_id",
    "submitted_at",
    "resolved_at",
    "service_id",
    "channel_id",
    "district_id",
    "department_id",
    "priority",
    "status",
    "resolution_hours",
    "satisfaction_score",
    "citizen_age_band",
    "has_invalid_duration",
    "has_impossible_timestamps",
)

# The extract's numeric priority code, the maximum valid duration, and the placeholder for a missing age band.
PRIORITY_CODES = {"2": "Medium"}
HOURS_IN_A_YEAR = 8760
UNKNOWN_AGE = "Unknown"


@cache
def typed_fields() -> dict[str, Column]:
    """Return the expressions that parse the extract's string columns, shared by all cleaning policies."""
    return {
        "submitted_at": parse_mixed_timestamp("submitted_at"),
        "resolved_at": parse_iso_timestamp("resolved_at"),
        "resolution_hours": parse_decimal("resolution_hours"),
        "satisfaction_score": parse_decimal("satisfaction_score"),
        "priority": normalize_category("priority", PRIORITY_CODES),
    }


def is_invalid_duration(hours: Column) -> Column:
    """Return whether the duration is non-positive or exceeds a year, or null if ``hours`` is null."""
    return out_of_range(hours, 0, HOURS_IN_A_YEAR, inclusive="high")


@cache
def repairs() -> dict[str, Column]:
    """Return the expressions for cleaned values and audit flags, to be applied after :func:`typed_fields`."""
    hours = F.col("resolution_hours")
    return {
        "resolution_hours": F.when(~is_invalid_duration(hours), hours),
        "citizen_age_band": normalize_missing(
            F.trim("citizen_age_band"), ["", UNKNOWN_AGE]
        ),
        "has_invalid_duration": is_invalid_duration(hours),
        "has_impossible_timestamps": ends_before_start("submitted_at", "resolved_at"),
    }


def clean_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse, clean and flag raw rows, passing through the ``keep`` columns. Stateless, so it also works on streams."""
    return (
        raw.withColumns(typed_fields())
        .withColumns(repairs())
        .select(*STAGED_COLUMNS, *keep)
    )


@cache
def preference_keys() -> list[Column]:
    """Return the keys that rank duplicates of a request: rows with a submission time first, then earliest resolved.

    The remaining columns are tie-breakers, so deduplication never depends on arrival order. They also prevent column
    pruning, which lets all branches of a query that read the staged rows reuse one shuffle.
    """
    tie_breakers = [
        name for name in REQUEST_COLUMNS if name not in ("request_id", "resolved_at")
    ]
    flags = ["has_invalid_duration", "has_impossible_timestamps"]
    return [
        F.isnull("submitted_at"),
        *map(F.col, ["resolved_at", *tie_breakers, *flags]),
    ]


@cache
def copy_preference() -> list[Column]:
    """Return :func:`preference_keys` as ascending, nulls-last sort expressions."""
    return ascending_nulls_last(preference_keys())


def stage(raw: DataFrame) -> DataFrame:
    """Clean the raw rows and deduplicate them by request ID."""
    return dedupe_by_key(clean_rows(raw), ["request_id"], copy_preference())


def staged_requests(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the staged requests: the stored table for :class:`StagedInputs`, else :func:`stage` on the extract."""
    if isinstance(data_dir, StagedInputs):
        return get_seeded_staged_table(spark, data_dir.folder, data_dir.store).read()
    return stage(read_input(spark, data_dir, "service_requests"))


def get_staged_table(store: Store) -> KeyedTable:
    """Return the keyed table that stores the staged requests and accepts upserts of cleaned rows."""
    return KeyedTable(store, STAGED, "request_id", copy_preference())


def get_seeded_staged_table(
    spark: SparkSession, data_dir: Inputs, store: Store
) -> KeyedTable:
    """Return the staged table after upserting the extract. The upsert is skipped if the same files were loaded last."""
    table = get_staged_table(store)
    _upsert_extract(table, read_input(spark, data_dir, "service_requests"))
    return table


def _upsert_extract(table: KeyedTable, extract_df: DataFrame) -> UpsertResult | None:
    fingerprint = files.fingerprint(extract_df.sparkSession, extract_df.inputFiles())
    return (
        None
        if fingerprint and table.state().source == fingerprint
        else table.upsert(clean_rows(extract_df), fingerprint)
    )


def stage_requests_and_seed_table(
    spark: SparkSession, data_dir: Inputs, store: Store
) -> DataFrame:
    """Return :func:`staged_requests`, seeding the staged table in the same pass if it does not exist yet.

    An existing table may contain incremental deliveries, so it cannot be used in place of the extract.
    """
    table = get_staged_table(store)
    if isinstance(data_dir, StagedInputs) or table.state().version:
        return staged_requests(spark, data_dir)
    extract_df = read_input(spark, data_dir, "service_requests")
    return _upsert_extract(table, extract_df).added.unionByName(
        stage(extract_df.filter(F.isnull("request_id")))
    )


@job
def stage_requests(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Parse, clean and deduplicate the extract, and publish it as the staging view that the marts depend on."""
    return (store or Store(spark)).publish(STAGED, staged_requests(spark, data_dir))
