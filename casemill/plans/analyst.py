"""The analyst's cleaning rules and feature table, exported as CSV.

Unlike staging, these rules drop only exact duplicates, keep zero-hour resolutions, set invalid resolution times to
null instead of flagging them, and evaluate the SLA only for requests that are known to be closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.cleaning import (
    ends_before_start,
    normalize_missing,
    is_blank,
    null_out_of_range,
)
from casemill.functions.columns import null_as_false
from casemill.functions.dates import calendar_features, day_part
from casemill.functions.sla import sla_ratio_and_flags, sla_met
from casemill.functions.text import ordinal_encode
from casemill.plans.inputs import PRIORITIES, REQUEST_COLUMNS, Inputs, read_input
from casemill.plans.marts import (
    join_dimensions,
    select_feature_columns,
    read_dimensions,
)
from casemill.plans.registry import job
from casemill.plans.staging import HOURS_IN_A_YEAR, UNKNOWN_AGE, typed_fields
from casemill.reporting import report
from casemill.scratch import checkpoint
from casemill.sources.store import Store

CLEANED_TABLE = "exports.service_requests_clean"
ENGINEERED_FEATURES_TABLE = "exports.service_requests_features"

CLEANED_COLUMNS = (*REQUEST_COLUMNS, "target_resolution_hours", "sla_met")
CLOSED_STATUSES = ("Resolved", "Reopened")


def _repair_invalid_values(typed: DataFrame) -> DataFrame:
    return typed.withColumns(
        {
            "resolved_at": F.when(
                ~null_as_false(ends_before_start("submitted_at", "resolved_at")),
                F.col("resolved_at"),
            ),
            "resolution_hours": null_out_of_range(
                "resolution_hours", 0, HOURS_IN_A_YEAR
            ),
            "citizen_age_band": normalize_missing(
                "citizen_age_band", [""], UNKNOWN_AGE
            ),
        }
    )


def _with_sla_outcome(repaired: DataFrame, services: dict[str, DataFrame]) -> DataFrame:
    sla_outcome = sla_met(
        F.col("status").isin(*CLOSED_STATUSES),
        "resolution_hours",
        "target_resolution_hours",
    )
    return (
        join_dimensions(repaired, services)
        .withColumn("sla_met", sla_outcome)
        .select(*CLEANED_COLUMNS)
    )


def load_repaired_requests(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Load the extract's twelve columns, deduplicated and cleaned, for analyses that do not need the SLA outcome."""
    return _repair_invalid_values(
        read_input(spark, data_dir, "service_requests")
        .distinct()
        .withColumns(typed_fields())
    )


def load_cleaned_requests(
    spark: SparkSession, data_dir: Inputs, *dimensions: str
) -> DataFrame:
    """Return :func:`load_repaired_requests` with the SLA target and outcome, joined to the named dimensions."""
    cleaned = _with_sla_outcome(
        load_repaired_requests(spark, data_dir),
        read_dimensions(spark, data_dir, "services"),
    )
    return join_dimensions(cleaned, read_dimensions(spark, data_dir, *dimensions))


@job
def clean_requests(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Clean the extract, add the SLA outcome, report cleaning metrics, export to CSV and return the exported data."""
    raw = read_input(spark, data_dir, "service_requests")
    parsed_columns = (
        "submitted_at",
        "resolved_at",
        "resolution_hours",
        "satisfaction_score",
    )
    typed = checkpoint(
        raw.distinct().withColumns(
            {f"had_{name}": ~is_blank(name) for name in parsed_columns} | typed_fields()
        )
    )
    cleaning_metrics = typed.agg(
        F.count("*").alias("rows"),
        (raw.count() - F.count("*")).alias("duplicates_removed"),
        *[
            F.count_if(F.col(f"had_{name}") & F.isnull(name)).alias(f"{name}_unparsed")
            for name in parsed_columns
        ],
        F.count_if(ends_before_start("submitted_at", "resolved_at")).alias(
            "resolved_at_nulled"
        ),
        F.count_if(~F.col("resolution_hours").between(0, HOURS_IN_A_YEAR)).alias(
            "resolution_hours_nulled"
        ),
    )
    report("clean_requests", **cleaning_metrics.first().asDict())
    cleaned = _with_sla_outcome(
        _repair_invalid_values(typed), read_dimensions(spark, data_dir, "services")
    )
    return (store or Store(spark)).export_csv(CLEANED_TABLE, cleaned)


@job
def engineer_features(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Add calendar features, flags, district attributes and the SLA ratio to the cleaned rows, and export to CSV."""
    derived = calendar_features("submitted_at", "submitted") | {
        "priority_rank": ordinal_encode("priority", PRIORITIES)
    }
    features = (
        select_feature_columns(
            load_cleaned_requests(spark, data_dir, "channels", "districts").withColumns(
                derived
            )
        )
        .withColumn("day_part", day_part("submitted_hour"))
        .withColumns(sla_ratio_and_flags("resolution_hours", "target_resolution_hours"))
    )
    return (store or Store(spark)).export_csv(ENGINEERED_FEATURES_TABLE, features)
