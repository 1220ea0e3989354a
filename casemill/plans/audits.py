"""Audits of the request extract for late, duplicate, unparseable and missing records."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.parsing import (
    parse_decimal,
    parse_iso_timestamp,
    parse_mixed_timestamp,
)
from casemill.operators.joins import lookup_join
from casemill.operators.projection import audit_coercion_loss
from casemill.plans.analyst import load_cleaned_requests
from casemill.plans.inputs import AS_OF, REQUEST_COLUMNS, Inputs, read_input
from casemill.plans.marts import load_enriched_requests
from casemill.plans.registry import job
from casemill.plans.staging import clean_rows, stage, staged_requests
from casemill.quality import checks
from casemill.quality.inspections import (
    freshness_columns,
    reconcile_counts,
    find_sequence_breaks,
)
from casemill.quality.suite import find_failing_groups
from casemill.reporting import report, collect_value_counts
from casemill.scratch import checkpoint

WARN_AFTER = timedelta(days=30)
ERROR_AFTER = timedelta(days=90)
MIN_AGE_BAND_SHARE = 0.85


@job
def source_freshness(
    spark: SparkSession, data_dir: Inputs, as_of: datetime = AS_OF
) -> DataFrame:
    """Check the freshness of the extract, overall and per channel."""
    channel_latest_df = checkpoint(
        read_input(spark, data_dir, "service_requests")
        .groupBy(F.lit("channel").alias("scope"), "channel_id")
        .agg(F.max(parse_mixed_timestamp("submitted_at")).alias("newest_at"))
    )
    source_latest_df = channel_latest_df.agg(
        F.lit("source").alias("scope"), F.max("newest_at").alias("newest_at")
    )
    combined_df = channel_latest_df.unionByName(
        source_latest_df, allowMissingColumns=True
    )
    freshness_df = combined_df.withColumns(
        freshness_columns("newest_at", as_of, WARN_AFTER, ERROR_AFTER)
    )
    status_counts = collect_value_counts(freshness_df, "status")
    report(
        "source_freshness",
        status="failed" if "error" in status_counts else "ok",
        statuses=status_counts,
    )
    return freshness_df


@job
def parse_loss_audit(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Count the values each parser would silently convert to null, e.g. mixed-format timestamps parsed as ISO only."""
    parsers = [
        ("submitted_at", "iso", parse_iso_timestamp),
        ("submitted_at", "mixed", parse_mixed_timestamp),
        ("resolved_at", "iso", parse_iso_timestamp),
        ("resolution_hours", "decimal", parse_decimal),
        ("satisfaction_score", "decimal", parse_decimal),
    ]
    raw_df = read_input(spark, data_dir, "service_requests")
    return audit_coercion_loss(
        raw_df, [(column, label, parse(column)) for column, label, parse in parsers]
    )


@job
def duplicate_requests(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find duplicate request ids and classify their rows as identical, differing only in format, or conflicting.

    Duplicates are detected from the id column alone, so only the few affected rows are compared on all columns.
    """
    raw_df = read_input(spark, data_dir, "service_requests")
    duplicate_ids_df = (
        raw_df.groupBy("request_id").count().filter("count > 1").select("request_id")
    )
    raw_versions_df = (
        lookup_join(raw_df, duplicate_ids_df, "request_id", "left_semi")
        .groupBy(*REQUEST_COLUMNS)
        .count()
    )
    kind = F.when(F.col("raw_versions") == 1, "identical").when(
        F.col("cleaned_versions") == 1, "format_only"
    )
    return (
        clean_rows(raw_versions_df, keep=("count",))
        .groupBy(*REQUEST_COLUMNS)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("raw_versions"))
        .groupBy("request_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("copies", "raw_versions")],
            F.count("*").alias("cleaned_versions"),
        )
        .withColumn("kind", kind.otherwise("conflicting"))
    )


@job
def reconcile_row_counts(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compare raw and staged row counts per district and service to verify that staging only removes rows."""
    raw_df = read_input(spark, data_dir, "service_requests")
    return reconcile_counts(
        stage(raw_df), raw_df, ["district_id", "service_id"]
    ).select(
        "district_id",
        "service_id",
        F.col("right_rows").alias("raw_rows"),
        F.col("left_rows").alias("staged_rows"),
        F.col("difference").alias("count_difference"),
        (F.col("difference") == 0).alias("counts_equal"),
        F.col("excess").alias("fewer_rows_failures"),
    )


@job
def compare_cleaning_policies(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the rows that differ between the analyst and warehouse datasets, to explain metric discrepancies."""
    compared_columns = [
        "request_id",
        "submitted_at",
        "resolved_at",
        "priority",
        "status",
        "resolution_hours",
        "sla_met",
    ]
    warehouse_df = load_enriched_requests(spark, data_dir)
    equality_check = checks.check_equality(
        warehouse_df,
        columns=compared_columns,
        precision=1,
        sides=("analyst", "warehouse"),
    )
    return equality_check.offending_rows(load_cleaned_requests(spark, data_dir))


@job
def check_request_sequence(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return each gap in the request id sequence and its size. Gaps suggest that requests were lost upstream."""
    breaks_df = find_sequence_breaks(
        read_input(spark, data_dir, "service_requests"), "request_id"
    )
    gap_size = F.col("request_id") - F.col("previous") - 1
    return breaks_df.filter("after_gap").select(
        "request_id",
        F.col("previous").alias("previous_id"),
        gap_size.alias("missing_ids"),
    )


@job
def check_district_groups(
    spark: SparkSession, data_dir: Inputs, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the failed completeness, cardinality and recency checks for each district and channel pair."""
    group_keys = ["district_id", "channel_id"]
    group_checks = [
        checks.check_at_least_one("satisfaction_score", group_keys),
        checks.check_not_constant("priority", group_keys),
        checks.check_not_null_proportion(
            "citizen_age_band", MIN_AGE_BAND_SHARE, by=group_keys
        ),
        checks.check_recency("submitted_at", as_of, "day", WARN_AFTER.days, group_keys),
    ]
    return find_failing_groups(
        staged_requests(spark, data_dir), group_checks
    ).withColumnRenamed("row_count", "requests")
