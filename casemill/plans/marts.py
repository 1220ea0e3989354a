"""The star schema and the marts built on the staged requests."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.arithmetic import rounded_ratio
from casemill.functions.columns import flag
from casemill.functions.dates import calendar_features, month_start
from casemill.functions.sla import resolution_band, sla_met
from casemill.functions.text import ordinal_encode
from casemill.operators.aggregates import rate_rollup
from casemill.operators.joins import join_group_summaries, lookup_join, star_join
from casemill.operators.quantiles import (
    FREQUENCY_COLUMN,
    MEDIAN,
    quantiles_from_frequencies,
)
from casemill.operators.series import (
    fill_grid,
    month_spine,
    period_change,
    running_total,
)
from casemill.operators.sets import union_all
from casemill.plans.inputs import DIMENSION_KEYS, PRIORITIES, Inputs, read_input
from casemill.plans.registry import job
from casemill.plans.staging import staged_requests
from casemill.quality.checks import check_dense_spine, check_key
from casemill.quality.suite import enforce_checks
from casemill.scratch import checkpoint
from casemill.sources.store import Store

ENRICHED_TABLE = "intermediate.int_requests_enriched"
FACT_TABLE = "marts.fct_service_requests"
SLA_MART_TABLE = "marts.mart_sla_performance"
BACKLOG_MART_TABLE = "marts.mart_department_backlog"
FEATURES_TABLE = "marts.ml_request_features"
DIMENSION_TABLES = {
    "services": "marts.dim_service",
    "channels": "marts.dim_channel",
    "districts": "marts.dim_district",
    "departments": "marts.dim_department",
}
DIMENSION_RENAMES = {"category": "service_category"}

FACT_COLUMNS = (
    "request_id",
    "service_id",
    "channel_id",
    "district_id",
    "department_id",
    "submitted_at",
    "resolved_at",
    "submitted_month_start",
    "status",
    "priority",
    "priority_rank",
    "resolution_hours",
    "target_resolution_hours",
    "sla_met",
    "resolution_band",
    "satisfaction_score",
    "is_open",
    "has_invalid_duration",
    "has_impossible_timestamps",
)

# Models may only use attributes known at submission time, to avoid target leakage.
FEATURE_COLUMNS = (
    "submitted_hour",
    "submitted_dow",
    "submitted_month",
    "is_weekend",
    "is_digital",
    "population",
    "priority_rank",
    "target_resolution_hours",
)


def read_dimensions(
    spark: SparkSession, data_dir: Inputs, *names: str
) -> dict[str, DataFrame]:
    """Read the named dimension tables and rename their columns to match the star schema."""
    return {
        name: read_input(spark, data_dir, name).withColumnsRenamed(DIMENSION_RENAMES)
        for name in names
    }


def join_dimensions(
    requests: DataFrame,
    dimensions: Mapping[str, DataFrame],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join dimension attributes after the request columns. Streaming input requires a representative ``sample``."""
    joined = star_join(
        requests,
        {DIMENSION_KEYS[name]: dimension for name, dimension in dimensions.items()},
        sample,
    )
    return joined.select(
        *requests.columns,
        *[name for name in joined.columns if name not in requests.columns],
    )


@cache
def derived_attributes() -> dict[str, Column]:
    """Return the calendar, priority and SLA expressions for staged requests joined to their service's target."""
    is_open = flag(F.col("status") == "Open")
    return {
        **calendar_features("submitted_at", "submitted"),
        "priority_rank": ordinal_encode("priority", PRIORITIES),
        "sla_met": sla_met(is_open == 0, "resolution_hours", "target_resolution_hours"),
        "resolution_band": resolution_band(
            "resolution_hours", "target_resolution_hours"
        ),
        "is_open": is_open,
    }


def enrich(
    staged: DataFrame,
    dimensions: Mapping[str, DataFrame],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join the dimensions, which must include services, and add the derived calendar, priority and SLA columns."""
    return join_dimensions(staged, dimensions, sample).withColumns(derived_attributes())


def load_enriched_requests(
    spark: SparkSession, data_dir: Inputs, *other_dimensions: str
) -> DataFrame:
    """Load the staged requests and :func:`enrich` them with services and any ``other_dimensions``."""
    return enrich(
        staged_requests(spark, data_dir),
        read_dimensions(spark, data_dir, "services", *other_dimensions),
    )


def select_feature_columns(enriched: DataFrame) -> DataFrame:
    """Select the key, the label, the two outcome columns and the eight ``FEATURE_COLUMNS``."""
    numeric = enriched.withColumn("is_digital", F.col("is_digital").cast("int"))
    return numeric.select(
        "request_id",
        "sla_met",
        "resolution_hours",
        *FEATURE_COLUMNS,
        "satisfaction_score",
    )


def aggregate_monthly_sla(enriched: DataFrame, services: DataFrame) -> DataFrame:
    """Aggregate request volume, SLA rate, resolution time and satisfaction by month and service.

    Requests are scanned once and pre-aggregated by distinct duration. Both the totals and the exact median are
    computed from that result, which avoids skew even when one service accounts for a third of the rows.
    """
    group_cols = ["month_start", "service_id"]
    aggregations = {
        "requests": F.count("*"),
        "requests_judged": F.count("sla_met"),
        "requests_within_sla": F.sum("sla_met"),
        "still_open": F.sum("is_open"),
        "scores": F.count("satisfaction_score"),
        "score_total": F.sum("satisfaction_score"),
        FREQUENCY_COLUMN: F.count("resolution_hours"),
    }
    per_duration = checkpoint(
        enriched.withColumnRenamed("submitted_month_start", "month_start")
        .groupBy(*group_cols, "resolution_hours")
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregations.items()])
    )
    totals = per_duration.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in aggregations],
        F.sum(F.col("resolution_hours") * F.col(FREQUENCY_COLUMN)).alias("hour_total"),
    )
    medians = quantiles_from_frequencies(
        per_duration, "resolution_hours", MEDIAN, group_cols
    )
    return lookup_join(
        join_group_summaries([totals, medians], group_cols), services, "service_id"
    ).select(
        *group_cols,
        "service_name",
        "service_category",
        "requests",
        "requests_judged",
        "requests_within_sla",
        rounded_ratio("requests_within_sla", "requests_judged", 4).alias(
            "sla_met_rate"
        ),
        rounded_ratio("hour_total", FREQUENCY_COLUMN, 1).alias("mean_resolution_hours"),
        F.round("median", 1).cast("double").alias("median_resolution_hours"),
        rounded_ratio("score_total", "scores", 2).alias("mean_satisfaction"),
        "still_open",
    )


def monthly_activity(staged: DataFrame) -> DataFrame:
    """Count opened, closed and unresolved requests by department and submission month."""
    return staged.groupBy(
        "department_id", month_start("submitted_at").alias("month_start")
    ).agg(
        F.count("*").alias("requests_opened"),
        F.count_if(F.col("status") != "Open").alias("requests_closed"),
        F.count_if(F.col("status") == "Open").alias("unresolved_opened_this_month"),
    )


def compute_backlog(activity: DataFrame, departments: DataFrame) -> DataFrame:
    """Gap-fill :func:`monthly_activity` and add the cumulative backlog and the monthly change in backlog added."""
    grid = fill_grid(
        departments,
        month_spine(activity, "month_start"),
        activity,
        "department_id",
        "month_start",
    )
    window_args = ("unresolved_opened_this_month", "month_start", ["department_id"])
    return grid.withColumns(
        {
            "cumulative_backlog": running_total(*window_args),
            "backlog_added_change": period_change(*window_args),
        }
    )


def write_fact_table(enriched: DataFrame, store: Store) -> DataFrame:
    """Overwrite the fact table, partitioned by month so that reports on a period benefit from partition pruning."""
    return store.replace(
        FACT_TABLE,
        enriched.select(*FACT_COLUMNS),
        partition_by=["submitted_month_start"],
    )


def write_feature_table(staged: DataFrame, data_dir: Inputs, store: Store) -> DataFrame:
    """Overwrite the feature table with features built from the ``staged`` requests."""
    dimensions = read_dimensions(
        staged.sparkSession, data_dir, "services", "channels", "districts"
    )
    return store.replace(
        FEATURES_TABLE, select_feature_columns(enrich(staged, dimensions))
    )


@job
def publish_dimensions(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Write the four dimension tables, validate their keys and return the union of their members."""
    dimensions = read_dimensions(spark, data_dir, *DIMENSION_TABLES)
    stored = (store or Store(spark)).replace_all(
        {table: dimensions[name] for name, table in DIMENSION_TABLES.items()}
    )
    enforce_checks(
        stored,
        {
            DIMENSION_TABLES[name]: check_key(key)
            for name, key in DIMENSION_KEYS.items()
        },
    )

    def select_members(table: str, dimension: DataFrame) -> DataFrame:
        key_col, name_col, *attribute_cols = dimension.columns
        dimension_name = F.lit(table.partition(".")[2]).alias("dimension")
        return dimension.select(
            dimension_name,
            F.col(key_col).alias("member_id"),
            F.col(name_col).alias("member_name"),
            *attribute_cols,
        )

    return union_all(
        [select_members(table, dimension) for table, dimension in stored.items()],
        allow_missing=True,
    )


@job
def enrich_requests(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Publish the canonical enriched requests, with all dimensions, calendar attributes and the SLA outcome."""
    enriched = load_enriched_requests(
        spark, data_dir, "channels", "districts", "departments"
    )
    return (store or Store(spark)).publish(ENRICHED_TABLE, enriched)


@job
def request_fact(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Write the fact table with one row per request, including those with invalid data, and validate its key."""
    fact = write_fact_table(
        load_enriched_requests(spark, data_dir), store or Store(spark)
    )
    enforce_checks({FACT_TABLE: fact}, {FACT_TABLE: check_key("request_id")})
    return fact


@job
def sla_performance(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Write the mart of monthly SLA performance per service.

    Open requests are excluded from the SLA rate, but their elapsed hours are included in the mean and median.
    """
    dimensions = read_dimensions(spark, data_dir, "services")
    mart = aggregate_monthly_sla(
        enrich(staged_requests(spark, data_dir), dimensions), dimensions["services"]
    )
    return (store or Store(spark)).replace(SLA_MART_TABLE, mart)


@job
def department_backlog(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Write the mart of monthly backlog per department and validate that no months are missing.

    The backlog is a running total of currently open requests by submission month, not a month-end snapshot.
    """
    activity = checkpoint(monthly_activity(staged_requests(spark, data_dir)))
    backlog = compute_backlog(activity, read_input(spark, data_dir, "departments"))
    mart = (store or Store(spark)).replace(BACKLOG_MART_TABLE, backlog)
    spine_check = check_dense_spine(
        "department_id", month_spine(activity, "month_start"), "month_start"
    )
    enforce_checks({BACKLOG_MART_TABLE: mart}, {BACKLOG_MART_TABLE: [spine_check]})
    return mart


@job
def request_features(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Write the governed feature table. Each model fits its own imputation and scaling on its training data."""
    return write_feature_table(
        staged_requests(spark, data_dir), data_dir, store or Store(spark)
    )


@job
def service_sla_rollup(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Roll up the monthly SLA mart to an overall SLA percentage per service, building the mart first if missing."""
    store = store or Store(spark)
    mart = store.read_or_build(
        SLA_MART_TABLE, lambda: sla_performance(spark, data_dir, store)
    )
    return rate_rollup(
        mart, ["service_name"], "requests_within_sla", "requests_judged"
    ).withColumnRenamed("pct", "sla_pct")
