"""Build the warehouse layer by layer, gated by data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.columns import timestamp_ntz_literal
from casemill.functions.sla import SLA_BANDS
from casemill.operators.series import month_spine
from casemill.plans import marts, views
from casemill.plans.history import SERVICE_HISTORY_TABLE, service_history
from casemill.plans.inputs import (
    DIMENSION_KEYS,
    PRIORITIES,
    STATUSES,
    Inputs,
    RawLayerInputs,
)
from casemill.plans.registry import job
from casemill.plans.staging import STAGED, UNKNOWN_AGE, staged_requests
from casemill.plans.views import STAGED_DIMENSION_TABLES
from casemill.quality import checks
from casemill.quality.rules import Check
from casemill.quality.suite import CheckResult, grade, check_results_to_df
from casemill.reporting import report
from casemill.scratch import checkpoint, columnar_checkpoint
from casemill.session import map_concurrently, call_concurrently, create_small_df
from casemill.sources.store import Store

CHECK_RESULTS_TABLE = "audit.check_results"
WAREHOUSE_OBJECTS = (
    STAGED,
    *marts.DIMENSION_TABLES.values(),
    SERVICE_HISTORY_TABLE,
    marts.ENRICHED_TABLE,
    marts.FACT_TABLE,
    marts.SLA_MART_TABLE,
    marts.BACKLOG_MART_TABLE,
    marts.FEATURES_TABLE,
)


def get_warehouse_checks(
    staged_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> dict[str, list[Check]]:
    """Return the checks by object name. Only out-of-order timestamps, a known source issue, are treated as warnings."""
    return {
        STAGED: [
            *checks.check_key("request_id"),
            checks.check_not_null("submitted_at"),
            checks.check_accepted_values("priority", PRIORITIES),
            checks.check_accepted_values("status", STATUSES),
            *[
                checks.check_relationships(key, dimensions[name])
                for name, key in DIMENSION_KEYS.items()
            ],
        ],
        **{
            STAGED_DIMENSION_TABLES[name]: checks.check_key(key)
            for name, key in DIMENSION_KEYS.items()
        },
        **{
            marts.DIMENSION_TABLES[name]: checks.check_key(key)
            for name, key in DIMENSION_KEYS.items()
        },
        marts.FACT_TABLE: [
            *checks.check_key("request_id"),
            checks.check_accepted_values("sla_met", [0, 1]),
            checks.check_accepted_values("resolution_band", SLA_BANDS),
            checks.check_positive_duration("resolution_hours"),
            checks.check_time_order("submitted_at", "resolved_at").but(severity="warn"),
            checks.check_sla_consistent(
                "sla_met", "resolution_hours", "target_resolution_hours"
            ),
        ],
        marts.BACKLOG_MART_TABLE: [
            checks.check_not_null("cumulative_backlog"),
            checks.check_dense_spine(
                "department_id", month_spine(staged_df, "submitted_at"), "month_start"
            ),
        ],
    }


@dataclass
class WarehouseBuild:
    """The objects published so far, and the results of their checks."""

    spark: SparkSession
    checks: Mapping[str, list[Check]]
    objects: dict[str, DataFrame] = field(default_factory=dict)
    results: list[CheckResult] = field(default_factory=list)

    @property
    def errors(self) -> list[CheckResult]:
        """The check results that fail the build."""
        return [result for result in self.results if result.status == "error"]

    def is_sound(self, name: str) -> bool:
        """Return whether the object was published and has no check errors."""
        return name in self.objects and all(
            error.object_name != name for error in self.errors
        )

    def add(self, publishers: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Publish independent objects concurrently, then run their checks."""
        published = dict(
            zip(publishers, call_concurrently(self.spark, *publishers.values()))
        )
        self.objects |= published
        self.results += grade(
            {name: df for name, df in published.items() if name in self.checks},
            self.checks,
        )


def build(spark: SparkSession, data_dir: Inputs, store: Store) -> WarehouseBuild:
    """Publish each layer once its upstream layer passes its checks. Skipped objects keep their stored version."""
    staging_layer = _build_staging_layer(spark, data_dir, store)
    staged_df = staging_layer[STAGED]
    dimensions = {
        name: staging_layer[view] for name, view in STAGED_DIMENSION_TABLES.items()
    }
    run = WarehouseBuild(spark, get_warehouse_checks(staged_df, dimensions))
    run.add(
        {name: partial(store.publish, name, df) for name, df in staging_layer.items()}
    )

    valid_dimensions = {
        marts.DIMENSION_TABLES[name]: dimensions[name]
        for name in dimensions
        if run.is_sound(STAGED_DIMENSION_TABLES[name])
    }
    publishers = {
        table: partial(store.replace, table, df)
        for table, df in valid_dimensions.items()
    }
    if run.is_sound(STAGED_DIMENSION_TABLES["services"]):
        publishers[SERVICE_HISTORY_TABLE] = partial(
            service_history, spark, data_dir, store
        )
    if not run.errors:
        publishers = (
            _get_request_mart_builders(staged_df, dimensions, store) | publishers
        )
    run.add(publishers)

    store.replace(CHECK_RESULTS_TABLE, _build_results_df(spark, run.results))
    return run


def _build_staging_layer(
    spark: SparkSession, data_dir: Inputs, store: Store
) -> dict[str, DataFrame]:
    """Return the staged requests, materialized once, and the staged dimensions.

    A catalog-backed store exposes them as views if the input is the raw layer. Other inputs have no catalog name for
    a view to reference, so the current run's rows are written as tables instead.
    """
    dimensions = {
        STAGED_DIMENSION_TABLES[name]: df
        for name, df in marts.read_dimensions(spark, data_dir, *DIMENSION_KEYS).items()
    }
    staged_df = staged_requests(spark, data_dir)
    if store.in_catalog:
        if not isinstance(data_dir, RawLayerInputs):
            return store.replace_all({STAGED: staged_df, **dimensions})
        views.create_staging_views(store)
    return {STAGED: columnar_checkpoint(staged_df), **dimensions}


def _get_request_mart_builders(
    staged_df: DataFrame, dimensions: Mapping[str, DataFrame], store: Store
) -> dict[str, Callable]:
    """Return the request mart builders. Each joins only the dimensions it needs, as Spark cannot prune unused joins."""

    def enrich_requests(*extra_dimensions: str) -> DataFrame:
        return marts.enrich(
            staged_df,
            {name: dimensions[name] for name in ("services", *extra_dimensions)},
        )

    def publish_enriched() -> DataFrame:
        if store.in_catalog:
            views.create_enriched_view(store)
        return store.publish(marts.ENRICHED_TABLE, marts.enrich(staged_df, dimensions))

    return {
        marts.SLA_MART_TABLE: lambda: store.replace(
            marts.SLA_MART_TABLE,
            marts.aggregate_monthly_sla(enrich_requests(), dimensions["services"]),
        ),
        marts.BACKLOG_MART_TABLE: lambda: store.replace(
            marts.BACKLOG_MART_TABLE, _build_backlog_mart(staged_df, dimensions)
        ),
        marts.FACT_TABLE: lambda: marts.write_fact_table(enrich_requests(), store),
        marts.FEATURES_TABLE: lambda: store.replace(
            marts.FEATURES_TABLE,
            marts.select_feature_columns(enrich_requests("channels", "districts")),
        ),
        marts.ENRICHED_TABLE: publish_enriched,
    }


def _build_backlog_mart(
    staged_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    return marts.compute_backlog(
        checkpoint(marts.monthly_activity(staged_df)), dimensions["departments"]
    )


def _build_results_df(spark: SparkSession, results: list[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame, stripping the layer prefix from object names."""
    return check_results_to_df(spark, results).withColumn(
        "object_name", F.substring_index("object_name", ".", -1)
    )


@job
def build_warehouse(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Build staging, dimensions, history, fact and marts, and list each as 'built' (with row count) or 'skipped'."""
    built_objects = build(spark, data_dir, store or Store(spark)).objects

    def get_status_row(name: str) -> tuple:
        layer, object_name = name.split(".")
        return (
            (object_name, layer, "built", built_objects[name].count())
            if name in built_objects
            else (object_name, layer, "skipped", None)
        )

    schema = "object_name string, layer string, status string, row_count bigint"
    return create_small_df(
        spark, map_concurrently(spark, get_status_row, WAREHOUSE_OBJECTS), schema
    )


@job
def warehouse_checks(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Dry-run all warehouse checks, without publishing or skipping anything, to report every failure at once."""
    staged_df = columnar_checkpoint(staged_requests(spark, data_dir))
    dimensions = marts.read_dimensions(spark, data_dir, *DIMENSION_KEYS)
    tables = {
        STAGED: staged_df,
        **{
            table_names[name]: dimensions[name]
            for table_names in (STAGED_DIMENSION_TABLES, marts.DIMENSION_TABLES)
            for name in dimensions
        },
        marts.FACT_TABLE: marts.enrich(
            staged_df, {"services": dimensions["services"]}
        ).select(*marts.FACT_COLUMNS),
        marts.BACKLOG_MART_TABLE: _build_backlog_mart(staged_df, dimensions),
    }
    results = grade(tables, get_warehouse_checks(staged_df, dimensions))
    report(
        "warehouse_checks",
        status=(
            "failed" if any(result.status == "error" for result in results) else "ok"
        ),
    )
    return _build_results_df(spark, results)


@job
def reconcile_warehouse(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Reconcile the stored tables with the extract and with each other to detect stale or corrupt data.

    Checks for missing, duplicated or stale requests, and for invalid periods or history versions. Missing tables are
    built first.
    """
    store = store or Store(spark)
    builders = {
        marts.FACT_TABLE: marts.request_fact,
        marts.FEATURES_TABLE: marts.request_features,
        marts.SLA_MART_TABLE: marts.sla_performance,
        marts.BACKLOG_MART_TABLE: marts.department_backlog,
        SERVICE_HISTORY_TABLE: service_history,
    }

    def read_or_build_table(name: str) -> DataFrame:
        return store.read_or_build(
            name, partial(builders[name], spark, data_dir, store)
        )

    staged_df = columnar_checkpoint(staged_requests(spark, data_dir))
    tables = {
        STAGED: staged_df,
        **dict(zip(builders, map_concurrently(spark, read_or_build_table, builders))),
    }
    valid_to_or_max = F.coalesce("valid_to", timestamp_ntz_literal(date.max))
    fact_df, tables[SERVICE_HISTORY_TABLE] = tables[marts.FACT_TABLE], tables[
        SERVICE_HISTORY_TABLE
    ].withColumn("valid_to", valid_to_or_max)
    monthly_counts_df = (
        fact_df.groupBy("submitted_month_start", "service_id")
        .count()
        .toDF("month_start", "service_id", "requests")
    )
    checks_by_table = {
        STAGED: [checks.check_rejected_values("citizen_age_band", ["", UNKNOWN_AGE])],
        marts.FACT_TABLE: [
            checks.check_equality(
                staged_df,
                columns=[name for name in fact_df.columns if name in staged_df.columns],
            ),
            checks.check_equal_rowcount(staged_df, ["department_id"]),
        ],
        marts.FEATURES_TABLE: [checks.check_cardinality_equality("sla_met", fact_df)],
        marts.SLA_MART_TABLE: [
            checks.check_equality(monthly_counts_df, columns=monthly_counts_df.columns),
            checks.check_unique_combination("month_start", "service_id"),
        ],
        marts.BACKLOG_MART_TABLE: [
            checks.check_unique_combination("department_id", "month_start"),
            checks.check_sequential(
                "month_start", period="month", by=["department_id"]
            ),
        ],
        SERVICE_HISTORY_TABLE: [
            checks.check_exclusive_ranges("valid_from", "valid_to", ["service_id"])
        ],
    }
    return _build_results_df(spark, grade(tables, checks_by_table))
