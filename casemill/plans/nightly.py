"""Nightly pipeline: ingest three sources, build and validate the warehouse, score all requests and report SLA risk.

Steps exchange data only through the store, and each overwrites its own tables. Any step can therefore be retried,
and an interrupted run can resume from the failed step. If a destination database is configured, a successful step
also overwrites its tables there.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.ml.trees import TreeSettings
from casemill.plans import marts, warehouse
from casemill.plans.budgets import BUDGETS_TABLE, land_budgets
from casemill.plans.deliveries import LANDED_REQUESTS_TABLE, land_request_files
from casemill.plans.holidays import HOLIDAYS_TABLE, land_holidays
from casemill.plans.inputs import SCHEMAS, Inputs, read_input
from casemill.plans.raw_layer import column_measures
from casemill.plans.registry import job
from casemill.plans.scoring import PREDICTIONS, summarize_sla_risk, score_features
from casemill.quality.suite import ChecksFailedError
from casemill.reporting import collect_records, report
from casemill.session import map_concurrently, create_small_df
from casemill.sources.database import Database
from casemill.sources.delimited import read_lines
from casemill.sources.feeds import RecordedTransport, Transport
from casemill.sources.store import Store
from casemill.sources.workbooks import read_workbook_files

LOG = logging.getLogger(__name__)

# Tables that each step publishes, as a mapping from store table name to destination table name.
STEP_OUTPUT_TABLES = {
    "ingest_csv": {LANDED_REQUESTS_TABLE: "landing.service_requests_csv"},
    "ingest_excel": {BUDGETS_TABLE: BUDGETS_TABLE},
    "ingest_api": {HOLIDAYS_TABLE: HOLIDAYS_TABLE},
    "transform": {
        marts.SLA_MART_TABLE: marts.SLA_MART_TABLE,
        marts.BACKLOG_MART_TABLE: marts.BACKLOG_MART_TABLE,
    },
    "score": {PREDICTIONS: PREDICTIONS},
}


@dataclass(frozen=True)
class Night:
    """Sources and destination of a nightly run. A source without an explicit path defaults to a table in ``data_dir``.

    ``request_files`` and ``workbooks`` are directories of CSV and .xlsx files; ``feeds`` is a Parquet list of feeds.
    """

    data_dir: Inputs
    request_files: str | None = None
    workbooks: str | None = None
    feeds: str | None = None
    transport: Transport = RecordedTransport()
    destination: Database | None = None
    trees: TreeSettings = TreeSettings()


class StepResult(NamedTuple):
    """Result of a step. ``status`` is 'ok', 'failed' or 'skipped'; ``summary`` holds its metrics or its error."""

    step: str
    status: str
    row_count: int | None
    summary: dict


def _ingest_csv(spark: SparkSession, night: Night, store: Store) -> dict:
    source_dir = night.request_files
    lines_df = (
        read_lines(spark, source_dir)
        if source_dir
        else read_input(spark, night.data_dir, "extract_lines")
    )
    return land_request_files(lines_df, store)


def _ingest_excel(spark: SparkSession, night: Night, store: Store) -> dict:
    source_dir = night.workbooks
    files_df = (
        read_workbook_files(spark, source_dir)
        if source_dir
        else read_input(spark, night.data_dir, "budget_workbooks")
    )
    return land_budgets(files_df, store)


def _ingest_api(spark: SparkSession, night: Night, store: Store) -> dict:
    path = night.feeds or f"{night.data_dir}/holiday_feeds.parquet"
    return land_holidays(
        spark.read.schema(SCHEMAS["holiday_feeds"]).parquet(path),
        store,
        night.transport,
    )


def _transform(spark: SparkSession, night: Night, store: Store) -> dict:
    build = warehouse.build(spark, night.data_dir, store)
    if build.errors:
        raise ChecksFailedError(build.errors)
    warning_count = sum(result.status == "warn" for result in build.results)
    return {
        "rows": build.objects[marts.FACT_TABLE].count(),
        "checks": len(build.results),
        "warnings": warning_count,
    }


def _score(spark: SparkSession, night: Night, store: Store) -> dict:
    return score_features(store.read(marts.FEATURES_TABLE), store, night.trees)


def _report(spark: SparkSession, night: Night, store: Store) -> dict:
    database = night.destination
    predictions_df = (
        database.read_table(spark, PREDICTIONS, "request_id")
        if database
        else store.read(PREDICTIONS)
    )
    (risk_summary,) = collect_records(summarize_sla_risk(predictions_df))
    return {"rows": risk_summary["open_requests"], **risk_summary}


# Steps within a phase run concurrently. A phase starts only after the previous one has succeeded.
PHASES: Sequence[dict[str, Callable[[SparkSession, Sources, Store], dict]]] = (
    {
        "ingest_csv": _ingest_csv,
        "ingest_excel": _ingest_excel,
        "ingest_api": _ingest_api,
    },
    {"transform": _transform},
    {"score": _score},
    {"report": _report},
)
STEPS = {name: step for phase in PHASES for name, step in phase.items()}


def run_steps(
    spark: SparkSession, night: Night, store: Store, steps: Sequence[str]
) -> list[StepResult]:
    """Run the given steps in phase order and report each result. Phases after a failure are skipped."""
    if unknown_steps := set(steps) - set(STEPS):
        raise ValueError(
            f"unknown steps {sorted(unknown_steps)}; the steps are {list(STEPS)}"
        )

    def run_step(name: str) -> StepResult:
        try:
            summary = STEPS[name](spark, night, store)
            if night.destination and name in STEP_OUTPUT_TABLES:
                night.destination.publish(
                    {
                        target: store.read(source)
                        for source, target in STEP_OUTPUT_TABLES[name].items()
                    }
                )
        except Exception as error:
            LOG.exception("step %s failed", name)
            return StepResult(name, "failed", None, {"error": str(error)})
        return StepResult(name, "ok", summary["rows"], summary)

    results: list[StepResult] = []
    for phase in PHASES:
        selected_steps = [name for name in phase if name in steps]
        if all(result.status == "ok" for result in results):
            phase_results = map_concurrently(spark, run_step, selected_steps)
        else:
            phase_results = [
                StepResult(name, "skipped", None, {}) for name in selected_steps
            ]
        for step_result in phase_results:
            report("step", **step_result._asdict())
        results += phase_results
    return results


def compute_output_metrics(
    spark: SparkSession, database: Database, results: Sequence[StepResult]
) -> DataFrame:
    """Read back the tables published by successful steps and compute their :func:`column_measures`.

    ``distinct_count`` and ``total_chars`` are null for model-generated columns, where they do not indicate data loss.
    """
    table_names = [
        name
        for result in results
        if result.status == "ok"
        for name in STEP_OUTPUT_TABLES.get(result.step, {}).values()
    ]
    metrics_df = column_measures(
        {
            name.partition(".")[2]: database.read_table(spark, name)
            for name in table_names
        }
    )
    is_source_column = ~F.col("column_name").isin(
        "split", "predicted_sla_met", "predicted_probability"
    )
    return metrics_df.withColumns(
        {
            name: F.when(is_source_column, F.col(name))
            for name in ("distinct_count", "total_chars")
        }
    )


@job
def nightly_run(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Run the full nightly pipeline on the tables in ``data_dir`` and return one row per step."""
    results = run_steps(spark, Night(data_dir), store or Store(spark), list(STEPS))
    rows = [result._replace(summary=json.dumps(result.summary)) for result in results]
    return create_small_df(
        spark, rows, "step string, status string, row_count bigint, summary string"
    )
