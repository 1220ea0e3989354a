"""Tests for the output of the publishing jobs on initial runs, reruns and failures."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from casemill.plans import (
    analyst,
    deliveries,
    exports,
    marts,
    reports,
    staging,
    views,
    visits,
    warehouse,
)
from casemill.plans.deliveries_sql import MERGE_LATE_DELIVERIES
from casemill.plans.history import SERVICE_HISTORY_TABLE
from casemill.plans.history_sql import SERVICE_HISTORY as HISTORY_SQL
from casemill.plans.inputs import RAW_TABLES, StagedInputs, read_input
from casemill.plans.marts_sql import (
    DEPARTMENT_BACKLOG,
    ENRICH_REQUESTS,
    REQUEST_FACT,
    REQUEST_FEATURES,
    SLA_PERFORMANCE,
)
from casemill.plans.staging_sql import STAGE_REQUESTS
from casemill.plans.warehouse_sql import BUILD_WAREHOUSE, WAREHOUSE_CHECKS
from casemill.sources.delimited import write_csv
from casemill.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_rows,
    request,
    run_sql,
    write_inputs,
)

MARTS = {
    marts.FACT_TABLE: REQUEST_FACT,
    marts.SLA_MART_TABLE: SLA_PERFORMANCE,
    marts.BACKLOG_MART_TABLE: DEPARTMENT_BACKLOG,
    marts.FEATURES_TABLE: REQUEST_FEATURES,
}


def test_failed_build_leaves_existing_marts_unchanged(spark, data_dir, odd_dir, store):
    assert_matches_sql(
        warehouse.build_warehouse(spark, data_dir, store), data_dir, BUILD_WAREHOUSE
    )
    check_results_df = store.read(warehouse.CHECK_RESULTS_TABLE)
    assert_matches_sql(check_results_df, data_dir, WAREHOUSE_CHECKS)
    assert_rows(check_results_df.groupBy("status").count(), [("pass", 33), ("warn", 1)])
    assert_matches_sql(store.read(SERVICE_HISTORY_TABLE), data_dir, HISTORY_SQL)

    assert (
        warehouse.build_warehouse(spark, odd_dir, store)
        .filter("status = 'skipped'")
        .count()
        == 5
    )
    for table_name, query in MARTS.items():
        assert_matches_sql(store.read(table_name), data_dir, query)


def test_staging_deduplication_prefers_valid_submitted_at_then_resolved_records(
    spark, data_dir, tmp_path
):
    duplicates = [
        request(1, submitted_at="unreadable", resolved_at="2024-01-01 00:00:00"),
        request(1, resolved_at=None, status="Open"),
        request(1, resolved_at="2024-06-01 00:00:00", status="Reopened"),
        request(1, priority="2", submitted_at="06-MAY-2024 09:00"),
        request(1, priority=None),
    ]
    staged_df = staging.stage_requests(
        spark, write_inputs(data_dir, tmp_path, service_requests=duplicates)
    )
    assert_rows(
        staged_df.select("request_id", "priority", "status"),
        [(1, "Medium", "Resolved")],
    )
    assert spark.table("staging__stg_service_requests").count() == 1


def test_merge_late_deliveries_is_idempotent(spark, odd_dir, store):
    deliveries.merge_late_deliveries(spark, odd_dir, store)
    _, merged_rows = run_sql(odd_dir, MERGE_LATE_DELIVERIES)
    assert_rows(
        deliveries.merge_late_deliveries(spark, odd_dir, store),
        [(*row[:-1], "unchanged") for row in merged_rows],
    )

    ingested_df = (
        store.read(deliveries.ACCEPTED_TABLE)
        .union(store.read(deliveries.QUARANTINE_TABLE))
        .drop("reasons")
    )
    assert_rows(
        ingested_df, deliveries.ingest_request_files(spark, odd_dir, store).collect()
    )
    file_errors_df = store.read(deliveries.FILE_ERRORS_TABLE).filter(
        "file_name IN ('requests_odd.csv', 'requests_headless.csv')"
    )
    expected = [
        (None, "file ignored"),
        *[(line_no, "line set aside") for line_no in (6, 7, 9)],
    ]
    assert_rows(file_errors_df.select("line_no", "problem"), expected)


def test_staged_inputs_include_merged_deliveries(spark, data_dir, store):
    merged_df = deliveries.merge_late_deliveries(spark, data_dir, store)
    assert not merged_df.filter("change = 'inserted'").isEmpty()
    fact_df = marts.request_fact(spark, StagedInputs(data_dir, store), store)
    assert_rows(
        fact_df.select("request_id", "status"),
        merged_df.select("request_id", "status").collect(),
    )


def test_clean_requests_reports_cleaning_metrics(spark, data_dir, tmp_path, reported):
    rows = [
        request(1),
        request(1),
        request(2, submitted_at="soon", resolution_hours="-1"),
        request(3, resolved_at=""),
    ]
    analyst.clean_requests(
        spark, write_inputs(data_dir, tmp_path, service_requests=rows)
    )
    metrics = {
        name: count
        for name, count in reported("clean_requests").items()
        if count and name != "event"
    }
    assert metrics == {
        "rows": 3,
        "duplicates_removed": 1,
        "submitted_at_unparsed": 1,
        "resolution_hours_nulled": 1,
    }


def test_staging_accepts_csv_inputs(spark, odd_dir, tmp_path):
    write_csv(
        read_input(spark, odd_dir, "service_requests"),
        f"{tmp_path}/service_requests.csv",
    )
    assert_matches_sql(
        staging.stage_requests(spark, str(tmp_path)), odd_dir, STAGE_REQUESTS
    )


def test_export_preserves_row_order_across_files(spark, odd_dir, store):
    row_count = exports.ordered_feature_export(spark, odd_dir, store).count()
    files = sorted(Path(store.paths(exports.ORDERED_FEATURES_TABLE)[0]).glob("*.csv"))
    positions = [
        int(row["position"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1 and positions == list(range(1, row_count + 1))


def test_sample_is_subset_of_staged_requests(spark, odd_dir):
    sample = set(
        map(tuple, exports.sample_requests(spark, odd_dir, size=500).collect())
    )
    assert len(sample) == 500 and sample <= set(run_sql(odd_dir, STAGE_REQUESTS)[1])


def test_newer_extract_is_merged_into_staged_table_once(
    spark, data_dir, store, tmp_path
):
    inputs = StagedInputs(
        write_inputs(data_dir, tmp_path / "in put", service_requests=[request(1)]),
        store,
    )
    assert staging.stage_requests(spark, inputs).count() == 1
    write_inputs(
        data_dir, inputs.folder, service_requests=list(map(request, range(1, 6)))
    )
    assert [staging.stage_requests(spark, inputs).count() for _ in range(2)] == [5, 5]
    assert staging.get_staged_table(store).state().version == 2


def test_views_match_job_output_on_edge_case_rows(spark, odd_dir, tmp_path):
    store = Store(spark, str(tmp_path), in_catalog=True, catalog_prefix="odd_")
    tables = {name: read_input(spark, odd_dir, name) for name in RAW_TABLES}
    extract_df = tables["service_requests"]
    tables["service_requests"] = extract_df.select(
        *[extract_df[name].cast("string") for name in extract_df.columns]
    )
    store.replace_all({f"raw.{name}": df for name, df in tables.items()})
    views.create_staging_views(store)
    assert_rows(
        views.read_published_metrics(spark, store).select("object_name").distinct(),
        [("stg_service_requests",)],
    )
    views.create_enriched_view(store)
    assert_matches_sql(
        spark.newSession().table("odd_intermediate.int_requests_enriched"),
        odd_dir,
        ENRICH_REQUESTS,
    )


def test_metrics_for_both_views_deduplicate_raw_extract_once(
    spark, data_dir, tmp_path, capsys
):
    store = Store(spark, str(tmp_path), in_catalog=True, catalog_prefix="once_")
    tables = {name: read_input(spark, data_dir, name) for name in RAW_TABLES}
    extract_df = tables["service_requests"]
    tables["service_requests"] = extract_df.select(
        *[extract_df[name].cast("string") for name in extract_df.columns]
    )
    store.replace_all({f"raw.{name}": df for name, df in tables.items()})
    views.create_staging_views(store)
    views.create_enriched_view(store)
    metrics_df = views.read_published_metrics(spark, store)
    assert len({row.object_name for row in metrics_df.collect()}) == 2
    metrics_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("row_number(), 1, Partial") == 1


def test_reconciliation_detects_missing_or_duplicate_fact_row(spark, odd_dir, store):
    assert_rows(
        warehouse.reconcile_warehouse(spark, odd_dir, store).groupBy("status").count(),
        [("pass", 9)],
    )
    fact_df = store.read(marts.FACT_TABLE)
    is_target_row = fact_df.request_id == fact_df.first().request_id
    for corrupted_df in (
        fact_df.filter(~is_target_row),
        fact_df.union(fact_df.filter(is_target_row)),
    ):
        store.replace(marts.FACT_TABLE, corrupted_df)
        errors = (
            warehouse.reconcile_warehouse(spark, odd_dir, store)
            .filter("status = 'error'")
            .collect()
        )
        assert ("fct_service_requests", "*", "equal_rowcount", 1, "error") in errors


def test_channel_mix_pivots_on_top_channels_by_volume(spark, data_dir, tmp_path):
    district_channel_pairs = [
        (1, 33),
        (1, 33),
        (1, 31),
        (None, 33),
        (None, 36),
        (2, 31),
        (2, None),
        (2, None),
        (2, None),
        (2, None),
    ]
    rows = [
        request(n, district_id=district, channel_id=channel)
        for n, (district, channel) in enumerate(district_channel_pairs)
    ]
    mix_df = reports.district_channel_mix(
        spark, write_inputs(data_dir, tmp_path, service_requests=rows), channels=2
    )
    assert mix_df.columns == [
        "district_id",
        "requests",
        "via_phone_desk",
        "via_self_service_site",
        "via_other",
    ]
    assert_rows(mix_df, [(1, 3, 2, 1, 0), (None, 2, 1, 0, 1), (2, 5, 0, 1, 4)])


def test_channels_without_unique_slug_fall_back_to_id(spark, data_dir, tmp_path):
    channel_names = {
        1: "Post",
        2: "Other",
        3: "E-mail",
        4: "e mail",
        5: "مركز الخدمة",
        6: "هاتف",
    }
    channels = [
        {"channel_id": channel_id, "channel_name": name}
        for channel_id, name in channel_names.items()
    ]
    rows = [
        request(10 * channel_id + n, channel_id=channel_id)
        for channel_id in channel_names
        for n in range(channel_id)
    ]
    inputs = write_inputs(data_dir, tmp_path, service_requests=rows, channels=channels)
    expected = {
        f"via_channel_{channel_id}": channel_id for channel_id in (6, 5, 4, 3, 2)
    } | {"via_post": 1, "via_other": 0}
    mix_df = reports.district_channel_mix(spark, inputs, channels=9)
    assert mix_df.first().asDict() == {"district_id": 5000, "requests": 21, **expected}


def test_month_end_backlog_stops_at_as_of_time_and_closes_only_resolved_requests(
    spark, data_dir, tmp_path
):
    rows = [
        request(1, resolved_at="9999-12-31 00:00:00"),
        request(2, resolved_at="2024-06-30 23:59:59", status=None),
        request(3, resolved_at=None),
        request(4, resolved_at=None, status="Reopened"),
        request(5, resolved_at="2024-05-01 00:00:00", status=None),
        request(6, status="Open"),
        request(7, submitted_at="2024-08-01 00:00:00"),
    ]
    inputs = write_inputs(
        data_dir, tmp_path, service_requests=rows, departments=[{"department_id": 61}]
    )
    backlog_df = reports.month_end_backlog(spark, inputs, datetime(2024, 8, 15)).drop(
        "department_id", "department_name"
    )
    assert_rows(
        backlog_df,
        [
            (date(2024, 5, 1), 6, 1, 5),
            (date(2024, 6, 1), 0, 1, 4),
            (date(2024, 7, 1), 0, 0, 4),
        ],
    )


def test_unvisited_open_requests_ignores_void_and_test_visits(
    spark, data_dir, tmp_path
):
    outcomes = [(1, "TEST"), (2, "Void"), (3, None), (4, "Void"), (4, "Follow-up")]
    visit_rows = [
        {"visit_id": n, "request_id": request_id, "outcome": outcome}
        for n, (request_id, outcome) in enumerate(outcomes)
    ]
    open_requests = [request(n, status="Open") for n in range(1, 6)]
    inputs = write_inputs(
        data_dir, tmp_path, service_requests=open_requests, crew_visits=visit_rows
    )
    assert_rows(
        visits.unvisited_open_requests(spark, inputs).select("request_id"),
        [(1,), (2,), (5,)],
    )
