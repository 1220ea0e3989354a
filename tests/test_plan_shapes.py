"""Test the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from casemill.plans import audits, exports, features, marts, reports, staging, visits


def get_formatted_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_staging_shuffles_once_after_map_side_deduplication(spark, data_dir):
    plan = get_formatted_plan(staging.stage_requests(spark, data_dir))
    assert (
        count_plan_nodes(plan, "Exchange") == 1 and "row_number(), 1, Partial" in plan
    )


def test_small_dimensions_are_broadcast_without_extra_shuffles(spark, data_dir):
    plan = get_formatted_plan(marts.enrich_requests(spark, data_dir))
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "BroadcastHashJoin"),
    ) == (1, 4)


def test_large_dimension_is_salted_instead_of_broadcast(spark, data_dir, no_broadcast):
    plan = get_formatted_plan(marts.load_enriched_requests(spark, data_dir))
    assert count_plan_nodes(plan, "SortMergeJoin") == 1 and re.search(
        r"hashpartitioning\(service_id#\w+, _salt", plan
    )


def test_hot_key_detection_does_not_recompute_staging(spark, data_dir, no_broadcast):
    enriched = marts.load_enriched_requests(spark, data_dir)
    enriched.collect()
    final_plan = get_formatted_plan(enriched).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 2


def test_orphan_visit_check_prunes_columns_and_pushes_down_filter(spark, data_dir):
    plan = get_formatted_plan(visits.check_orphan_visits(spark, data_dir))
    assert (
        "ReadSchema: struct<request_id:bigint,status:string>" in plan
        and "EqualTo(outcome,Fixed)" in plan
    )


def test_labelled_rows_scan_prunes_columns(spark, data_dir):
    assert "ReadSchema: struct<sla_met:int>" in get_formatted_plan(
        features.labelled_rows(spark, data_dir).select("sla_met")
    )


@pytest.mark.parametrize(
    "job",
    [
        visits.visit_distances,
        visits.visit_url_fields,
        exports.unpivot_requests,
        exports.request_surrogate_keys,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, data_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_formatted_plan(job(spark, data_dir))
    )


@pytest.mark.parametrize(
    "job", [reports.weekly_district_volume, audits.compare_cleaning_policies]
)
def test_grids_and_comparisons_avoid_cartesian_and_nested_loop_joins(
    spark, data_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop", get_formatted_plan(job(spark, data_dir))
    )
