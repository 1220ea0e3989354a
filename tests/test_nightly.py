"""Tests for the nightly job and the CLI."""

import contextlib
import io
import json
import os
from pathlib import Path

import pytest

from casemill import cli
from casemill.plans import nightly, scoring
from casemill.plans.deliveries_sql import INGEST_REQUEST_FILES, MERGE_LATE_DELIVERIES
from casemill.plans.marts import FEATURES_TABLE
from casemill.plans.marts_sql import ENRICH_REQUESTS
from casemill.plans.visits_sql import VISIT_COSTS
from casemill.sources.delimited import write_csv
from casemill.streaming.alerts import read_alerts
from tests.support import to_pandas, assert_matches_sql, request, write_inputs


def command(*args):
    """Run a CLI command and return its exit code and the parsed JSON lines from stdout."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        exit_code = cli.main([str(arg) for arg in args])
    return exit_code, [json.loads(line) for line in stdout.getvalue().splitlines()]


def index_step_events(events):
    return {event["step"]: event for event in events if event["event"] == "step"}


def test_failed_check_skips_downstream_steps(spark, odd_dir, store):
    steps = to_pandas(nightly.nightly_run(spark, odd_dir, store), "step")
    assert list(steps.status[list(nightly.STEPS)]) == [
        "ok",
        "ok",
        "ok",
        "failed",
        "skipped",
        "skipped",
    ]
    assert (steps.row_count.notna() == (steps.status == "ok")).all()
    assert "accepted_values" in json.loads(steps.summary["transform"])["error"]
    assert not store.exists(scoring.PREDICTIONS)


def test_check_command_exits_nonzero_on_error(spark, odd_dir):
    exit_code, events = command("check", "--data", odd_dir)
    assert exit_code == 1 and sum(event["event"] == "check" for event in events) == 34


@pytest.mark.parametrize("job", ["build_warehouse", "source_freshness"])
def test_run_command_exits_nonzero_on_error_status(spark, data_dir, tmp_path, job):
    input_dir = write_inputs(
        data_dir, tmp_path, service_requests=[request(1, status="Lost")]
    )
    assert (
        command("run", job, "--data", input_dir, "--output", tmp_path / "out")[0] == 1
    )


def test_documented_job_list_is_up_to_date(capsys):
    assert cli.main(["jobs"]) == 0
    assert capsys.readouterr().out == (
        Path(__file__).parents[1] / "docs" / "jobs.md"
    ).read_text(encoding="utf-8")


def test_run_command_runs_job_by_name(spark, data_dir, tmp_path):
    assert (
        command("run", "visit_costs", "--data", data_dir, "--output", tmp_path / "out")[
            0
        ]
        == 0
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path / "out")), data_dir, VISIT_COSTS)
