"""The command line. Figures go to standard output as JSON lines, and the exit code is non-zero on failure."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
import sys
from collections.abc import Sequence
from itertools import groupby
from pathlib import Path

from pyspark.sql import SparkSession

from casemill import reporting
from casemill.ml.trees import TreeSettings
from casemill.plans import nightly, raw_layer
from casemill.plans.inputs import (
    DatabaseInputs,
    Inputs,
    RawLayerInputs,
    StagedInputs,
    read_input,
)
from casemill.plans.marts import read_dimensions
from casemill.plans.registry import get_all_jobs
from casemill.plans.scoring import load_or_train_sla_model
from casemill.plans.warehouse import warehouse_checks
from casemill.session import build_session
from casemill.sources.database import Database
from casemill.sources.feeds import HttpTransport, RecordedTransport
from casemill.sources.store import Store
from casemill.streaming import alerts, intake, staged
from casemill.streaming.inbox import Inbox


class _Printer(logging.StreamHandler):
    """Prints the reported figures, and notes whether any of them tells of a failed step or check."""

    has_failure = False

    def emit(self, record: logging.LogRecord) -> None:
        self.has_failure |= record.figures.get("status") in ("error", "failed")
        super().emit(record)


def _build_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    return Store(spark, options.warehouse, options.catalog, options.catalog_prefix)


def _build_database(url: str, options: argparse.Namespace) -> Database:
    return Database(
        url,
        (
            json.loads(Path(options.jdbc_properties).read_text())
            if options.jdbc_properties
            else {}
        ),
    )


def _resolve_inputs(store: Store, options: argparse.Namespace) -> Inputs:
    if options.from_database:
        return DatabaseInputs(
            options.data,
            _build_database(options.from_database, options),
            options.extract_table,
        )
    if options.from_raw:
        return RawLayerInputs(options.data, store)
    return StagedInputs(options.data, store) if options.from_staged else options.data


def _build_tree_settings(options: argparse.Namespace) -> TreeSettings:
    return TreeSettings(options.max_training_rows, options.bins)


def _list_jobs(options: argparse.Namespace) -> None:
    def summary(documented) -> str:
        return re.sub(r"(:\w+:)?`+", "`", inspect.getdoc(documented).splitlines()[0])

    print(
        "# Jobs\n\nAs printed by `python -m casemill jobs`. Run one with `python -m casemill run JOB --data DATA`."
    )
    for module, jobs in groupby(
        sorted(get_all_jobs().values(), key=lambda job: job.__module__),
        inspect.getmodule,
    ):
        print(f"\n## {module.__name__}\n\n{summary(module)}\n")
        for job in jobs:
            print(f"- `{job.__name__}`: {summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session()
    job = get_all_jobs()[options.job]
    store = _build_store(spark, options)
    offered = {"store": store, "settings": _build_tree_settings(options)}
    taken = inspect.signature(job).parameters
    result = job(
        spark,
        _resolve_inputs(store, options),
        **{name: offered[name] for name in offered if name in taken},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _run_checks(options: argparse.Namespace) -> None:
    warehouse_checks(build_session(), options.data)


def _land(options: argparse.Namespace) -> None:
    spark = build_session()
    store = _build_store(spark, options)
    raw_layer.land_deliveries(spark, RawLayerInputs(options.data, store), store)


def _run_night(options: argparse.Namespace) -> None:
    spark = build_session()
    steps = list(nightly.STEPS)
    store = _build_store(spark, options)
    night = nightly.Night(
        _resolve_inputs(store, options),
        options.request_files,
        options.workbooks,
        options.feeds,
        HttpTransport() if options.live_feeds else RecordedTransport(),
        _build_database(options.to_database, options) if options.to_database else None,
        _build_tree_settings(options),
    )
    chosen = (
        [options.step]
        if options.step
        else steps[steps.index(options.from_step or steps[0]) :]
    )
    nightly.run_steps(spark, night, store, chosen)


def _run_stream(options: argparse.Namespace) -> None:
    spark, data = build_session(), options.data
    store = _build_store(spark, options)
    inbox = Inbox(options.inbox, options.files_per_batch, options.interval)
    if options.stream == "staged":
        query = staged.maintain_staged(spark, inbox, store)
    elif options.stream == "backlog":
        query = staged.maintain_backlog(
            spark, inbox, store, read_input(spark, data, "departments")
        )
    elif options.stream == "intake":
        query = intake.monitor_intake(spark, inbox, store)
    else:
        dimensions = read_dimensions(spark, data, "services", "channels", "districts")
        model = load_or_train_sla_model(spark, data, store)
        earlier = read_input(spark, data, "service_requests")
        query = alerts.score_arrivals(spark, inbox, store, model, dimensions, earlier)
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "casemill", description="Service-desk analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--data", required=True, help="folder of the input tables")
    named = argparse.ArgumentParser(add_help=False, parents=[inputs])
    named.add_argument(
        "--catalog",
        action="store_true",
        help="also enter the tables and views in Spark's catalog",
    )
    named.add_argument(
        "--catalog-prefix",
        default="",
        help="such as dev_, to go before the names of the layers",
    )
    stored = argparse.ArgumentParser(add_help=False, parents=[named])
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    batch = argparse.ArgumentParser(add_help=False)
    extract = batch.add_mutually_exclusive_group()
    extract.add_argument(
        "--from-staged", action="store_true", help="build on the stored staged table"
    )
    extract.add_argument(
        "--from-raw",
        action="store_true",
        help="take the extract and the lists from the raw layer",
    )
    extract.add_argument(
        "--from-database", metavar="URL", help="take the extract from this JDBC address"
    )
    batch.add_argument(
        "--extract-table",
        default="service_requests",
        help="the extract's name in that database",
    )
    batch.add_argument(
        "--jdbc-properties",
        metavar="FILE",
        help="JSON file with the user, password and so on",
    )
    batch.add_argument(
        "--max-training-rows",
        type=int,
        help="most labelled rows that a tree model is fitted on",
    )
    batch.add_argument(
        "--bins",
        type=int,
        default=TreeSettings.bins,
        help="per input, for single and boosted trees",
    )

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    commands.add_parser(
        "check", parents=[inputs], help="grade the data checks"
    ).set_defaults(command=_run_checks)

    run = commands.add_parser("run", parents=[named, batch], help="run one job")
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="JOB", help="a name listed by 'jobs'"
    )
    run.add_argument(
        "--warehouse",
        help="root folder of the stored tables; a scratch folder by default",
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run.set_defaults(command=_run_job)

    land = commands.add_parser(
        "land", parents=[stored], help="add the screened deliveries to the raw extract"
    )
    land.set_defaults(command=_land)

    night = commands.add_parser(
        "nightly", parents=[stored, batch], help="run the nightly steps"
    )
    which = night.add_mutually_exclusive_group()
    which.add_argument("--step", choices=nightly.STEPS, help="run only this step")
    which.add_argument(
        "--from-step", choices=nightly.STEPS, help="restart at this step"
    )
    night.add_argument("--request-files", help="folder of delivered CSV files")
    night.add_argument("--workbooks", help="folder of budget workbooks")
    night.add_argument("--feeds", help="Parquet list of holiday feeds")
    night.add_argument(
        "--live-feeds",
        action="store_true",
        help="call the feeds instead of using recorded replies",
    )
    night.add_argument(
        "--to-database",
        metavar="URL",
        help="also deliver the results to this JDBC address",
    )
    night.set_defaults(command=_run_night)

    stream = commands.add_parser(
        "stream", parents=[stored], help="keep a table current from arriving files"
    )
    stream.add_argument("stream", choices=["staged", "backlog", "intake", "alerts"])
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of raw requests arrive",
    )
    stream.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    stream.add_argument(
        "--interval",
        help="such as '1 minute' to keep watching; by default stop when caught up",
    )
    stream.set_defaults(command=_run_stream)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    printer = _Printer(sys.stdout)
    reporting.LOG.addHandler(printer)
    reporting.LOG.setLevel(logging.INFO)
    try:
        options.command(options)
    finally:
        reporting.LOG.removeHandler(printer)
    return int(printer.has_failure)
