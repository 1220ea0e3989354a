"""Jobs that ingest district holiday feeds and measure the effect of holidays on SLA performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.parsing import parse_iso_date
from casemill.operators.aggregates import group_stats
from casemill.operators.joins import lookup_join
from casemill.plans.inputs import Inputs, read_input
from casemill.plans.marts import load_enriched_requests
from casemill.plans.registry import job
from casemill.reporting import report, collect_value_counts
from casemill.scratch import checkpoint, columnar_checkpoint
from casemill.sources.feeds import (
    RecordedTransport,
    RetryPolicy,
    Transport,
    fetch_feeds,
)
from casemill.sources.store import Store

HOLIDAYS_TABLE = "landing.public_holidays"
FEED_ERRORS_TABLE = "audit.feed_problems"

# Read holidays as strings and parse each separately, so that one malformed element does not invalidate the array.
FEED_SCHEMA = "feed string, version string, coverage struct<`from`: string, `to`: string>, count int, holidays array<string>"
HOLIDAY_SCHEMA = "date string, name string, scope string"


@job
def fetch_holiday_feeds(
    spark: SparkSession,
    data_dir: Inputs,
    policy: RetryPolicy = RetryPolicy(),
    transport: Transport = RecordedTransport(),
) -> DataFrame:
    """Fetch each feed and return its outcome. By default, recorded responses are replayed instead of network calls."""
    feeds = read_input(spark, data_dir, "holiday_feeds").drop("fallback_body")
    return fetch_feeds(feeds, transport, policy).drop("replies")


def _fetch_feed_documents(
    feeds: DataFrame, transport: Transport, policy: RetryPolicy
) -> DataFrame:
    """Fetch each feed and parse ``holidays`` from the response or the fallback body; null if neither is usable."""
    return fetch_feeds(feeds, transport, policy, fallback="fallback_body").select(
        "district_id",
        "url",
        "outcome",
        F.when(F.col("outcome") == "ok", "api").otherwise("fixture").alias("source"),
        F.from_json("body", FEED_SCHEMA)["holidays"].alias("holidays"),
    )


def _flatten_holidays(documents: DataFrame) -> DataFrame:
    exploded = documents.select(
        "district_id", "source", F.posexplode("holidays").alias("index", "element")
    )
    return exploded.withColumn(
        "holiday", F.from_json("element", HOLIDAY_SCHEMA)
    ).select(
        "district_id",
        (F.col("index") + 1).alias("position"),
        parse_iso_date("holiday.date").alias("holiday_date"),
        "holiday.name",
        "holiday.scope",
        "source",
    )


def land_holidays(
    feeds: DataFrame,
    store: Store,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
) -> dict:
    """Overwrite the holiday landing table and the audit table of failed or fallback feeds, and report row counts."""
    documents = checkpoint(_fetch_feed_documents(feeds, transport, policy))
    error_type = F.when(F.isnull("holidays"), "failed").when(
        F.col("source") == "fixture", "fell back"
    )
    errors = documents.select(
        "district_id", "url", "outcome", error_type.alias("problem")
    ).dropna(subset="problem")
    stored_holidays, stored_errors = store.replace_all(
        {HOLIDAYS_TABLE: _flatten_holidays(documents), FEED_ERRORS_TABLE: errors}
    ).values()
    return report(
        "ingest_holiday_feeds",
        rows=stored_holidays.count(),
        problems=collect_value_counts(stored_errors, "problem"),
    )


@job
def ingest_holiday_feeds(
    spark: SparkSession,
    data_dir: Inputs,
    store: Store | None = None,
    transport: Transport = RecordedTransport(),
) -> DataFrame:
    """Ingest one row per feed and holiday. Unavailable feeds use their fallback body so the nightly run continues."""
    store = store or Store(spark)
    land_holidays(read_input(spark, data_dir, "holiday_feeds"), store, transport)
    return store.read(HOLIDAYS_TABLE)


@job
def holiday_sla_effect(
    spark: SparkSession, data_dir: Inputs, transport: Transport = RecordedTransport()
) -> DataFrame:
    """Compute each service's SLA rate and median resolution hours for holidays, weekends and workdays.

    Holidays come from the feed of the request's district. Requests with no submission timestamp, or from a district
    whose feed has no valid dates, are classified as 'unknown'.
    """
    holidays = _flatten_holidays(
        _fetch_feed_documents(
            read_input(spark, data_dir, "holiday_feeds"), transport, RetryPolicy()
        )
    )
    # A district's dates come from a single document, so they fit in one array value and only one join is needed.
    calendars = holidays.dropna(subset="holiday_date").groupBy("district_id")
    calendars = columnar_checkpoint(
        calendars.agg(F.collect_set("holiday_date").alias("days_off"))
    )
    submitted_date = F.col("submitted_at").cast("date")
    day_type = (
        F.when(submitted_date.isNull() | F.isnull("days_off"), "unknown")
        .when(F.array_contains("days_off", submitted_date), "holiday")
        .when(F.col("is_weekend") == 1, "weekend")
        .otherwise("workday")
    )
    sla_columns = ["service_id", "sla_met", "resolution_hours"]
    requests = load_enriched_requests(spark, data_dir).select(
        "district_id", "submitted_at", "is_weekend", *sla_columns
    )
    classified = lookup_join(requests, calendars, "district_id").select(
        day_type.alias("day_type"), *sla_columns
    )
    aggregations = [
        F.count("*").alias("requests"),
        F.count("sla_met").alias("judged"),
        F.avg("sla_met").alias("sla_met_rate"),
    ]
    return group_stats(
        classified, "resolution_hours", ["service_id", "day_type"], aggregations
    ).select(
        "service_id",
        "day_type",
        "requests",
        "judged",
        "sla_met_rate",
        F.col("median").alias("median_hours"),
    )
