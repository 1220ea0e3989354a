"""Jobs on the crew visit log: data quality checks, costs, trip distances and URL parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.arithmetic import (
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from casemill.functions.columns import null_as_false
from casemill.functions.geo import UNITS_PER_MILE, haversine_distance
from casemill.functions.web import url_host, url_parameter, url_path
from casemill.operators.joins import anti_join, lookup_join
from casemill.operators.sets import union_all
from casemill.plans.analyst import CLOSED_STATUSES
from casemill.plans.inputs import Inputs, read_input
from casemill.plans.registry import job
from casemill.plans.staging import staged_requests
from casemill.quality import checks
from casemill.quality.inspections import find_duplicate_rows
from casemill.quality.suite import rule_violations

# Outcomes that mark an entry as not a real visit, and the labour cost at or above which a data entry error is assumed.
FORBIDDEN_OUTCOMES = ("TEST", "Void")
LABOUR_LIMIT_CENTS = 1_000_000


@job
def check_visit_rows(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return one row per visit and violated rule, for the crews' office to correct."""
    visits_df = read_input(spark, data_dir, "crew_visits")
    cost = F.col("labour_cents").cast("bigint") + F.col("material_cents")
    rules = [
        checks.check_accepted_range("to_lat", -90, 90).but(name="latitude_range"),
        checks.check_accepted_range(
            "labour_cents", 0, LABOUR_LIMIT_CENTS, "neither"
        ).but(name="labour_range"),
        checks.check_expression("rebate_cents", F.col("rebate_cents") <= cost).but(
            name="rebate_within_cost"
        ),
        checks.check_expression(
            "outcome", ~F.col("outcome").isin(*FORBIDDEN_OUTCOMES)
        ).but(name="forbidden_outcome"),
        checks.check_not_empty_string("outcome").but(name="blank_outcome"),
        checks.check_not_null("started_at").but(name="start_missing"),
    ]
    booking_key = ["request_id", "crew_id", "started_at"]
    duplicates_df = find_duplicate_rows(
        visits_df.select("visit_id", *booking_key), booking_key
    ).select("visit_id", F.lit("repeated_booking"))
    return visits_df.select(
        "visit_id", F.explode(rule_violations(rules).rule).alias("rule")
    ).union(duplicates_df)


@job
def check_orphan_visits(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return visits reported as fixed whose request is unknown or has no record with a closed status."""
    visits_df, requests_df = (
        read_input(spark, data_dir, name)
        for name in ("crew_visits", "service_requests")
    )
    fixed_df = (
        visits_df.filter(F.col("outcome") == "Fixed")
        .select("visit_id", "request_id")
        .dropna()
    )
    flag_dfs = [
        fixed_df.select("request_id", F.lit(True).alias("visited")),
        requests_df.select(
            "request_id",
            null_as_false(F.col("status").isin(*CLOSED_STATUSES)).alias("closed"),
        ),
    ]
    # Aggregating the union of both tables leaves only the few invalid IDs, whereas a join would keep every request.
    orphans_df = (
        union_all(flag_dfs, allow_missing=True)
        .groupBy("request_id")
        .agg(F.bool_or("visited").alias("visited"), F.bool_or("closed").alias("closed"))
        .filter("visited AND closed IS NOT TRUE")
    )
    reason = F.when(F.isnull("closed"), "unknown_request").otherwise("not_closed")
    return lookup_join(fixed_df, orphans_df, "request_id", "inner").select(
        "visit_id", "request_id", reason.alias("reason")
    )


@job
def check_visit_overlaps(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return visits whose time range is malformed or overlaps the same crew's next visit."""
    visits_df = read_input(spark, data_dir, "crew_visits").select(
        "visit_id", "crew_id", "started_at", "ended_at"
    )
    overlap_check = checks.check_exclusive_ranges(
        "started_at", "ended_at", ["crew_id"], tie_break=["visit_id"]
    )
    return overlap_check.offending_rows(visits_df)


@job
def unvisited_open_requests(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return open requests with no crew booking, for the dispatchers to assign.

    Test and void entries do not count as bookings; entries with no outcome yet do.
    """
    open_df = staged_requests(spark, data_dir).filter(F.col("status") == "Open")
    details_df = open_df.select(
        "request_id", "department_id", "district_id", "priority", "submitted_at"
    )
    bookings_df = read_input(spark, data_dir, "crew_visits").filter(
        ~null_as_false(F.col("outcome").isin(*FORBIDDEN_OUTCOMES))
    )
    return anti_join(details_df, bookings_df, "request_id")


@job
def visit_costs(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute each visit's cost before and after rebate, treating nulls as 0, and its material-to-labour ratio."""
    gross_cents = safe_add("labour_cents", "material_cents")
    return read_input(spark, data_dir, "crew_visits").select(
        "visit_id",
        gross_cents.alias("gross_cents"),
        safe_subtract(gross_cents, "rebate_cents").alias("net_cents"),
        safe_divide("material_cents", "labour_cents").alias("material_per_labour"),
    )


@job
def visit_distances(
    spark: SparkSession, data_dir: Inputs, longest_km: float = 50.0, buckets: int = 10
) -> DataFrame:
    """Compute and bucket trip distances (miles and km). Trips of ``longest_km`` or more go in an overflow bucket."""
    return (
        read_input(spark, data_dir, "crew_visits")
        .select(
            "visit_id",
            haversine_distance("from_lat", "from_lon", "to_lat", "to_lon").alias(
                "miles"
            ),
        )
        .withColumn("km", F.col("miles") * UNITS_PER_MILE["km"])
        .withColumn("km_bucket", width_bucket("km", 0.0, longest_km, buckets))
    )


@job
def visit_url_fields(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Extract each job URL's host, path, UTM source and ID, to show which tools crews use to open job sheets."""
    return read_input(spark, data_dir, "crew_visits").select(
        "visit_id",
        url_host("job_url").alias("host"),
        url_path("job_url").alias("path"),
        url_parameter("job_url", "utm_source").alias("utm_source"),
        url_parameter("job_url", "id").alias("id_parameter"),
    )
