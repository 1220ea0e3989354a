"""Operational reports for departments and districts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.columns import timestamp_ntz_literal
from casemill.functions.dates import day_part, month_start, seconds_between
from casemill.functions.sla import sla_ratio_and_flags
from casemill.functions.text import slugify_name
from casemill.operators.aggregates import group_rate
from casemill.operators.ranking import top_k, top_values
from casemill.operators.reshape import pivot
from casemill.operators.series import (
    date_spine,
    fill_grid,
    month_spine,
    period_change,
    resample_counts,
    running_total,
)
from casemill.plans.analyst import load_repaired_requests
from casemill.plans.inputs import AS_OF, PRIORITIES, STATUSES, Inputs, read_input
from casemill.plans.marts import load_enriched_requests
from casemill.plans.registry import job
from casemill.plans.staging import staged_requests
from casemill.scratch import checkpoint

# Start (inclusive) and end (exclusive) of the reporting calendar. Both are Mondays.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2025, 3, 3)


@job
def most_overdue_requests(
    spark: SparkSession, data_dir: Inputs, size: int = 100, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ``size`` most overdue open requests for each department."""
    target_seconds = F.col("target_resolution_hours").cast("bigint") * 3600
    detail_columns = [
        "request_id",
        "service_id",
        "priority",
        "submitted_at",
        "overdue_seconds",
    ]
    overdue_df = (
        load_enriched_requests(spark, data_dir)
        .withColumn(
            "overdue_seconds",
            seconds_between("submitted_at", timestamp_ntz_literal(as_of))
            - target_seconds,
        )
        .filter("is_open = 1 AND overdue_seconds > 0")
    )
    ranked_df = top_k(
        overdue_df, size, [F.desc("overdue_seconds"), "request_id"], ["department_id"]
    )
    return ranked_df.select("department_id", "position", *detail_columns)


@job
def weekly_district_volume(
    spark: SparkSession,
    data_dir: Inputs,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Count requests per district and week on a zero-filled date spine, with running total and weekly change."""
    week_no = (F.floor(F.datediff("submitted_at", F.lit(start)) / 7) + 1).cast("int")
    weekly_groups = staged_requests(spark, data_dir).groupBy(
        "district_id", week_no.alias("week_no")
    )
    weeks_df = date_spine(spark, "week", start, end).select(
        F.col("period_no").cast("int").alias("week_no"),
        F.col("date_week").cast("date").alias("week_start"),
    )
    districts_df = read_input(spark, data_dir, "districts").select("district_id")
    grid_df = fill_grid(
        districts_df,
        weeks_df,
        weekly_groups.agg(F.count("*").alias("requests")),
        "district_id",
        "week_no",
    )
    window_args = ("requests", "week_no", ["district_id"])
    return grid_df.withColumns(
        {
            "running_requests": running_total(*window_args),
            "change": period_change(*window_args),
        }
    )


@job
def monthly_volume(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Count cleaned requests per calendar month, with the month-over-month change to show the demand trend."""
    monthly_df = resample_counts(
        load_repaired_requests(spark, data_dir), "submitted_at", "requests"
    )
    return monthly_df.withColumn("change", period_change("requests", "month_start"))


@job
def pivot_status_by_district(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Pivot request counts by status and total hours by priority into one row per district, for spreadsheet use."""
    status_counts = pivot("status", STATUSES, prefix="status_")
    priority_hours = pivot(
        "priority",
        PRIORITIES,
        aggregate=lambda column: F.sum(column).cast("double"),
        then=F.zeroifnull("resolution_hours"),
        suffix="_hours",
    )
    return (
        staged_requests(spark, data_dir)
        .groupBy("district_id")
        .agg(*status_counts, *priority_hours)
    )


@job
def district_channel_mix(
    spark: SparkSession, data_dir: Inputs, channels: int = 4
) -> DataFrame:
    """Pivot request counts into one row per district, with a column for each of the top channels by volume.

    ``via_other`` counts the remaining requests, including those with an unknown channel, so each row sums to its total.
    Columns are named after the slugified channel name, or the channel ID if that slug is empty, reserved or not unique.
    """
    channels_df = read_input(spark, data_dir, "channels")
    counts_df = checkpoint(
        staged_requests(spark, data_dir).groupBy("district_id", "channel_id").count()
    )
    top_channels_df = top_values(
        counts_df.join(channels_df, "channel_id", "left_semi"),
        "channel_id",
        channels,
        F.sum("count"),
    )
    top_channels = (
        top_channels_df.join(channels_df, "channel_id").sort("position").collect()
    )
    channel_ids = [row.channel_id for row in top_channels]
    name_slugs = [
        slugify_name(row.channel_name or "").strip("_") for row in top_channels
    ]
    id_slugs = [slugify_name(f"channel_{channel_id}") for channel_id in channel_ids]
    all_slugs = ["", "other", *id_slugs, *name_slugs]
    labels = [
        slug if all_slugs.count(slug) == 1 else fallback
        for slug, fallback in zip(name_slugs, id_slugs)
    ]
    channel_counts = pivot(
        "channel_id", channel_ids, then=F.col("count"), prefix="via_", labels=labels
    )
    other_count = F.sum(
        F.when(F.col("channel_id").isin(channel_ids), 0).otherwise(F.col("count"))
    ).alias("via_other")
    return counts_df.groupBy("district_id").agg(
        F.sum("count").alias("requests"), *channel_counts, other_count
    )


@job
def month_end_backlog(
    spark: SparkSession, data_dir: Inputs, as_of: datetime = AS_OF
) -> DataFrame:
    """Count each department's open requests at every month end up to ``as_of``.

    The backlog mart counts only currently open requests. Here a request also counts as open in the months before it
    was resolved. A request whose status is not Open closes at ``resolved_at``. If that is null or earlier than
    ``submitted_at``, a Resolved request closes in its submission month, and any other (Reopened or null) stays open.
    """
    submitted_month = month_start("submitted_at")
    current_month = month_start(timestamp_ntz_literal(as_of))
    resolved_month = (
        F.when(F.col("status") == "Open", None)
        .when(F.col("resolved_at") >= F.col("submitted_at"), month_start("resolved_at"))
        .when(F.col("status") == "Resolved", submitted_month)
    )
    events_df = (
        staged_requests(spark, data_dir)
        .select(
            "department_id",
            F.posexplode(F.array(submitted_month, resolved_month)).alias(
                "event", "month_start"
            ),
        )
        .filter(F.col("month_start") < current_month)
    )
    monthly_counts_df = checkpoint(
        events_df.groupBy("department_id", "month_start").agg(
            F.count_if(F.col("event") == 0).alias("arrived"),
            F.count_if(F.col("event") == 1).alias("resolved"),
        )
    )
    departments_df = read_input(spark, data_dir, "departments")
    spine_bounds_df = monthly_counts_df.select(
        F.explode(F.array("month_start", F.add_months(current_month, -1))).alias(
            "month"
        )
    )
    grid_df = fill_grid(
        departments_df,
        month_spine(spine_bounds_df, "month"),
        monthly_counts_df,
        "department_id",
        "month_start",
    )
    total_arrived, total_resolved = (
        running_total(name, "month_start", ["department_id"])
        for name in ("arrived", "resolved")
    )
    return grid_df.withColumn("open_at_month_end", total_arrived - total_resolved)


@job
def sla_by_submission_time(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute request volume, SLA compliance rate and mean SLA ratio by submission weekday and part of day."""
    sla_columns = sla_ratio_and_flags("resolution_hours", "target_resolution_hours")
    return (
        load_enriched_requests(spark, data_dir)
        .dropna(subset="submitted_at")
        .groupBy("submitted_dow", day_part("submitted_hour").alias("day_part"))
        .agg(
            F.count("*").alias("requests"),
            group_rate("sla_met").alias("sla_met_pct"),
            F.avg(sla_columns["sla_ratio"]).alias("mean_sla_ratio"),
        )
    )
