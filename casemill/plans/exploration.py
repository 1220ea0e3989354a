"""Exploratory analysis of the requests: column profiles, distributions, group comparisons and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.dates import month_start
from casemill.operators.aggregates import (
    most_frequent_values,
    group_rate,
    group_stats,
    with_overall_group,
)
from casemill.operators.quantiles import approximate_quantiles
from casemill.operators.ranking import rank_summary_rows
from casemill.operators.reshape import unpivot
from casemill.plans.analyst import load_cleaned_requests, load_repaired_requests
from casemill.plans.inputs import (
    PRIORITIES,
    REQUEST_COLUMNS,
    REQUEST_ID_COLUMNS,
    Inputs,
    read_input,
)
from casemill.plans.marts import join_dimensions, read_dimensions
from casemill.plans.registry import job
from casemill.plans.staging import staged_requests
from casemill.scratch import checkpoint
from casemill.stats import charts, correlation
from casemill.stats.describe import describe, profile
from casemill.stats.ranks import mann_whitney

HOURS_COLUMN = "resolution_hours"

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def _load_hours_by_channel(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    hours_df = load_repaired_requests(spark, data_dir).select(
        "channel_id", HOURS_COLUMN
    )
    return join_dimensions(hours_df, read_dimensions(spark, data_dir, "channels"))


@job
def top_raw_values(spark: SparkSession, data_dir: Inputs, size: int = 20) -> DataFrame:
    """Return the most frequent values and distinct count of each raw column, to expose inconsistent spellings."""
    return most_frequent_values(
        read_input(spark, data_dir, "service_requests"), REQUEST_COLUMNS, size
    )


@job
def profile_columns(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Profile each cleaned column: completeness, cardinality, and summary statistics or the most frequent string."""
    return profile(load_cleaned_requests(spark, data_dir), REQUEST_ID_COLUMNS)


@job
def resolution_summary(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Summarize the distribution of resolution time. It is skewed, so reports show the median alongside the mean."""
    return describe(load_repaired_requests(spark, data_dir), HOURS_COLUMN)


@job
def group_performance(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Aggregate resolution time and SLA rate by channel, digital flag, priority and service, ranking by median time."""
    group_columns = ["channel_name", "is_digital", "priority", "service_id"]
    cleaned_df = load_cleaned_requests(spark, data_dir, "channels").select(
        HOURS_COLUMN, "sla_met", *group_columns
    )
    long_df = unpivot(
        cleaned_df,
        [HOURS_COLUMN, "sla_met"],
        field_name="group_by",
        value_name="group_value",
    )
    extra_aggs = [
        F.count("*").alias("row_count"),
        group_rate("sla_met").alias("sla_met_pct"),
    ]
    stats_df = group_stats(
        long_df.dropna(subset="group_value"),
        HOURS_COLUMN,
        ["group_by", "group_value"],
        extra_aggs,
    ).select(
        "group_by",
        "group_value",
        "row_count",
        F.col("n").alias("hours_count"),
        *[F.col(stat).alias(f"{stat}_hours") for stat in ("mean", "median", "stddev")],
        "sla_met_pct",
    )
    return rank_summary_rows(
        stats_df, [F.asc_nulls_last("median_hours"), "group_value"], ["group_by"]
    )


@job
def correlation_matrix(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute pairwise correlations between resolution time, target resolution time and satisfaction score."""
    columns = [HOURS_COLUMN, "target_resolution_hours", "satisfaction_score"]
    return correlation.correlation_matrix(
        load_cleaned_requests(spark, data_dir), columns
    )


@job
def digital_gap_test(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Test whether digital channels resolve faster and by how much, using Mann-Whitney U as the times are skewed."""
    column_renames = {
        "n1": "n_digital",
        "n2": "n_other",
        "median1": "median_digital",
        "median2": "median_other",
    }
    return mann_whitney(
        _load_hours_by_channel(spark, data_dir), HOURS_COLUMN, F.col("is_digital")
    ).withColumnsRenamed(column_renames)


@job
def resolution_histogram(
    spark: SparkSession, data_dir: Inputs, bins: int = 50
) -> DataFrame:
    """Compute histogram bins for resolution time."""
    return charts.histogram(load_repaired_requests(spark, data_dir), HOURS_COLUMN, bins)


@job
def resolution_density(
    spark: SparkSession, data_dir: Inputs, points: int = 200
) -> DataFrame:
    """Compute kernel density estimates of resolution time, overall and per priority, for density and violin plots."""
    grouped_df = with_overall_group(
        load_repaired_requests(spark, data_dir), "priority", PRIORITIES, "group_name"
    )
    return charts.density(
        grouped_df, HOURS_COLUMN, "group_name", points
    ).withColumnRenamed(HOURS_COLUMN, "hours")


@job
def channel_box_stats(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute box plot statistics for resolution time per channel, ranked by ascending median."""
    box_stats_df = charts.box_stats(
        _load_hours_by_channel(spark, data_dir), HOURS_COLUMN, "channel_name"
    )
    return rank_summary_rows(box_stats_df, ["median", "channel_name"]).select(
        "channel_name", "position", *box_stats_df.columns[1:]
    )


@job
def approx_resolution_quantiles(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute approximate quartiles and p95 of resolution time per service and month in a single aggregation."""
    staged_df = staged_requests(spark, data_dir).withColumn(
        "month_start", month_start("submitted_at")
    )
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return approximate_quantiles(
        staged_df, HOURS_COLUMN, quantiles, ["service_id", "month_start"]
    )


@job
def approx_distinct_counts(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Estimate distinct requests and districts per service and overall, in one scan that shuffles only HLL sketches."""
    sketch_columns = {
        "requests_estimate": "request_id",
        "districts_estimate": "district_id",
    }
    per_service_df = checkpoint(
        read_input(spark, data_dir, "service_requests")
        .groupBy(F.lit("service").alias("scope"), "service_id")
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_columns.items()
            ],
        )
    )
    overall_df = per_service_df.agg(
        F.lit("all").alias("scope"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *[
            F.hll_union_agg(name, allowDifferentLgConfigK=True).alias(name)
            for name in sketch_columns
        ],
    )
    combined_df = per_service_df.unionByName(overall_df, allowMissingColumns=True)
    return combined_df.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )
