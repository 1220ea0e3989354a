"""Baseline predictors and their evaluation metrics. A trained model must outperform these to be worth running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemill.functions.sla import SLA_BANDS
from casemill.functions.text import ordinal_encode
from casemill.ml import metrics
from casemill.operators.aggregates import with_overall_group
from casemill.plans.inputs import PRIORITIES, Inputs
from casemill.plans.marts import load_enriched_requests
from casemill.plans.registry import job

CUTOFF_PERCENTAGES = range(5, 100, 5)


@job
def target_forecast_errors(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute regression metrics for predicting resolution time with the service target, overall and per priority."""
    grouped_df = with_overall_group(
        load_enriched_requests(spark, data_dir), "priority", PRIORITIES, "group_name"
    )
    return metrics.regression_metrics(
        grouped_df, "resolution_hours", "target_resolution_hours", ["group_name"]
    )


def _compute_band_confusion(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    labeled_df = load_enriched_requests(spark, data_dir, "channels").dropna(
        subset="resolution_band"
    )
    counts_df = labeled_df.groupBy("priority", "is_digital", "resolution_band").count()
    group_window = Window.partitionBy("priority", "is_digital")
    frequency_window = group_window.orderBy(
        F.desc("count"), ordinal_encode("resolution_band", SLA_BANDS)
    )
    predictions_df = counts_df.withColumn(
        "guess", F.first("resolution_band").over(frequency_window)
    )
    return metrics.confusion_matrix(
        predictions_df, "resolution_band", "guess", SLA_BANDS, weight="count"
    )


@job
def band_confusion_matrix(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Build the confusion matrix for predicting the most frequent resolution band per priority and channel type."""
    return _compute_band_confusion(spark, data_dir).withColumnRenamed(
        "row_count", "requests"
    )


@job
def band_classification_report(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute precision, recall, F1 and accuracy from :func:`band_confusion_matrix`, per band and averaged."""
    return metrics.classification_report(_compute_band_confusion(spark, data_dir))


@job
def miss_threshold_sweep(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute the precision and recall of SLA miss alerts at each cutoff.

    A request is flagged when the SLA rate for its service, priority and channel type is below the cutoff.
    """
    group_keys = ["service_id", "priority", "is_digital"]
    counts_df = (
        load_enriched_requests(spark, data_dir, "channels")
        .dropna(subset="sla_met")
        .groupBy(*group_keys, "sla_met")
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    sla_rate = F.sum(F.col("count") * F.col("sla_met")).over(group_window) / F.sum(
        "count"
    ).over(group_window)
    cutoffs = [percentage / 100 for percentage in CUTOFF_PERCENTAGES]
    sweep_df = metrics.threshold_sweep(
        counts_df.withColumn("rate", sla_rate),
        "rate",
        F.col("sla_met") == 0,
        cutoffs,
        "count",
    )
    return sweep_df.select(
        F.round(F.col("cutoff") * 100).cast("int").alias("cutoff_pct"),
        *sweep_df.columns[1:],
    )
