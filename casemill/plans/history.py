"""SCD Type 2 history of the service catalogue, and SLA restatement after target changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.columns import flag
from casemill.operators.history import as_of_join, scd2_snapshot
from casemill.plans.inputs import Inputs, read_input
from casemill.plans.marts import load_enriched_requests
from casemill.plans.registry import job
from casemill.sources.store import Store

SERVICE_HISTORY_TABLE = "snapshots.scd_services"
TRACKED_COLUMNS = ("service_name", "category", "target_resolution_hours")


@job
def service_history(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Merge new service catalogue snapshots into the SCD Type 2 table, preserving earlier versions."""
    store = store or Store(spark)
    history = (
        store.read(SERVICE_HISTORY_TABLE)
        if store.exists(SERVICE_HISTORY_TABLE)
        else None
    )
    snapshots = read_input(spark, data_dir, "service_captures")
    return store.replace(
        SERVICE_HISTORY_TABLE,
        scd2_snapshot(history, snapshots, "service_id", TRACKED_COLUMNS),
    )


@job
def sla_restatement(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Compare SLA rates per service and month under the target as of submission and under the current target."""
    targets = service_history(spark, data_dir, store).select(
        "service_id",
        "valid_from",
        "valid_to",
        F.col("target_resolution_hours").alias("target_then"),
    )
    requests = load_enriched_requests(spark, data_dir).dropna(
        subset=["sla_met", "submitted_at"]
    )
    requests = requests.select(
        "service_id",
        "submitted_at",
        "submitted_month_start",
        "resolution_hours",
        "sla_met",
    )
    met_historical_target = flag(F.col("resolution_hours") <= F.col("target_then"))
    return (
        as_of_join(requests, targets, "service_id", "submitted_at")
        .groupBy("service_id", F.col("submitted_month_start").alias("month_start"))
        .agg(
            F.count("*").alias("judged"),
            F.sum(met_historical_target).alias("met_then"),
            F.sum("sla_met").alias("met_now"),
            F.count_if(F.isnull("target_then")).alias("without_target_then"),
            F.count_if(met_historical_target != F.col("sla_met")).alias("flipped"),
            F.avg(met_historical_target).alias("rate_then"),
            F.avg("sla_met").alias("rate_now"),
        )
    )
