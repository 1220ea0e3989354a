"""Data quality monitoring for incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.plans.staging import clean_rows
from casemill.sources.store import Store
from casemill.streaming.inbox import Inbox

INTAKE_QUALITY_TABLE = "audit.intake_quality"

# The state stays small regardless of input volume, and each state partition writes a file per micro-batch.
STATE_PARTITIONS = 4


def count_daily_faults(raw_df: DataFrame) -> DataFrame:
    """Count raw rows and data quality issues by submission date and channel (batch or streaming)."""
    cleaned_df = clean_rows(
        raw_df.withColumn("raw_priority", F.col("priority")), keep=("raw_priority",)
    )
    return cleaned_df.groupBy(
        F.col("submitted_at").cast("date").alias("submitted_date"), "channel_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("status") == "Open").alias("open_rows"),
        F.count_if("has_invalid_duration").alias("invalid_durations"),
        F.count_if("has_impossible_timestamps").alias("impossible_timestamps"),
        F.count_if(F.col("priority") != F.col("raw_priority")).alias(
            "repaired_priorities"
        ),
    )


def monitor_intake(spark: SparkSession, inbox: Inbox, store: Store) -> StreamingQuery:
    """Stream :func:`count_daily_faults` to the intake quality table.

    The state is only one row per date and channel, so each micro-batch overwrites the whole table.
    """

    def write_batch(counts_df: DataFrame, batch_id: int) -> None:
        store.replace(INTAKE_QUALITY_TABLE, counts_df)

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    writer = inbox.writer(
        count_daily_faults(inbox.read(session)), store, "intake_quality"
    )
    return writer.outputMode("complete").foreachBatch(write_batch).start()
