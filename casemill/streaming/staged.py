"""Streaming jobs that incrementally update the staged requests and the backlog mart.

The preferred record of every request is too much data for a state store, so the staged table serves as the state.
Both jobs write to that table, so run only one per store; :func:`maintain_backlog` does the work of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.operators.sets import union_all
from casemill.plans.marts import BACKLOG_MART_TABLE, compute_backlog, monthly_activity
from casemill.plans.staging import clean_rows, get_staged_table
from casemill.sources.keyed_table import UpsertResult, KeyedTable
from casemill.sources.store import Store
from casemill.streaming.inbox import Inbox

ACTIVITY_TABLE = "intermediate.department_activity"
CHECKPOINT_NAME = "staged_requests"


def maintain_staged(spark: SparkSession, inbox: Inbox, store: Store) -> StreamingQuery:
    """Clean incoming rows and upsert them into the staged table, following the staging deduplication rules."""
    writer = inbox.writer(clean_rows(inbox.read(spark)), store, CHECKPOINT_NAME)
    return writer.foreachBatch(
        lambda batch_df, batch_id: get_staged_table(store).upsert(batch_df)
    ).start()


def maintain_backlog(
    spark: SparkSession, inbox: Inbox, store: Store, departments_df: DataFrame
) -> StreamingQuery:
    """Upsert incoming rows into the staged table and refresh the backlog mart.

    When a request is updated, its old contribution is subtracted from the counts and its new one is added, so each
    micro-batch aggregates only the requests it changed.
    """
    staged_table = get_staged_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delta = staged_table.upsert(batch_df)
        store.replace(
            BACKLOG_MART_TABLE,
            compute_backlog(
                _refresh_activity(store, staged_table, delta), departments_df
            ),
        )

    return (
        inbox.writer(clean_rows(inbox.read(spark)), store, CHECKPOINT_NAME)
        .foreachBatch(process_batch)
        .start()
    )


def _refresh_activity(
    store: Store, staged_table: KeyedTable, delta: UpsertResult
) -> DataFrame:
    """Update and return the stored monthly activity counts.

    The counts are tagged with the staged table version they were derived from. If they are more than one upsert
    behind, for example after an interrupted run or another job's merge, they are fully recomputed.
    """
    latest_version = staged_table.state().version
    is_incremental = store.reflects(ACTIVITY_TABLE, latest_version - 1)
    activity_df = (
        _apply_activity_delta(store.read(ACTIVITY_TABLE), delta)
        if is_incremental
        else monthly_activity(staged_table.read())
    )
    return store.replace(ACTIVITY_TABLE, activity_df, source_version=latest_version)


def _apply_activity_delta(activity_df: DataFrame, delta: UpsertResult) -> DataFrame:
    """Apply the latest upsert to the monthly counts.

    Months left with no requests are dropped, since they may have been the first or last month of the range.
    """
    group_keys = ["department_id", "month_start"]
    count_cols = [name for name in activity_df.columns if name not in group_keys]
    added_df, removed_df = map(monthly_activity, delta)
    combined_df = union_all(
        [
            activity_df,
            added_df,
            removed_df.withColumns({name: -F.col(name) for name in count_cols}),
        ]
    )
    return (
        combined_df.groupBy(*group_keys)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter("requests_opened > 0")
    )
