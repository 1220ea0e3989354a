"""Test that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from casemill.operators.joins import star_join
from casemill.plans.inputs import read_input
from casemill.plans.marts import BACKLOG_MART_TABLE
from casemill.plans.marts_sql import DEPARTMENT_BACKLOG
from casemill.plans.staging import get_staged_table
from casemill.plans.staging_sql import STAGE_REQUESTS
from casemill.sources.store import Store
from casemill.streaming import intake, staged
from casemill.streaming.inbox import Inbox
from casemill.streaming.intake_sql import DAILY_FAULTS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_inbox_file,
    read_input_rows,
    request,
)


class FailingStore(Store):
    """Store that simulates a job failure by raising just before a given table is replaced."""

    def __init__(self, store, failing_table):
        super().__init__(store.spark, store.root)
        self.fatal = failing_table

    def replace(self, table, *args, **kwargs):
        if table == self.fatal:
            raise RuntimeError("stopped")
        return super().replace(table, *args, **kwargs)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(str(tmp_path / "inbox"), files_per_batch=1)


def test_staging_and_backlog_recover_from_failures_between_writes(
    spark, odd_dir, store, inbox
):
    rows = read_input_rows(odd_dir, "service_requests")
    departments = read_input(spark, odd_dir, "departments")
    write_inbox_file(odd_dir, inbox.folder, rows[0::3])
    staged.maintain_staged(spark, inbox, store).awaitTermination()
    for batch, failing_table in [
        (rows[1::3], BACKLOG_MART_TABLE),
        (rows[2::3], staged.ACTIVITY_TABLE),
    ]:
        write_inbox_file(odd_dir, inbox.folder, batch)
        with pytest.raises(StreamingQueryException):
            staged.maintain_backlog(
                spark, inbox, FailingStore(store, failing_table), departments
            ).awaitTermination()
        staged.maintain_backlog(spark, inbox, store, departments).awaitTermination()
    assert_matches_sql(get_staged_table(store).read(), odd_dir, STAGE_REQUESTS)
    assert_matches_sql(store.read(BACKLOG_MART_TABLE), odd_dir, DEPARTMENT_BACKLOG)


def test_superseding_record_retracts_previous_count_and_month(
    spark, data_dir, table, store, inbox
):
    departments = table(
        "department_id bigint, department_name string", [(61, "a"), (62, "b")]
    )
    original = request(
        1,
        submitted_at="2024-01-05 09:00:00",
        department_id=62,
        status="Open",
        resolved_at=None,
    )
    for record in (original, request(1)):
        write_inbox_file(data_dir, inbox.folder, [record])
        staged.maintain_backlog(spark, inbox, store, departments).awaitTermination()
    may = date(2024, 5, 1)
    assert_rows(
        store.read(BACKLOG_MART_TABLE),
        [(61, "a", may, 1, 1, 0, 0, None), (62, "b", may, 0, 0, 0, 0, None)],
    )


def test_query_with_trigger_interval_keeps_processing_new_files(
    spark, data_dir, store, inbox
):
    write_inbox_file(data_dir, inbox.folder, [request(1)])
    query = staged.maintain_staged(
        spark, Inbox(inbox.folder, interval="1 second"), store
    )
    try:
        query.processAllAvailable()
        write_inbox_file(data_dir, inbox.folder, [request(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(get_staged_table(store).read().select("request_id"), [(1,), (2,)])


def test_intake_counts_rows_exactly_once_across_restarts(spark, odd_dir, store, inbox):
    rows = read_input_rows(odd_dir, "service_requests")
    write_inbox_file(odd_dir, inbox.folder, rows[1000:])
    intake.monitor_intake(spark, inbox, store).awaitTermination()
    write_inbox_file(odd_dir, inbox.folder, rows[:1000])
    with pytest.raises(StreamingQueryException):
        intake.monitor_intake(
            spark, inbox, FailingStore(store, intake.INTAKE_QUALITY_TABLE)
        ).awaitTermination()
    intake.monitor_intake(spark, inbox, store).awaitTermination()
    assert_matches_sql(store.read(intake.INTAKE_QUALITY_TABLE), odd_dir, DAILY_FAULTS)


def test_streaming_join_salts_hot_keys_from_historical_data(
    spark, data_dir, table, store, inbox, many_partitions
):
    write_inbox_file(
        data_dir,
        inbox.folder,
        [request(n, district_id=1 if n < 300 else n) for n in range(400)],
    )
    districts = table(
        "district_id bigint, name string", [(n, str(n)) for n in range(350)]
    )
    joined = star_join(
        inbox.read(spark),
        {"district_id": districts},
        typical=spark.read.parquet(inbox.folder),
    )
    query = inbox.writer(joined, store, "joined").start(
        store.location("a.joined"), "parquet"
    )
    query.awaitTermination()
    result = spark.read.parquet(store.location("a.joined"))
    expected = [
        (n, "1" if n < 300 else str(n) if n < 350 else None) for n in range(400)
    ]
    assert_rows(result.select("request_id", "name"), expected)
    assert (
        result.filter("district_id = 1")
        .select("_metadata.file_name")
        .distinct()
        .count()
        > 1
    )
