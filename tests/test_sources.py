"""Test sources and sinks using synthetic edge-case strings, corrupt files and feed responses."""

import io
import os
import re
import urllib.error
import urllib.request
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from casemill import scratch
from casemill.plans import holidays
from casemill.plans.inputs import SCHEMAS
from casemill.sources import catalog, delimited
from casemill.sources.feeds import (
    HttpTransport,
    RecordedTransport,
    FeedResponse,
    RetryPolicy,
    fetch_feeds,
)
from casemill.sources.keyed_table import KeyedTable
from casemill.sources.store import Store
from casemill.sources.workbooks import scan_workbooks
from tests.support import assert_rows, workbook

EDGE_CASE_TEXTS = [
    None,
    "",
    " pad ",
    "a,b",
    '"',
    '""x',
    "\\",
    '\\"',
    "#é😀",
    "NA",
    "x" * 50_000,
]
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb", "\n"]


@pytest.mark.parametrize(
    "values",
    [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS + LINE_BREAKS],
    ids=["splittable", "multi-line"],
)
def test_csv_round_trip_is_lossless(spark, table, tmp_path, values):
    rows = [
        (text, n, datetime(2024, 3, 10, 2, 30, 0, n), Decimal("1.2500"), text)
        for n, text in enumerate(values)
    ]
    rows.append((None, -1, None, None, None))
    df = table(
        "first string, n int, at timestamp_ntz, amount decimal(18,4), last string", rows
    )
    delimited.write_csv(df, f"{tmp_path}/t")
    assert_rows(delimited.read_typed_csv(spark, f"{tmp_path}/t", df.schema), rows)
    raw_df = delimited.read_raw_csv(
        spark, f"{tmp_path}/t", df.columns, delimited.NULL_VALUES
    )
    assert_rows(
        raw_df.select("n", "last"),
        [(str(row[1]), None if row[0] in ("", "NA") else row[0]) for row in rows],
    )


def test_large_csv_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n" + f'1,"{"x," * 500}"\n' * 10_000)
    df = delimited.read_raw_csv(spark, f"{tmp_path}/t.csv", ["a", "b"])
    assert df.rdd.getNumPartitions() > 1 and df.count() == 10_000


def test_csv_stays_splittable_despite_unescaped_quote_and_multiline_sibling_file(
    spark, tmp_path
):
    (tmp_path / "large.csv").write_text(
        'a,b\n1,a 5" pipe\n' + f'2,"{"x," * 500}"\n' * 20_000
    )
    (tmp_path / "small 1.csv").write_text('a,b\n3,"two ""\nlines"\n')
    df = delimited.read_raw_csv(spark, str(tmp_path), ["a", "b"])
    assert_rows(df.filter("a != '2'"), [("1", 'a 5" pipe'), ("3", 'two "\nlines')])
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_002 and max(partition_sizes) < 10_000


def test_read_raw_csv_raises_on_missing_file_or_header_mismatch(spark, tmp_path):
    with pytest.raises(AnalysisException):
        delimited.read_raw_csv(spark, f"{tmp_path}/t.csv", ["a", "b"])
    (tmp_path / "t.csv").write_text("b,a\n1,2\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        delimited.read_raw_csv(spark, f"{tmp_path}/t.csv", ["a", "b"]).collect()


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {
        "long file+1.csv": [f"line {n}" if n % 9 else "" for n in range(500)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines_df = delimited.read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(
        lines_df,
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_store_replaces_appends_and_publishes(spark, store):
    store.replace("a.t", spark.range(5))
    store.replace("a.t", store.read("a.t").filter("id < 2"))
    assert_rows(spark.table("a__t"), [(0,), (1,)])
    store.append("a.t", spark.range(7, 8))
    assert_rows(Store(spark, store.root).read("a.t"), [(0,), (1,), (7,)])
    with pytest.raises(FileNotFoundError):
        store.read("a.absent")


def test_failed_write_preserves_existing_table(spark, store):
    store.replace("a.t", spark.range(2))
    with pytest.raises((Py4JJavaError, PySparkException)):
        store.replace(
            "a.t",
            spark.range(9).select(
                F.when(F.col("id") < 8, 1).otherwise(F.raise_error("stop"))
            ),
        )
    assert_rows(store.read("a.t"), [(0,), (1,)])
    assert_rows(store.replace("a.t", spark.range(1)), [(0,)])


@pytest.mark.parametrize("rows", [[], [(None, "x"), (1, "y")]])
def test_partitioned_table_preserves_schema_in_store_and_catalog(
    spark, table, tmp_path, rows
):
    store = Store(spark, f"{tmp_path}/ware house,1", in_catalog=True)
    store.replace("shelf.t", spark.range(3))
    store.replace(
        "shelf.t", table("part bigint, v string", rows), partition_by=["part"]
    )
    for stored_df in (store.read("shelf.t"), spark.newSession().table("shelf.t")):
        assert stored_df.dtypes == [("part", "bigint"), ("v", "string")]
        assert_rows(stored_df, rows)


def test_upserts_write_only_latest_versions_and_survive_compaction(table, store):
    keyed_table = KeyedTable(store, "a.t", "id", [F.desc("version")], max_parts=2)
    batches = [
        [(1, 1), (1, 2), (2, 5)],
        [(1, 3), (2, 4), (3, 1)],
        [(1, 3)],
        [(1, 4), (3, 1)],
    ]
    changes = [
        ([(1, 2), (2, 5)], []),
        ([(1, 3), (3, 1)], [(1, 2)]),
        ([], []),
        ([(1, 4)], [(1, 3)]),
    ]
    for rows, expected in zip(batches, changes):
        for actual_df, expected_rows in zip(
            keyed_table.upsert(table("id int, version int", rows)), expected
        ):
            assert_rows(actual_df, expected_rows)
    assert [len(parts) for parts in keyed_table.state().ranges.values()] == [2]
    assert_rows(keyed_table.read(), [(1, 4), (2, 5), (3, 1)])


def test_upsert_reads_and_rewrites_only_affected_key_ranges(table, store):
    keyed_table = KeyedTable(
        store, "a.t", "id", [F.desc("version")], range_width=100, max_parts=1
    )
    keyed_table.upsert(table("id int, version int", []))
    assert keyed_table.read().count() == 0
    keyed_table.upsert(table("id int, version int", [(n, 1) for n in range(1000)]))
    before = keyed_table.state().ranges

    # Temporarily corrupt the files in the other key ranges so the upsert fails if it reads them.
    table_dir = Path(store.location("a.t"))
    backups = {
        file: file.read_bytes()
        for file in table_dir.rglob("*.parquet")
        if file.parent.name != "_range=3"
    }
    for file in backups:
        file.write_bytes(b"not to be read")
    keyed_table.upsert(table("id int, version int", [(350, 2), (1000, 1)]))
    for file, content in backups.items():
        file.write_bytes(content)

    assert {
        name
        for name, parts in keyed_table.state().ranges.items()
        if parts != before.get(name)
    } == {"3", "10"}
    assert_rows(keyed_table.read(), [(n, 1 + (n == 350)) for n in range(1001)])


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "trial"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._create_local_scratch_dir("yarn")


def test_catalog_tables_are_landed_and_found_by_pattern(spark, table):
    for _ in range(2):
        assert catalog.land_table(table("id int", [(1,)]), "drop_a", "events_1") == 1
    catalog.land_table(table("id int, note string", [(2, "x")]), "drop_b", "events_2")
    catalog.land_table(table("id int", [(3,)]), "drop_b", "events_tmp")
    result = catalog.scan_tables_by_pattern(spark, "DROP%", "events%", exclude="%TMP")
    assert_rows(result, [("drop_a.events_1", 1, None), ("drop_b.events_2", 2, "x")])


def test_retry_policy_is_configurable(table):
    responses = [
        (503, 0.1, "{}"),
        (200, 2.0, "{}"),
        (200, 0.1, "<html>"),
        (200, 0.1, "[1]"),
    ]
    feeds = table(
        "replies array<struct<status: int, seconds: double, body: string>>",
        [(responses,), (None,)],
    )
    fetched = fetch_feeds(
        feeds, RecordedTransport(), RetryPolicy(timeout=1, attempts=5, backoff=2)
    ).drop("replies")
    assert_rows(fetched, [("ok", 4, 12, 200, "[1]"), ("exhausted", 5, 20, None, None)])


def test_land_holidays_requires_strict_json_and_nulls_only_malformed_elements(
    table, store
):
    holiday = '{"date": "2024-05-01", "name": "May\\u0020Day", "scope": "all"}'
    valid_body = f'{{"holidays": [{holiday}]}}'
    mixed_body = f'{{"count": "x", "holidays": [{holiday}, "x", null, 5, [{holiday}], {holiday}]}}'
    feeds = [
        (1, "u", [(200, 0.1, "NaN"), (200, 0.1, valid_body)], None),
        (2, "u", [(200, 0.1, '{"count": NaN, "holidays": []}')], valid_body),
        (3, "u", [(200, 0.1, mixed_body)], None),
        (4, "u", [], f"{valid_body} <html>"),
        (5, "u", [(200, 0.1, '{"holidays": "none"}')], valid_body),
    ]
    holidays.land_holidays(
        table(SCHEMAS["holiday_feeds"], feeds), store, RecordedTransport()
    )
    parsed = (date(2024, 5, 1), "May Day", "all")
    nulls = (None, None, None)
    elements = [
        (3, position, *(parsed if position in (1, 6) else nulls), "api")
        for position in range(1, 7)
    ]
    assert_rows(
        store.read(holidays.HOLIDAYS_TABLE),
        [(1, 1, *parsed, "api"), (2, 1, *parsed, "fixture"), *elements],
    )
    errors_df = store.read(holidays.FEED_ERRORS_TABLE).select("district_id", "problem")
    assert_rows(errors_df, [(2, "fell back"), (4, "failed"), (5, "failed")])


def test_corrupt_workbooks_do_not_fail_the_scan(table):
    valid = workbook({"s": {1: {"A": "heading"}}})
    # Two corrupt workbooks: one labels every ZIP entry as bzip2, the other has a row number that overflows.
    bad_compression = re.sub(
        rb"(?s)(PK\x01\x02.{6})\x00", lambda match: match[1] + b"\x0c", valid
    )
    row_overflow = workbook({"s": {1: {"A": "heading"}, 2**40: {"A": "x"}}})
    files = table(
        "file_name string, content binary",
        [("a", valid), ("b", bad_compression), ("c", row_overflow)],
    )
    scanned = scan_workbooks(files, ["s"], 1).select("file_name", "problem")
    assert_rows(
        scanned,
        [("a", None), ("b", "unreadable workbook"), ("c", "unreadable workbook")],
    )


def test_http_transport_runs_on_executors_and_rejects_file_urls(table):
    feeds = table("url string", [("file:///feeds/holidays.json",)])
    fetched = fetch_feeds(feeds, HttpTransport(), RetryPolicy(backoff=0))
    assert_rows(fetched.drop("url"), [("exhausted", 3, 0, None, None)])


def test_http_transport_converts_errors_to_responses(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        assert (timeout, request.get_header("Accept")) == (2, "application/json")
        if request.selector == "/gone":
            raise urllib.error.HTTPError(request.full_url, 404, "", {}, None)
        if request.selector == "/slow":
            raise TimeoutError
        return FakeResponse('"é"'.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    urls = [
        "https://a.example/fine",
        "https://a.example/gone",
        "https://a.example/slow",
        "file:///fine",
    ]
    responses = [
        HttpTransport({"Accept": "application/json"}).call({"url": url}, 1, 2)
        for url in urls
    ]
    assert responses == [
        FeedResponse(200, '"é"'),
        FeedResponse(404),
        FeedResponse(),
        FeedResponse(),
    ]
