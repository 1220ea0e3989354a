import pytest
from pyspark.sql import functions as F

from casemill.llm import tables
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_doc_rows
from tests.support import assert_rows


def add_lengths(docs, condition):
    key = tables.row_key("doc_id", "text")
    findings = (
        docs.filter(condition)
        .select(key.alias("key"), F.length("text").alias("length"))
        .distinct()
    )
    return tables.join_findings(docs, key, tables.stored(findings))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_join_findings_matches_rows_with_and_without_broadcast(
    table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = (
        make_doc_rows(EDGE_CASE_TEXTS) + [(None, "one"), (None, None), (4, "two")]
    ) * 2
    docs = table(f"{DOCS_SCHEMA}, length string", [(*row, "own") for row in rows])
    joined = add_lengths(docs, "text = 'one'").selectExpr(
        "row.doc_id", "row.text", "row.length AS own", "length"
    )
    assert_rows(
        joined,
        [(doc_id, text, "own", 3 if text == "one" else None) for doc_id, text in rows],
    )
    assert add_lengths(docs, "false").filter("length IS NULL").count() == len(rows)


def test_unmatched_rows_from_same_partition_stay_colocated(spark, many_partitions):
    docs = spark.range(0, 300, numPartitions=3).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    unmatched = add_lengths(docs, "doc_id % 50 = 0").filter("length IS NULL")
    partition_pairs = unmatched.selectExpr(
        "row.doc_id DIV 100 AS before", "spark_partition_id() AS after"
    ).distinct()
    assert partition_pairs.count() == 3
