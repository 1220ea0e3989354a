"""Test each data quality check with both passing and failing inputs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from casemill.quality import checks
from casemill.quality.suite import (
    ChecksFailedError,
    enforce_checks,
    find_failing_groups,
    run_checks,
)
from tests.support import assert_rows

SCHEMA = "g string, n int, upto int, word string, at timestamp_ntz"
ROWS = [
    ("a", 1, 2, "x", datetime(2024, 1, 1)),
    ("a", 2, 4, " ", datetime(2024, 1, 2)),
    ("a", 5, 5, "", datetime(2024, 1, 3, 6)),
    (None, 1, 3, "y", None),
    (None, 1, 0, "y", None),
    ("b", None, None, None, datetime(2024, 1, 9)),
]
REFERENCE_TIME = datetime(2024, 1, 10, 12)


@pytest.fixture(scope="module")
def df(table):
    return table(SCHEMA, ROWS)


def assert_failure_counts(df, *cases):
    named_checks = [
        check.but(name=f"{check.name} {index}")
        for index, (check, _) in enumerate(cases)
    ]
    actual = dict(
        run_checks(df, named_checks).select("check_name", "failures").collect()
    )
    assert actual == {
        check.name: failures for check, (_, failures) in zip(named_checks, cases)
    }


def test_row_checks(df):
    assert_failure_counts(
        df,
        (checks.check_not_null("g"), 2),
        (checks.check_not_null("g").but(where=F.col("n") > 1), 0),
        (checks.check_not_empty_string("word"), 2),
        (checks.check_not_empty_string("word", trim=False), 1),
        (checks.check_not_empty_string("g"), 0),
        (checks.check_accepted_range("n", 1, 5), 0),
        (checks.check_accepted_range("n", low=1, inclusive="neither"), 3),
        (checks.check_positive_duration("n"), 0),
        (checks.check_positive_duration("upto"), 1),
        (checks.check_expression("n", "n < upto"), 2),
        (checks.check_expression("n", F.col("n") < 9), 0),
        (checks.check_time_order("n", "upto"), 1),
        (checks.check_time_order("at", "at"), 0),
        (checks.check_sla_consistent("n", "n", "upto"), 3),
        (
            checks.check_sla_consistent("n", "n", "upto").but(
                where=F.col("word") == "x"
            ),
            0,
        ),
    )


def test_group_checks(df):
    assert_failure_counts(
        df,
        (checks.check_at_least_one("at"), 0),
        (checks.check_at_least_one("at", ["g"]), 1),
        (checks.check_not_constant("n"), 0),
        (checks.check_not_constant("n", ["g"]), 1),
        (checks.check_not_null_proportion("at", 4 / 6), 0),
        (checks.check_not_null_proportion("at", 0.5, 0.9, ["g"]), 3),
        (checks.check_recency("at", REFERENCE_TIME, "week", 1, ["g"]), 1),
        (
            checks.check_recency(
                "at", REFERENCE_TIME, "week", 1, ["g"], whole_days=True
            ),
            0,
        ),
    )


def test_empty_table_fails_only_the_at_least_one_check(df):
    assert_failure_counts(
        df.limit(0),
        (checks.check_at_least_one("n"), 1),
        (checks.check_not_null("n"), 0),
        (checks.check_unique("n"), 0),
        (checks.check_not_null_proportion("n", 0.5), 0),
        (checks.check_recency("at", REFERENCE_TIME, "day", 1), 0),
        (checks.check_sequential("n"), 0),
    )


def test_value_checks(df, table):
    parents = table("id int", [(1,), (1,), (2,), (5,)])
    assert_failure_counts(
        df,
        (checks.check_unique("at"), 0),
        (checks.check_unique("n"), 1),
        (checks.check_unique_combination("g", "n"), 1),
        (checks.check_unique_combination("g", "upto"), 0),
        (checks.check_accepted_values("g", ["a", "b"]), 0),
        (checks.check_accepted_values("g", ["b"]), 1),
        (checks.check_rejected_values("word", ["y", "x", "z"]), 2),
        (checks.check_rejected_values("word", ["Y"]), 0),
        (checks.check_relationships("n", parents, "id"), 0),
        (
            checks.check_relationships(
                "n", parents, "id", parents_where=F.col("id") > 1
            ),
            3,
        ),
        (
            checks.check_relationships("n", parents, "id", F.col("id") > 1).but(
                where=F.col("g") == "a"
            ),
            1,
        ),
        (checks.check_dense_spine("g", table("n int", [(1,), (2,)]), "n"), 2),
        (
            checks.check_dense_spine("g", table("n int", [(1,)]), "n").but(
                where=F.isnotnull("n")
            ),
            0,
        ),
    )


def test_cross_table_checks(df):
    non_null_df = df.dropna(subset="g")
    assert_failure_counts(
        df,
        (checks.check_equal_rowcount(df, ["g"]), 0),
        (checks.check_equal_rowcount(non_null_df, ["g"]), 2),
        (checks.check_fewer_rows(df.union(df), ["g"]), 0),
        (checks.check_fewer_rows(non_null_df, ["g"]), 4),
        (checks.check_cardinality_equality("g", df), 0),
        (checks.check_cardinality_equality("n", non_null_df), 2),
        (checks.check_equality(df.union(df)), 0),
        (checks.check_equality(non_null_df), 2),
        (checks.check_equality(non_null_df, columns=["n"]), 0),
        (checks.check_equality(non_null_df, exclude=["UPTO"]), 1),
    )


def test_equality_check_rounds_to_precision_and_requires_matching_columns(table):
    left = table("v double", [(1.00001,)])
    right = table("v double", [(1.00002,)])
    low_precision, high_precision = (
        checks.check_equality(right, precision=digits) for digits in (4, 8)
    )
    assert_failure_counts(left, (low_precision, 0), (high_precision, 2))
    with pytest.raises(ValueError):
        checks.check_equality(right.toDF("w")).offending_rows(left)


def test_range_and_sequence_checks(df):
    in_group_a = F.col("g") == "a"
    assert_failure_counts(
        df,
        (checks.check_exclusive_ranges("n", "upto", ["g"]), 3),
        (
            checks.check_exclusive_ranges("n", "upto", zero_length=True).but(
                where=in_group_a
            ),
            0,
        ),
        (
            checks.check_exclusive_ranges(
                "n", "upto", gaps="required", zero_length=True
            ).but(where=in_group_a),
            1,
        ),
        (
            checks.check_exclusive_ranges(
                "n", "upto", gaps="not_allowed", zero_length=True
            ).but(where=in_group_a),
            1,
        ),
        (checks.check_sequential("upto"), 1),
        (checks.check_sequential("upto").but(where=F.col("upto") > 0), 0),
        (checks.check_sequential("n", by=["g"]), 2),
        (checks.check_sequential("at", period="day"), 2),
    )


def test_check_status_follows_severity_and_thresholds(df):
    base_check = checks.check_not_null("g")
    variants = [
        base_check.but(name="error"),
        base_check.but(name="warn", severity="warn"),
        base_check.but(name="warn", error_above=2),
        base_check.but(name="pass", error_above=2, warn_above=2),
    ]
    assert all(
        row.status == row.check_name for row in run_checks(df, variants).collect()
    )
    enforce_checks({"t": df}, {"t": variants[1:]})
    with pytest.raises(ChecksFailedError, match="error on t.g: 2"):
        enforce_checks({"t": df}, {"t": variants})


def test_checks_return_offending_rows(df):
    assert_rows(checks.check_not_null("n").offending_rows(df), ROWS[-1:])
    assert_rows(checks.check_unique("n").offending_rows(df), [(1, 3)])
    result = find_failing_groups(
        df,
        [
            checks.check_at_least_one("n", ["g"]),
            checks.check_not_constant("word", ["g"]),
        ],
    )
    assert_rows(result, [("b", "at_least_one", 1), (None, "not_constant", 2)])
