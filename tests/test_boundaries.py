"""Boundary-value tests for each operator, with hand-computed expected results."""

import math
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from casemill.functions.parsing import parse_decimal
from casemill.ml.metrics import threshold_sweep
from casemill.ml.preparation import one_hot
from casemill.ml.selection import correlated_pairs
from casemill.operators import joins
from casemill.operators.aggregates import most_frequent_values, rate_rollup
from casemill.operators.projection import audit_coercion_loss
from casemill.operators.sampling import stratified_sample
from casemill.quality.inspections import freshness_columns
from casemill.stats.charts import box_stats, density
from casemill.stats.describe import profile
from tests.support import assert_rows


def test_score_equal_to_threshold_is_not_flagged(table):
    scores = table(
        "score double, missed boolean",
        [(0.2, True), (0.5, True), (0.4, False), (0.9, False)],
    )
    result = threshold_sweep(scores, "score", F.col("missed"), [0.2, 0.5, 1.0])
    assert_rows(
        result,
        [
            (0.2, 0, 0, 2, 2, None, 0.0),
            (0.5, 1, 1, 1, 1, 0.5, 0.5),
            (1.0, 2, 2, 0, 0, 0.5, 1.0),
        ],
    )


def test_density_of_two_values_is_mean_of_their_kernels(table):
    df = table(
        "g string, v double",
        [(None, 0.0), (None, 2.0), (None, None), ("flat", 1.0), ("flat", 1.0)],
    )
    bandwidth = math.sqrt(2) * 2**-0.2
    near, mid, far = (
        math.exp(-((dist / bandwidth) ** 2) / 2) / (bandwidth * math.sqrt(math.tau))
        for dist in (0, 1, 2)
    )
    densities = [(near + far) / 2, mid, (near + far) / 2]
    assert_rows(
        density(df, "v", "g", 3),
        [(None, i + 1, float(i), bandwidth, densities[i]) for i in range(3)],
    )


def test_box_stats_treats_only_values_beyond_fence_as_outliers(table):
    rows = [
        (group, Decimal(value))
        for group in ("7", "7.1")
        for value in ("-1", "2", "3", "4", group)
    ]
    stats = box_stats(
        table("g string, v decimal(5,1)", [*rows, (None, Decimal(1)), ("7", None)]),
        "v",
        "g",
    )
    assert_rows(
        stats,
        [
            ("7", 5, 2.0, 3.0, 4.0, -1.0, 7.0, 0),
            ("7.1", 5, 2.0, 3.0, 4.0, -1.0, 4.0, 1),
        ],
    )


def test_profile_interpolates_quantiles_and_breaks_ties_by_code_point(table):
    rows = [
        (1, 1, "a", None),
        (2, 2, "B", None),
        (2, 6, None, None),
        (3, None, None, None),
    ]
    null_stats = [None] * 7
    assert_rows(
        profile(table("id bigint, n int, word string, void double", rows), ids=["id"]),
        [
            ("id", "id", 4, 4, 3, *null_stats, None, None),
            (
                "n",
                "number",
                4,
                3,
                3,
                3.0,
                math.sqrt(7),
                1.0,
                1.5,
                2.0,
                4.0,
                6.0,
                None,
                None,
            ),
            ("word", "text", 4, 2, 2, *null_stats, "B", 1),
            ("void", "number", 4, 0, 0, *null_stats, None, None),
        ],
    )


def test_one_hot_encodes_unknown_and_null_categories_as_zeros(table):
    encoded = table("v string", [("b",), ("B",), (None,)]).withColumns(
        one_hot("v", ["a", "b"])
    )
    assert_rows(encoded, [("b", 2, [0, 1]), ("B", None, [0, 0]), (None, None, [0, 0])])


def test_freshness_status_changes_one_second_after_each_threshold(table):
    now = datetime(2024, 3, 11)
    statuses = {
        -1: "pass",
        86400: "pass",
        86401: "warn",
        172800: "warn",
        172801: "error",
    }
    timestamps = table(
        "at timestamp_ntz",
        [(None,), *[(now - timedelta(seconds=age),) for age in statuses]],
    )
    result = timestamps.withColumns(
        freshness_columns("at", now, timedelta(days=1), timedelta(days=2))
    ).drop("at")
    assert_rows(result, [(None, "error"), *statuses.items()])


def test_coercion_loss_counts_unparseable_values_but_not_blanks(table):
    df = table(
        "v string",
        [(text,) for text in (None, "", "  ", " 1.5 ", "\t", "NaN", "1e3", "12,5")],
    )
    assert_rows(
        audit_coercion_loss(df, [("v", "plain", parse_decimal("v"))]),
        [("v", "plain", 8, 3, 1, 4, 0.5)],
    )


def test_correlated_pairs_uses_absolute_correlation_and_skips_constants(table):
    df = table(
        "a int, b int, c int, same int",
        [(1, 4, 2, 0), (2, 3, 1, 0), (3, 2, 4, 0), (4, 1, 3, 0)],
    )
    expected = [("a", "b", 1.0, 1), ("a", "c", 0.6, 2), ("b", "c", 0.6, 3)]
    assert_rows(correlated_pairs(df, df.columns, 0.59), expected)
    assert correlated_pairs(df, df.columns, 0.61).count() == 1


def test_rate_rollup_is_ratio_of_sums_rounded_half_up(table):
    mart = table(
        "g string, m int, j int",
        [("a", 1, 1), ("a", 0, 15), (None, 1, 3), ("idle", None, 0)],
    )
    assert_rows(
        rate_rollup(mart, ["g"], "m", "j"),
        [("a", 1, 16, 6.3), (None, 1, 3, 33.3), ("idle", None, 0, None)],
    )


def test_null_ranks_last_in_frequency_ties_and_is_excluded_from_distinct_count(table):
    df = table("v string", [(value,) for value in ("b", "b", None, None, "a", "C")])
    expected = [("v", 1, "b", 2, 3), ("v", 2, None, 2, 3), ("v", 3, "C", 1, 3)]
    assert_rows(most_frequent_values(df, ["v"], 3), expected)


def test_stratified_sample_preserves_proportions_and_every_class(table):
    df = table("id int, label int", enumerate([0] * 750 + [1] * 249 + [2, None]))
    assert_rows(
        stratified_sample(df, "id", "label", 100).groupBy("label").count(),
        [(0, 75), (1, 24), (2, 1)],
    )


def test_small_input_over_row_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    assert joins.fits_broadcast(spark.range(5)) and not joins.fits_broadcast(
        spark.range(6)
    )
