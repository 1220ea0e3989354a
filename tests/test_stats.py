"""Test statistics against brute-force results and on degenerate inputs that break the standard formulas."""

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemill.plans import exploration
from casemill.plans.analyst_sql import WITH_CLEANED
from casemill.plans.staging_sql import WITH_STAGED
from casemill.stats import charts
from casemill.stats.correlation import correlation_matrix
from casemill.stats.describe import describe
from casemill.stats.ranks import mann_whitney
from tests.support import assert_rows, run_sql


def test_digital_gap_matches_brute_force_mann_whitney(spark, odd_dir):
    _, rows = run_sql(
        odd_dir,
        f"{WITH_CLEANED} SELECT is_digital, resolution_hours FROM cleaned JOIN channels USING (channel_id)",
    )
    durations = [
        (is_digital, float(hours)) for is_digital, hours in rows if hours is not None
    ]
    digital, other = (
        np.array([hours for flag, hours in durations if flag is group])
        for group in (True, False)
    )
    u = (np.sign(digital[:, None] - other) + 1).sum() / 2
    n_pairs = len(digital) * len(other)
    n = len(digital) + len(other)
    tie_term = sum(t**3 - t for t in Counter([*digital, *other]).values())
    z = (abs(u - n_pairs / 2) - 0.5) / math.sqrt(
        n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    )
    medians = np.median(digital), np.median(other)
    expected = (
        len(digital),
        len(other),
        *medians,
        medians[1] - medians[0],
        u,
        z,
        math.erfc(z / math.sqrt(2)),
    )
    assert exploration.digital_gap_test(spark, odd_dir).first() == pytest.approx(
        expected, rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], (0, 0, None, None, None, None, None, None)),
        (
            [(1, True), (2, None), (None, False)],
            (1, 0, 1.0, None, None, None, None, None),
        ),
        ([(1, True), (1, False), (1, False)], (1, 2, 1.0, 1.0, 0.0, 1.0, None, None)),
        (
            [(2, True), (1, False), (3, False)],
            (1, 2, 2.0, 2.0, 0.0, 1.0, -0.5 / math.sqrt(2 / 3), 1.0),
        ),
    ],
)
def test_mann_whitney_on_degenerate_samples(table, rows, expected):
    assert_rows(
        mann_whitney(table("v int, flag boolean", rows), "v", F.col("flag")), [expected]
    )


def test_describe(table):
    summary = describe(table("v int", [(1,), (2,), (3,), (10,), (None,)]), "v").first()
    assert (summary.n, summary.median, summary.iqr) == (4, 2.5, 3.0)
    assert summary.skewness == pytest.approx(1.7636, abs=1e-4)
    assert_rows(
        describe(table("v int", [(5,)] * 3), "v"),
        [(3, 5.0, 0.0, 5.0, 5.0, 5.0, 0.0, 5.0, None)],
    )
    assert_rows(describe(table("v int", [(None,)]), "v"), [(0, *[None] * 8)])


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(table):
    df = table("a double, b double", [(0.1, 1), (0.1, 2), (0.1, 4), (9, None)])
    expected = [
        ("a", "a", 4, 1.0),
        ("a", "b", 3, None),
        ("b", "a", 3, None),
        ("b", "b", 3, 1.0),
    ]
    assert_rows(correlation_matrix(df, ["a", "b"]), expected)


@pytest.mark.parametrize(
    "values, expected",
    [
        (
            ["0.1", "0.3", "0.3", "0.7"],
            [(1, 0.1, 0.3, 1), (2, 0.3, 0.5, 2), (3, 0.5, 0.7, 1)],
        ),
        (
            ["2", "2"],
            [(1, 1.5, 11 / 6, 0), (2, 11 / 6, 13 / 6, 2), (3, 13 / 6, 2.5, 0)],
        ),
        ([], []),
    ],
)
def test_histogram_bin_edges_are_exact(table, values, expected):
    assert_rows(
        charts.histogram(
            table("v decimal(18,4)", zip(map(Decimal, values))), "v", bins=3
        ),
        expected,
    )


def test_approx_quantiles_are_within_rank_error_bounds(spark, odd_dir):
    _, groups = run_sql(
        odd_dir,
        f"""{WITH_STAGED} SELECT service_id, date_trunc('month', submitted_at)::DATE, list(resolution_hours::DOUBLE)
        FROM staged WHERE resolution_hours IS NOT NULL GROUP BY ALL""",
    )
    exact = {(service, month): sorted(values) for service, month, values in groups}
    approx_rows = exploration.approx_resolution_quantiles(spark, odd_dir).collect()
    assert len(approx_rows) == len(exact)
    for service, month, n, *estimates in approx_rows:
        values = exact[service, month]
        assert n == len(values)
        for level, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            min_rank = max(math.floor((level - 0.005) * n), 1)
            max_rank = min(math.ceil((level + 0.005) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_counts_are_within_tolerance(spark, odd_dir):
    _, groups = run_sql(
        odd_dir,
        """SELECT if(grouping(service_id) = 1, 'all', 'service'), service_id, count(*), count(DISTINCT request_id),
        count(DISTINCT district_id) FROM service_requests GROUP BY ROLLUP (service_id)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in exploration.approx_distinct_counts(spark, odd_dir).collect()
    }
    assert estimates == {
        row[:2]: (row[2], *[pytest.approx(count, rel=0.03) for count in row[3:]])
        for row in groups
    }
