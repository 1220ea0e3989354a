"""Run suites of data quality checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.columns import flag
from casemill.functions.text import slugify_name
from casemill.operators.sets import union_all
from casemill.quality.rules import Check, GroupCheck, RowCheck, ValueCheck
from casemill.reporting import report
from casemill.session import call_concurrently, create_small_df


class CheckResult(NamedTuple):
    """The failure count and ``status`` (pass, warn or error) of one check."""

    object_name: str
    column_name: str
    check_name: str
    failures: int
    status: str


class ChecksFailedError(RuntimeError):
    """Raised when one or more checks have error status."""

    def __init__(self, errors: Sequence[CheckResult]):
        super().__init__(
            "; ".join(
                f"{e.check_name} on {e.object_name}.{e.column_name}: {e.failures}"
                for e in errors
            )
        )


def grade(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> list[CheckResult]:
    """Run the checks for each named table, then log and return the results.

    Row and value checks are batched into a single query that scans each table once. Every other check runs as a
    separate query that reads only the columns it needs. The queries run concurrently.
    """
    if not tables:
        return []
    spark = next(iter(tables.values())).sparkSession
    queries = []
    batched_checks = []
    for name, df in tables.items():
        for check in checks[name]:
            if isinstance(check, RowCheck | ValueCheck):
                batched_checks.append((name, check))
            else:
                queries.append(partial(_evaluate_single_check, name, df, check))
    if batched_checks:
        queries.insert(0, partial(_evaluate_batched_checks, tables, batched_checks))
    results = sorted(
        result
        for query_results in call_concurrently(spark, *queries)
        for result in query_results
    )
    for result in results:
        report("check", **result._asdict())
    return results


def _make_check_result(table: str, check: Check, failure_count: int) -> CheckResult:
    return CheckResult(
        table, check.column, check.name, failure_count, check.status(failure_count)
    )


def _evaluate_single_check(
    table: str, df: DataFrame, check: Check
) -> list[CheckResult]:
    return [_make_check_result(table, check, check.failures(df))]


def _evaluate_batched_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[tuple[str, RowCheck | ValueCheck]]
) -> list[CheckResult]:
    """Count candidate failures per check and value, then sum the failures per check."""
    checks_by_table = defaultdict(dict)
    exemptions = []
    count_exprs = []
    for index, (name, check) in enumerate(checks):
        checks_by_table[name][index] = check
        if isinstance(check, ValueCheck):
            fails = (F.col("rows") >= check.min_rows) & ~F.col("excused")
            count_exprs.append(
                F.when(
                    F.col("check") == index,
                    flag(fails) * (F.col("rows") if check.per_row else 1),
                )
            )
            if check.excused is not None:
                values = check.excused.toDF(_value_column_name(tables[name], check))
                exemptions.append(
                    values.selectExpr("*", f"{index} AS check", "true AS excuses")
                )
    candidates = [
        _find_candidate_failures(tables[name], by_index)
        for name, by_index in checks_by_table.items()
    ]
    combined_df = union_all([*candidates, *exemptions], allow_missing=True)
    values = combined_df.groupBy(*combined_df.drop("excuses").columns)
    counts_df = values.agg(
        F.count("*").alias("rows"), F.bool_or("excuses").alias("excused")
    )
    totals = dict(
        counts_df.groupBy("check")
        .agg(F.sum(F.coalesce(*count_exprs, "rows")))
        .collect()
    )
    return [
        _make_check_result(name, check, totals.get(index, 0))
        for index, (name, check) in enumerate(checks)
    ]


def _value_column_name(df: DataFrame, check: ValueCheck) -> str:
    """Return the column name for a check's values. Checks share one column per data type to avoid string casts."""
    return slugify_name(f"as_{df.schema[check.column].dataType.simpleString()}")


def _find_candidate_failures(
    df: DataFrame, checks: Mapping[int, RowCheck | ValueCheck]
) -> DataFrame:
    """Return one row per input row and ``check`` that flags it, including the column value for value checks."""
    matched_checks = F.array(
        *[F.when(check.offends, index) for index, check in checks.items()]
    )
    exprs_by_column = defaultdict(list)
    for index, check in checks.items():
        if isinstance(check, ValueCheck):
            exprs_by_column[_value_column_name(df, check)].append(
                F.when(F.col("_check") == index, F.col(check.column))
            )
    value_columns = [
        F.coalesce(*exprs).alias(name) for name, exprs in exprs_by_column.items()
    ]
    exploded_df = df.withColumn("_check", F.explode_outer(matched_checks)).filter(
        "_check IS NOT NULL"
    )
    return exploded_df.select(
        F.col("_check").alias("check"), F.lit(False).alias("excuses"), *value_columns
    )


def check_results_to_df(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame."""
    schema = "object_name string, column_name string, check_name string, failures bigint, status string"
    return create_small_df(spark, results, schema)


def run_checks(
    df: DataFrame, checks: Sequence[Check], name: str = "table"
) -> DataFrame:
    """Run :func:`grade` on a single table and return a DataFrame with one row per check."""
    return check_results_to_df(df.sparkSession, grade({name: df}, {name: checks}))


def enforce_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> None:
    """Run the checks and raise :class:`ChecksFailedError` if any has error status. Warnings do not raise."""
    if errors := [
        result for result in grade(tables, checks) if result.status == "error"
    ]:
        raise ChecksFailedError(errors)


def rule_violations(checks: Sequence[RowCheck]) -> Column:
    """Return an array column with one struct per check that the row fails.

    Each struct holds ``rule``, ``severity`` and ``value`` (the checked column cast to string).
    """
    violations = [
        F.when(
            check.offends,
            F.struct(
                F.lit(check.name).alias("rule"),
                F.lit(check.severity).alias("severity"),
                F.col(check.column).cast("string").alias("value"),
            ),
        )
        for check in checks
    ]
    return F.array_compact(F.array(*violations))


def find_failing_groups(df: DataFrame, checks: Sequence[GroupCheck]) -> DataFrame:
    """Return one row per group and failed ``check_name``, with the group's ``row_count``, in a single aggregation."""
    by = list(checks[0].by)
    if any(list(check.by) != by or check.where is not None for check in checks):
        raise ValueError(
            "only unfiltered checks of the same grouping can share an aggregation"
        )
    failed_checks = F.array_compact(
        F.array(*[F.when(check.broken, check.name) for check in checks])
    )
    groups = df.groupBy(*by).agg(
        failed_checks.alias("_failed"), F.count("*").alias("row_count")
    )
    return groups.select(*by, F.explode("_failed").alias("check_name"), "row_count")
