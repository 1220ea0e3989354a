"""Ingest district budgets from the finance team's workbooks and compare them with demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.arithmetic import safe_divide
from casemill.functions.columns import null_as_false
from casemill.functions.dates import quarter_label
from casemill.functions.parsing import parse_currency, parse_integer
from casemill.operators.joins import lookup_join
from casemill.operators.ranking import dedupe_by_key
from casemill.operators.series import fill_grid
from casemill.plans.inputs import Inputs, read_input
from casemill.plans.marts import load_enriched_requests
from casemill.plans.registry import job
from casemill.reporting import report, collect_value_counts
from casemill.scratch import checkpoint, columnar_checkpoint
from casemill.session import create_small_df
from casemill.sources.store import Store
from casemill.sources.workbooks import cell_under, scan_workbooks

BUDGETS_TABLE = "landing.district_budgets"
WORKBOOK_ERRORS_TABLE = "audit.workbook_problems"

# Finance workbook layout: data sheet names, header row number, column headers, total row label and currency.
QUARTERS = ("2024-Q1", "2024-Q2", "2024-Q3", "2024-Q4", "2025-Q1")
HEADER_ROW = 4
EXPECTED_HEADERS = ("District", "Operating Budget", "Headcount")
TOTAL_ROW_LABEL = "TOTAL"
CURRENCY = "SAR"


def _read_sheets(workbooks_df: DataFrame, quarters: Sequence[str]) -> DataFrame:
    """Parse every scanned row into typed values, with an ``is_budget`` flag and any error in ``problem``."""
    district_cell, budget_cell, headcount_cell = map(cell_under, EXPECTED_HEADERS)
    has_headers = F.array_size(
        F.array_intersect("headings", F.lit(list(EXPECTED_HEADERS)))
    ) == len(EXPECTED_HEADERS)
    is_budget = null_as_false(
        has_headers
        & (F.col("row_no") > HEADER_ROW)
        & F.coalesce(district_cell, budget_cell, headcount_cell).isNotNull()
        & ~F.upper(district_cell.text).eqNullSafe(TOTAL_ROW_LABEL)
    )
    amount = F.when(
        budget_cell.is_number, budget_cell.text.try_cast("double")
    ).otherwise(parse_currency(budget_cell.text, CURRENCY))
    headcount_decimal = headcount_cell.text.try_cast("decimal(38,18)")
    headcount = F.when(
        ~headcount_cell.is_number, parse_integer(headcount_cell.text)
    ).when(headcount_decimal % 1 == 0, headcount_decimal.try_cast("bigint"))
    error_reason = F.coalesce(
        "problem",
        F.when(~has_headers & (F.col("row_no") == HEADER_ROW), "missing heading"),
        F.when(
            is_budget & budget_cell.isNotNull() & amount.isNull(), "unparseable budget"
        ),
    )
    return scan_workbooks(workbooks_df, quarters, HEADER_ROW).select(
        "file_name",
        F.col("sheet").alias("quarter"),
        "row_no",
        district_cell.text.alias("district_name"),
        amount.alias("operating_budget"),
        headcount.alias("headcount"),
        is_budget.alias("is_budget"),
        error_reason.alias("problem"),
    )


def _select_budget_rows(sheets_df: DataFrame) -> DataFrame:
    return sheets_df.filter("is_budget").drop("is_budget", "problem")


def land_budgets(
    workbooks_df: DataFrame, store: Store, quarters: Sequence[str] = QUARTERS
) -> dict:
    """Overwrite the budget landing table and the workbook errors table, and report their row counts."""
    sheets_df = checkpoint(_read_sheets(workbooks_df, quarters))
    errors_df = sheets_df.dropna(subset="problem").select(
        "file_name", "quarter", "row_no", "problem"
    )
    landed_df, stored_errors_df = store.replace_all(
        {
            BUDGETS_TABLE: _select_budget_rows(sheets_df),
            WORKBOOK_ERRORS_TABLE: errors_df,
        }
    ).values()
    quarter_counts = collect_value_counts(landed_df, "quarter")
    return report(
        "ingest_budget_workbooks",
        rows=sum(quarter_counts.values()),
        quarters=len(quarter_counts),
        problems=collect_value_counts(stored_errors_df, "problem"),
    )


@job
def ingest_budget_workbooks(
    spark: SparkSession, data_dir: Inputs, store: Store | None = None
) -> DataFrame:
    """Ingest the formatted budget workbooks into one landing table, dropping title, blank and total rows."""
    store = store or Store(spark)
    land_budgets(read_input(spark, data_dir, "budget_workbooks"), store)
    return store.read(BUDGETS_TABLE)


@job
def budget_against_demand(
    spark: SparkSession, data_dir: Inputs, quarters: Sequence[str] = QUARTERS
) -> DataFrame:
    """Join each district's latest budget and headcount per quarter to its request count and SLA rate.

    Workbooks identify districts by name rather than id, so the join key uses the trimmed, lowercased name.
    """
    join_key = F.struct(F.lower(F.trim("district_name")).alias("name"), "quarter")
    workbooks_df = read_input(spark, data_dir, "budget_workbooks")
    budget_rows_df = (
        _select_budget_rows(_read_sheets(workbooks_df, quarters))
        .dropna(subset="district_name")
        .join(workbooks_df.select("file_name", "received_at"), "file_name")
        .withColumn("line", join_key)
    )
    latest_df = dedupe_by_key(
        budget_rows_df,
        ["line"],
        [F.desc("received_at"), F.desc("file_name"), F.desc("row_no")],
    )
    budgets_df = columnar_checkpoint(
        latest_df.select("line", "operating_budget", "headcount")
    )

    demand_df = (
        load_enriched_requests(spark, data_dir)
        .groupBy("district_id", quarter_label("submitted_at").alias("quarter"))
        .agg(
            F.count("*").alias("requests"),
            F.count("sla_met").alias("judged"),
            F.sum("sla_met").alias("met"),
        )
    )
    districts_df = read_input(spark, data_dir, "districts").select(
        "district_id", "district_name"
    )
    quarter_spine_df = create_small_df(spark, zip(quarters), "quarter string")
    grid_df = fill_grid(
        districts_df, quarter_spine_df, demand_df, "district_id", "quarter"
    ).withColumn("line", join_key)
    return lookup_join(grid_df, budgets_df, "line").select(
        "district_id",
        "quarter",
        "operating_budget",
        "headcount",
        "requests",
        safe_divide("met", "judged").alias("sla_met_rate"),
        safe_divide("operating_budget", "requests").alias("budget_per_request"),
        safe_divide("requests", "headcount").alias("requests_per_head"),
    )
