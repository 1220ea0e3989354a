"""Tests for budget workbook ingestion and reporting. All workbooks, including the corrupted one, are synthetic."""

from datetime import datetime

import pytest

from casemill.plans import budgets
from casemill.sources.workbooks import read_workbook_files
from tests.support import assert_rows, request, workbook, write_inputs

HEADER = {"A": "District", "B": "Operating Budget", "C": "Headcount"}


@pytest.mark.parametrize("shared_strings", [True, False])
def test_ingestion_cleans_workbooks_and_reports_errors(
    spark, store, tmp_path, reported, shared_strings
):
    sheets = {
        "Notes": {4: HEADER, 5: {"A": "not data"}},
        "2024-Q1": {
            1: {"A": "Title"},
            4: {
                "A": "Headcount",
                "C": "District",
                "AB": "Operating Budget",
                "AC": "District",
            },
            5: {
                "A": 3,
                "B": "spacer",
                "C": " Élan & Co ",
                "AB": "SAR 61,300",
                "AC": "second",
            },
            6: {"A": " 4 ", "AB": "1.5E3"},
            7: {"B": "only the spacer", "C": ""},
            9: {"A": 2.5, "C": "Totally", "AB": 1e21},
            10: {"A": 7.0},
            11: {"A": 9, "C": "Total", "AB": 1},
        },
        "2024-Q2": {
            4: {"A": "District", "B": "Headcount"},
            5: {"A": "No budget column"},
        },
        "2024-Q3": {1: {"A": "No header"}},
    }
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    (input_dir / "a.xlsx").write_bytes(workbook(sheets, shared_strings))
    (input_dir / "cut.xlsx").write_bytes(workbook(sheets, shared_strings)[:300])

    budgets.land_budgets(read_workbook_files(spark, str(input_dir)), store)

    rows = [
        (5, " Élan & Co ", 61300.0, 3),
        (6, None, None, 4),
        (9, "Totally", 1e21, None),
        (10, None, None, 7),
    ]
    assert_rows(
        store.read(budgets.BUDGETS_TABLE), [("a.xlsx", "2024-Q1", *row) for row in rows]
    )
    metrics = reported("ingest_budget_workbooks")
    assert (metrics["rows"], metrics["quarters"]) == (4, 1)
    assert metrics["problems"] == {
        "missing heading": 2,
        "missing sheet": 2,
        "unparseable budget": 1,
        "unreadable workbook": 1,
    }


def test_demand_joins_latest_budget_on_district_name(spark, data_dir, tmp_path):
    def make_workbook_row(file_name, day, *rows):
        sheet = {4: HEADER} | {
            row_number: dict(zip("ABC", row)) for row_number, row in enumerate(rows, 5)
        }
        return {
            "file_name": file_name,
            "received_at": datetime(2025, 1, day),
            "content": workbook({"2024-Q2": sheet}),
        }

    district_names = {1: "Glö", 2: " glö", 3: "Mere", 4: None, 5: "Fen"}
    input_dir = write_inputs(
        data_dir,
        tmp_path / "inputs",
        districts=[
            {"district_id": key, "district_name": name}
            for key, name in district_names.items()
        ],
        budget_workbooks=[
            make_workbook_row(
                "z.xlsx", 1, ("Glö", 1, 1), ("Mere", 1, 1), ("Fen", 30, 0), ("", 1, 1)
            ),
            make_workbook_row("a.xlsx", 2, ("Glö", 2, 2)),
            make_workbook_row(
                "b.xlsx", 2, ("Glö", 3, 3), ("GLÖ ", 100, 4), ("Mere", "t.b.c.")
            ),
        ],
        service_requests=[
            request(1, district_id=1),
            request(1, district_id=1),
            request(2, district_id=1, resolution_hours="999"),
            request(3, district_id=5, status="Open"),
            request(4, district_id=1, submitted_at="2023-05-06 09:00:00"),
        ],
    )
    q2_rows = [
        (1, 100.0, 4, 2, 0.5, 50.0, 0.5),
        (2, 100.0, 4, 0, None, None, 0.0),
        (3, None, None, 0, None, None, None),
        (4, None, None, 0, None, None, None),
        (5, 30.0, 0, 1, None, 30.0, None),
    ]
    empty_rows = [
        (key, quarter, None, None, 0, None, None, None)
        for key in district_names
        for quarter in budgets.QUARTERS
    ]
    expected = [(key, "2024-Q2", *metrics) for key, *metrics in q2_rows]
    assert_rows(
        budgets.budget_against_demand(spark, input_dir),
        expected + [row for row in empty_rows if row[1] != "2024-Q2"],
    )
