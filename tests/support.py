"""Test helpers for comparing DataFrames and writing custom input tables."""

import io
import math
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from casemill.plans.inputs import SCHEMAS

VALID_REQUEST = {
    "submitted_at": "2024-05-06 09:00:00",
    "service_id": 201,
    "channel_id": 31,
    "district_id": 5000,
    "department_id": 61,
    "priority": "Low",
    "status": "Resolved",
    "resolved_at": "2024-05-06 19:00:00",
    "resolution_hours": "10.0",
    "satisfaction_score": "4.0",
    "citizen_age_band": "30-39",
}


def request(request_id, **changes):
    """Build a raw request row from valid defaults, overridden by ``changes``."""
    return {"request_id": request_id, **VALID_REQUEST, **changes}


def write_inputs(source_dir, output_dir, **overrides):
    """Copy the input tables to ``output_dir`` and return its path.

    ``overrides`` maps table names to lists of rows that replace the original contents.
    """
    Path(output_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        arrow_table = (
            pa.Table.from_pylist(overrides[name], original.schema)
            if name in overrides
            else original
        )
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def read_input_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(got, expected):
    if isinstance(got, float) and expected is not None:
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-11)
    return got == expected


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order, comparing doubles to nine significant digits."""
    got = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(got) == len(
        expected
    ), f"{len(got)} rows instead of {len(expected)}: {got[:10]}"
    for got_row, expected_row in zip(got, expected):
        assert len(got_row) == len(expected_row) and all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} instead of {expected_row}"


def assert_matches_sql(df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns, f"columns {df.columns} instead of {columns}"
    assert_rows(df, rows)


def to_pandas(df, index=None):
    """Collect a small DataFrame to pandas, optionally indexed and sorted by ``index``."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index).sort_index() if index else pdf


def workbook(sheets, shared_strings=False):
    """Build an .xlsx file from ``{sheet: {row number: {column letters: value}}}`` and return its bytes."""
    strings = []

    def render_cell(address, value):
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        strings.append(f"<t>{escape(value)}</t>")
        if shared_strings:
            return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{strings[-1]}</is></c>'

    def render_row(row_number, cells):
        return f'<row r="{row_number}">{"".join(render_cell(f"{column}{row_number}", value) for column, value in cells.items())}</row>'

    buffer = io.BytesIO()
    sheets_xml = ""
    rels_xml = '<Relationship Id="s" Type="x/sharedStrings" Target="/xl/strings.xml"/>'
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            body = "".join(render_row(*item) for item in rows.items())
            archive.writestr(
                f"xl/tabs/{index}.xml",
                f'<worksheet xmlns="m"><sheetData>{body}</sheetData></worksheet>',
            )
            sheets_xml += f'<sheet name="{name}" r:id="t{index}"/>'
            rels_xml += f'<Relationship Id="t{index}" Type="x/worksheet" Target="tabs/{index}.xml"/>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="m" xmlns:r="r"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/strings.xml",
            f'<sst xmlns="m">{"".join(f"<si>{text}</si>" for text in strings)}</sst>',
        )
    return buffer.getvalue()


def write_inbox_file(data_dir, inbox, rows):
    """Atomically add a Parquet file of raw request rows to ``inbox``, so readers never see a partial file."""
    Path(inbox).mkdir(exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        rows, pq.read_schema(f"{data_dir}/service_requests.parquet")
    )
    pq.write_table(arrow_table, f"{inbox}/_arriving")
    Path(inbox, "_arriving").rename(
        f"{inbox}/{len(list(Path(inbox).iterdir()))}.parquet"
    )
