"""Build a copy of the sample tables with edge cases injected. All added rows and corrupted values are synthetic."""

import math
import random
from datetime import datetime

from casemill.plans.inputs import REQUEST_COLUMNS
from tests.support import read_input_rows, request, write_inputs

HEADER = ",".join(REQUEST_COLUMNS)

EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "31-Apr-2024 10:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "29-fEB-2024 23:59",
    "2024-05-06 24:00:01",
    "2024-5-6 09:00:00",
    "2024-05-06T09:00:00",
    " 2024-05-06 09:00:00",
    "2024-05-06 09:00:00\n",
    "06-Mai-2024 09:00",
    "2023-09-30 23:59:59",
    "2025-06-01 00:00:00",
    "",
    "  ",
]
EDGE_CASE_NUMBERS = ["0", "-0.00004", "0.00005", "8760", "8760.00005", "+20", " 10.00 "]
EDGE_CASE_NUMBERS += ["5.", ".5", "1e3", "NaN", "\t7", "9" * 15]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " 2",
    "vERY  hIGH",
    "on-time",
    "émile zola",
    " Unknown ",
    "unknown",
    'a,"b"\nc',
    "Open ",
    "NULL",
]
EDGE_CASE_URLS = [
    "",
    "http://",
    "host?a=/b",
    "https://http://x/y",
    "x/?uid=1&id=",
    "HTTP://X/?id=1#f",
    "a#b/c/d?e?id=2&id=3",
]

DELIVERY_CSV_LINES = [
    HEADER,
    ' 7 ,06-MAY-2024 09:00,201,31,5000,61,"2",Open,,NA,"",Unknown',
    '7,2024-05-06 09:00:00,201,31,5000,61,low,Resolved,2024-05-05 09:00:00,0,n/a,"said ""no"", twice"',
    "100,2024-05-06 09:00:00,+201,,,,,,,,,",
    "x7,yesterday,999,3.0,5000,-61,Urgent,closed,2024-01-01 00:00:00,9999,,",
    '8,"never closed,201,31,5000,61,Low,Open,,,,',
    '9,2024-05-06 09:00:00,201,31,5000,61,"Low"x,Open,,,,',
    ",,,,,,,,,,,",
    " ",
    "",
    HEADER,
]
DUPLICATE_HEADER_CSV_LINES = [
    'Status,"request_id",status,extra',
    "first, 12 ,second,",
    ",1.0,,",
    "short",
]


def _inject_nulls(rows, protected_columns, rng):
    return [
        {
            k: v if k in protected_columns or rng.random() > 0.03 else None
            for k, v in row.items()
        }
        for row in rows
    ]


def _add_request_edge_cases(rows):
    edge_cases = [
        *[
            {column: text}
            for column in ("submitted_at", "resolved_at")
            for text in EDGE_CASE_TIMESTAMPS
        ],
        *[
            {column: text}
            for column in ("resolution_hours", "satisfaction_score")
            for text in EDGE_CASE_NUMBERS
        ],
        *[
            {column: text}
            for column in ("priority", "status", "citizen_age_band")
            for text in EDGE_CASE_STRINGS
        ],
        *[
            {column: -1}
            for column in ("service_id", "channel_id", "district_id", "department_id")
        ],
        {"status": "Open", "submitted_at": "2024-03-10 01:30:00"},
    ]
    unique_key_rows = [
        request(100 + i, **overrides) for i, overrides in enumerate(edge_cases)
    ]
    duplicate_key_rows = [request(-5, **overrides) for overrides in edge_cases]
    hot_key_rows = [{**row, "request_id": 50} for row in rows[: len(rows) // 2]]
    return rows + rows[::20] + unique_key_rows + duplicate_key_rows + hot_key_rows


def _add_line_edge_cases(rows):
    files = {
        "requests_odd.csv": enumerate(DELIVERY_CSV_LINES, 1),
        "requests_headless.csv": enumerate(DELIVERY_CSV_LINES, 2),
        "Requests_twice.csv": enumerate(DUPLICATE_HEADER_CSV_LINES, 1),
    }
    extra_rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "delivered_at": datetime(2025, 3, 20),
            "line": line,
        }
        for name, lines in files.items()
        for line_no, line in lines
    ]
    return rows + extra_rows


def _add_visit_edge_cases(rows):
    edge_cases = [
        *[{"job_url": url} for url in EDGE_CASE_URLS],
        *[{"to_lat": value} for value in (math.nan, math.inf, 90.0, -90.5)],
        {"from_lat": 30.0, "from_lon": 10.0, "to_lat": 30.0, "to_lon": 10.0},
        {"from_lat": 0.0, "from_lon": 0.0, "to_lat": 0.0, "to_lon": 180.0},
        {
            "labour_cents": 2**31 - 1,
            "material_cents": 2**31 - 1,
            "rebate_cents": -(2**31),
        },
        *[{"request_id": None, "crew_id": None, "started_at": None, "ended_at": None}]
        * 3,
    ]
    skewed_rows = [
        {**row, "crew_id": 1} if i % 3 == 0 else row for i, row in enumerate(rows)
    ]
    return skewed_rows + [
        {**rows[0], "visit_id": i, **overrides}
        for i, overrides in enumerate(edge_cases)
    ]


def _add_feed_edge_cases(rows):
    def make_response(status, body, seconds=0.1):
        return {"status": status, "seconds": seconds, "body": body}

    sparse_body = '{"holidays": [{"date": "2024-02-30"}, null, {"date": "2024-5-6", "name": "caf\\u00e9"}, {}]}'
    edge_cases = [
        ([], None),
        ([None, make_response(200, sparse_body, None)], None),
        (
            [make_response(200, sparse_body, 5.01), make_response(302, "[]", 5.0)],
            sparse_body,
        ),
        (
            [
                make_response(500, sparse_body),
                make_response(200, None),
                make_response(499, sparse_body),
            ],
            sparse_body,
        ),
        ([make_response(200, '{"holidays": []}')], sparse_body),
        (None, sparse_body[:-1]),
        (None, '{"holidays": {"date": "2024-05-06"}}'),
    ]
    return rows + [
        {
            "district_id": i,
            "url": "https://feeds.example/",
            "replies": responses,
            "fallback_body": fallback,
        }
        for i, (responses, fallback) in enumerate(edge_cases)
    ]


def _add_district_edge_cases(rows):
    names = ["", None, "9 Elms", "é9", "a - b", "A-B", " x "]
    return rows + [
        {"district_id": i, "district_name": name} for i, name in enumerate(names)
    ]


def write_edge_case_tables(data_dir, output_dir):
    """Write the sample tables with injected edge cases to ``output_dir`` and return its path."""
    rng = random.Random(1)

    def read_with_nulls(name, *protected_columns):
        return _inject_nulls(read_input_rows(data_dir, name), protected_columns, rng)

    return write_inputs(
        data_dir,
        output_dir,
        service_requests=_add_request_edge_cases(
            read_with_nulls("service_requests", "request_id")
        ),
        extract_lines=_add_line_edge_cases(read_input_rows(data_dir, "extract_lines")),
        crew_visits=_add_visit_edge_cases(read_with_nulls("crew_visits", "visit_id")),
        holiday_feeds=_add_feed_edge_cases(
            read_with_nulls("holiday_feeds", "district_id", "url")
        ),
        districts=_add_district_edge_cases(read_with_nulls("districts", "district_id")),
        services=read_with_nulls("services", "service_id"),
        channels=[
            {"channel_id": 31},
            *[
                row
                for row in read_with_nulls("channels", "channel_id")
                if row["channel_id"] != 31
            ],
        ],
        service_captures=read_with_nulls(
            "service_captures", "service_id", "captured_at"
        ),
    )
