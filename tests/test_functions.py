"""Unit tests for column functions using hand-written values. The corrupted strings are synthetic."""

import csv
import hashlib
import io
import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casemill.functions import arithmetic, cleaning, dates, geo, parsing, sla, text, web

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def check(table):
    """Return a helper that checks a column function against ``{input or tuple of inputs: expected}``."""

    def assert_cases(function, types, cases):
        types = types.split(", ")
        cols = [f"c{index}" for index in range(len(types))]
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        input_df = table(
            ", ".join(f"{col} {dtype}" for col, dtype in zip(cols, types)), rows
        )
        assert (
            dict(
                zip(
                    cases,
                    [value for (value,) in input_df.select(function(*cols)).collect()],
                )
            )
            == cases
        )

    return assert_cases


def test_parse_mixed_timestamp(check):
    valid = {
        "2024-03-10 02:30:15": datetime(2024, 3, 10, 2, 30, 15),
        "09-MAR-2024 14:05": datetime(2024, 3, 9, 14, 5),
        "29-feb-2024 00:00": datetime(2024, 2, 29),
    }
    invalid = [
        "29-Feb-2023 00:00",
        "9-Mar-2024 14:05",
        "09-Mrz-2024 14:05",
        "2024-03-09 14:05:60",
        "2024-03-09",
    ]
    check(
        parsing.parse_mixed_timestamp,
        "string",
        valid | dict.fromkeys([*invalid, "", None]),
    )


def test_parse_mixed_timestamp_accepts_extra_formats(check):
    cases = {"09/03/2024 14:05": datetime(2024, 3, 9, 14, 5), "soon": None}
    check(
        lambda col: parsing.parse_mixed_timestamp(col, ["dd/MM/yyyy HH:mm"]),
        "string",
        cases,
    )


def test_parse_numbers(check):
    invalid = dict.fromkeys(["NaN", "1e3", "12,5", "5.", "\t5", "5\n", "٣", "", None])
    check(
        parsing.parse_decimal,
        "string",
        {" -1.5 ": Decimal("-1.5"), "+0.00005": Decimal("0.0001")} | invalid,
    )
    check(
        parsing.parse_integer,
        "string",
        {" +007 ": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "4.0": None} | invalid,
    )


def test_parse_currency(check):
    cases = {
        "SAR 61,300": 61300.0,
        " 1,000.50 SAR": 1000.5,
        "SAR (5)": None,
        "sar 5": None,
        None: None,
    }
    check(lambda col: parsing.parse_currency(col, "SAR"), "string", cases)


def test_parse_csv_line_rejects_malformed_quoting_and_handles_long_lines(check):
    line = '"' + 'a""' * 50_000 + '",b'
    cases = {
        'a,"b': None,
        '"a"b,c': None,
        'a"b': None,
        ",": ["", ""],
        '"",""""': ["", '"'],
        line: ['a"' * 50_000, "b"],
    }
    check(parsing.parse_csv_line, "string", cases)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a ,"é\\'), min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_parse_csv_line_round_trips_csv_writer_output(check, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    check(
        parsing.parse_csv_line,
        "string",
        dict(zip(buffer.getvalue().splitlines(), records)),
    )


def test_normalize_category(check):
    cases = {
        " LOW ": "Low",
        " 2": "Medium",
        "very  hIGH": "Very  High",
        "on-time": "On-time",
        "": "",
        None: None,
    }
    check(
        lambda col: cleaning.normalize_category(col, {"2": "Medium"}), "string", cases
    )


def test_normalize_missing(check):
    check(
        lambda col: cleaning.normalize_missing(col, ["", "?"]),
        "string",
        {"?": None, " ?": " ?", None: None},
    )
    check(
        lambda col: cleaning.normalize_missing(col, [""], "none"),
        "string",
        {"": "none", None: "none", "a": "a"},
    )


@pytest.mark.parametrize(
    "inclusive, kept",
    [("both", {0, 9}), ("low", {0}), ("high", {9}), ("neither", set())],
)
def test_null_out_of_range(check, inclusive, kept):
    cases = {
        value: value if value in kept | {5} else None
        for value in (-1, 0, 5, 9, 10, math.nan, None)
    }
    check(lambda col: cleaning.null_out_of_range(col, 0, 9, inclusive), "double", cases)


def test_ends_before_start(check):
    check(
        cleaning.ends_before_start,
        "int, int",
        {(2, 1): True, (1, 1): False, (1, None): False, (None, 1): None},
    )


def test_surrogate_key_distinguishes_null_from_empty_string(check):
    cases = {(7, None): "7-_null_", (7, ""): "7-", (7, "é "): "7-é "}
    hashed = {
        fields: hashlib.md5(joined.encode()).hexdigest()
        for fields, joined in cases.items()
    }
    check(lambda *cols: text.surrogate_key(cols), "bigint, string", hashed)


def test_slugify_matches_slugify_name(check):
    cases = {
        "St. Mary's - East": "st_marys_east",
        "é9 Elms": "_9_elms",
        " x": "_x",
        "_9": "_9",
        "": "",
    }
    check(text.slugify, "string", cases | {None: ""})
    assert {name: text.slugify_name(name) for name in cases} == cases


def test_ordinal_encode(check):
    check(
        lambda col: text.ordinal_encode(col, ["a", "b"]),
        "string",
        {"a": 0, "b": 1, "B": None, None: None},
    )


def test_calendar_features(check):
    cases = {
        datetime(2024, 3, 10, 2, 30): (2, 6, 3, date(2024, 3, 1), 1),
        datetime(2024, 1, 1): (0, 0, 1, date(2024, 1, 1), 0),
        None: (None, None, None, None, 0),
    }
    check(
        lambda col: F.struct(*dates.calendar_features(col, "at").values()),
        "timestamp_ntz",
        cases,
    )


def test_day_part(check):
    cases = {
        0: "night",
        5: "night",
        6: "morning",
        12: "afternoon",
        21: "evening",
        22: "night",
        None: None,
    }
    check(dates.day_part, "int", cases)


def test_safe_arithmetic(check):
    max_int = 2**31 - 1
    check(
        arithmetic.safe_add,
        "int, int",
        {(max_int, max_int): 2 * max_int, (None, 2): 2, (None, None): 0},
    )
    check(
        arithmetic.safe_subtract, "int, int, int", {(9, 2, 3): 4, (None, 2, None): -2}
    )
    check(
        arithmetic.safe_divide,
        "int, int",
        {(1, 4): 0.25, (1, 0): None, (None, 1): None},
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.decimals(-1000, 1000, places=2), st.integers(1, 8)),
        min_size=30,
        max_size=60,
    )
)
def test_rounded_ratio_rounds_exact_quotient_half_up(check, pairs):
    cases = {
        (total, count): float((total / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total, count in pairs
    }
    edge_cases = {
        (Decimal("2.01"), 2): 1.01,
        (Decimal("-2.01"), 2): -1.01,
        (Decimal(1), 0): None,
    }
    check(
        lambda total, count: arithmetic.rounded_ratio(total, count, 2),
        "decimal(28,4), bigint",
        cases | edge_cases,
    )


def test_width_bucket(check):
    check(
        lambda col: arithmetic.width_bucket(col, 5, 25, 2),
        "double",
        {-30: 0, 5: 1, 15: 2, 25: 3, None: None},
    )


def test_haversine_distance(check):
    cases = {
        (0, 0, 0, 90): pytest.approx(3961 * 1.60934 * math.pi / 2),
        (45, 10, -45, -170): pytest.approx(3961 * 1.60934 * math.pi),
        (12.3, 4.5, 12.3, 4.5): 0,
        **dict.fromkeys([(math.nan, 0, 0, 0), (0, math.inf, 0, 0), (0, 0, None, 0)]),
    }
    check(
        lambda *cols: geo.haversine_distance(*cols, unit="km"),
        "double, double, double, double",
        cases,
    )
    with pytest.raises(ValueError):
        geo.haversine_distance("a", "b", "c", "d", unit="furlong")


def test_url_parts(check):
    cases = {
        "https://a.example:81/b/c#d?uid=1&id=2#e&id=3": (
            "a.example:81",
            "b/c#d",
            "2#e",
        ),
        "android-app://crew?next=/x&id=": ("crew", "", None),
        "a.example/": ("a.example", "", None),
        None: (None, None, None),
    }
    check(
        lambda url: F.struct(
            web.url_host(url), web.url_path(url), web.url_parameter(url, "id")
        ),
        "string",
        cases,
    )


def test_sla_metrics(check):
    def build_sla_struct(hours, target):
        ratio_and_flags = sla.sla_ratio_and_flags(hours, target).values()
        return F.struct(
            sla.sla_met(F.lit(True), hours, target),
            sla.resolution_band(hours, target),
            *ratio_and_flags,
        )

    cases = {
        (2.5, 5): (1, "Fast", 0.5, 0),
        (5, 5): (1, "On-time", 1.0, 0),
        (6, 5): (0, "Slow", 1.2, 1),
        (6, 0): (0, "Slow", None, None),
        (6, None): (0, "Slow", None, None),
        (None, 5): (None, None, None, None),
    }
    check(build_sla_struct, "double, int", cases)
