"""DuckDB queries for ingesting, validating and merging delivered request files."""

from casemill.plans.inputs import REQUEST_COLUMNS, REQUEST_ID_COLUMNS
from casemill.plans.staging_sql import (
    CLEAN_PRIORITY,
    STAGE_REQUESTS,
    parse_decimal_sql,
    parse_integer_sql,
    build_staging_ctes,
    parse_timestamp_sql,
)

_SPLIT_LINES = """
    SELECT file_name, line_no, line, [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE left(field, -1) END
        FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')] AS fields
    FROM extract_lines WHERE line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')"""

_RECORDS = f"""
    SELECT b.*, h.line AS header, [lower(name) FOR name IN h.fields] AS names
    FROM ({_SPLIT_LINES}) b JOIN ({_SPLIT_LINES}) h USING (file_name)
    WHERE h.line_no = 1 AND b.line_no > 1 AND len(b.fields) = len(h.fields)"""

_FIELDS_BY_POSITION = ", ".join(
    f"CASE WHEN fields[{position}] NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'NULL', 'null') THEN fields[{position}] END AS {c}"
    for position, c in enumerate(REQUEST_COLUMNS, 1)
)
_FIELDS_BY_NAME = ", ".join(
    f"nullif(fields[list_position(names, '{c}')], '') AS {c}"
    for c in (*REQUEST_COLUMNS, "desk_note")
)

INGEST_REQUEST_FILES = f"""
SELECT file_name, line_no, {_FIELDS_BY_POSITION} FROM ({_RECORDS}) WHERE header = '{",".join(REQUEST_COLUMNS)}'"""

UNION_DELIVERY_TABLES = f"""
SELECT * REPLACE ({parse_integer_sql("request_id")} AS request_id) FROM (
    SELECT file_name AS source_table, line_no, {_FIELDS_BY_NAME} FROM ({_RECORDS})
    WHERE starts_with(lower(file_name), 'requests') AND NOT contains(lower(file_name), 'tmp'))"""

# Each rule is a (column, severity, failure condition) tuple.
_VALIDATION_RULES = [
    ("request_id", "error", f"{parse_integer_sql('request_id')} IS NULL"),
    (
        "submitted_at",
        "error",
        f"{parse_timestamp_sql('submitted_at', mixed=True)} IS NULL",
    ),
    ("priority", "error", f"{CLEAN_PRIORITY} NOT IN ('Low', 'Medium', 'High')"),
    ("status", "error", "status NOT IN ('Resolved', 'Open', 'Reopened')"),
    *[
        (
            key,
            "error",
            f"{key} IS NOT NULL AND ({parse_integer_sql(key)} IN (SELECT d.{key} FROM {key[:-3]}s d)) IS NOT TRUE",
        )
        for key in REQUEST_ID_COLUMNS[1:]
    ],
    (
        "resolution_hours",
        "warn",
        f"{parse_decimal_sql('resolution_hours')} NOT BETWEEN 0.0001 AND 8760",
    ),
    (
        "resolved_at",
        "warn",
        f"{parse_timestamp_sql('resolved_at')} < {parse_timestamp_sql('submitted_at', mixed=True)}",
    ),
]

VALIDATE_DELIVERIES = f"WITH landed AS ({INGEST_REQUEST_FILES}) " + " UNION ALL ".join(
    f"SELECT file_name, line_no, '{c}' AS rule, '{severity}' AS severity, {c} AS raw_value FROM landed WHERE {failure_condition}"
    for c, severity, failure_condition in _VALIDATION_RULES
)

_INTEGER_IDS = ", ".join(
    f"{parse_integer_sql(key)} AS {key}" for key in REQUEST_ID_COLUMNS
)

MERGE_LATE_DELIVERIES = f"""
WITH everything AS (
    SELECT * FROM service_requests
    UNION ALL
    SELECT * EXCLUDE (file_name, line_no) REPLACE ({_INTEGER_IDS}) FROM ({INGEST_REQUEST_FILES})
    ANTI JOIN (SELECT * FROM ({VALIDATE_DELIVERIES}) WHERE severity = 'error') USING (file_name, line_no)
), {build_staging_ctes("everything")},
earlier AS ({STAGE_REQUESTS})
SELECT *, CASE WHEN request_id NOT IN (SELECT request_id FROM earlier) THEN 'inserted'
    WHEN request_id IN (SELECT request_id FROM (FROM staged EXCEPT FROM earlier)) THEN 'updated'
    ELSE 'unchanged' END AS change
FROM staged"""
