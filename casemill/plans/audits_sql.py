"""DuckDB queries for the request extract audits."""

from casemill.plans.analyst_sql import CLEAN_REQUESTS
from casemill.plans.marts_sql import REQUEST_FACT
from casemill.plans.staging_sql import (
    WITH_STAGED,
    parse_decimal_sql,
    parse_timestamp_sql,
)

AS_OF = "TIMESTAMP '2025-03-01 02:00:00'"

SOURCE_FRESHNESS = f"""{WITH_STAGED}
SELECT *, CASE WHEN age_seconds IS NULL OR age_seconds > 90 * 86400 THEN 'error'
    WHEN age_seconds > 30 * 86400 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT if(grouping(channel_id) = 1, 'source', 'channel') AS scope, channel_id, max(submitted_at) AS newest_at,
        date_diff('second', max(submitted_at), {AS_OF}) AS age_seconds
    FROM typed GROUP BY ROLLUP (channel_id))"""

_PARSE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{label}' AS reading, count(*) AS row_count,
        count(*) FILTER (coalesce(trim({column}, ' '), '') = '') AS already_missing, count({parse_expr}) AS parsed
    FROM service_requests"""
    for column, label, parse_expr in [
        ("submitted_at", "iso", parse_timestamp_sql("submitted_at")),
        ("submitted_at", "mixed", parse_timestamp_sql("submitted_at", mixed=True)),
        ("resolved_at", "iso", parse_timestamp_sql("resolved_at")),
        ("resolution_hours", "decimal", parse_decimal_sql("resolution_hours")),
        ("satisfaction_score", "decimal", parse_decimal_sql("satisfaction_score")),
    ]
)

PARSE_LOSS_AUDIT = f"""
SELECT *, row_count - already_missing - parsed AS lost, lost / nullif(row_count, 0) AS lost_share FROM ({_PARSE_COUNTS})"""

DUPLICATE_REQUESTS = f"""{WITH_STAGED},
raw AS (SELECT request_id, count(*) AS copies, count(DISTINCT r) AS raw_versions FROM service_requests r GROUP BY 1),
clean AS (
    SELECT request_id, count(*) AS cleaned_versions
    FROM (SELECT DISTINCT * EXCLUDE (has_invalid_duration, has_impossible_timestamps, raw_priority) FROM repaired)
    GROUP BY 1
)
SELECT *, CASE WHEN raw_versions = 1 THEN 'identical' WHEN cleaned_versions = 1 THEN 'format_only'
    ELSE 'conflicting' END AS kind
FROM raw JOIN clean USING (request_id) WHERE copies > 1"""

RECONCILE_ROW_COUNTS = f"""{WITH_STAGED},
raw AS (SELECT district_id, service_id, count(*) AS raw_rows FROM service_requests GROUP BY ALL),
kept AS (SELECT district_id, service_id, count(*) AS kept_rows FROM staged GROUP BY ALL)
SELECT raw.*, coalesce(kept_rows, 0) AS staged_rows, abs(raw_rows - staged_rows) AS count_difference,
    raw_rows = staged_rows AS counts_equal,
    CASE WHEN staged_rows < raw_rows THEN 0 WHEN staged_rows = raw_rows THEN 1 ELSE staged_rows - raw_rows
        END AS fewer_rows_failures
FROM raw LEFT JOIN kept
    ON raw.district_id IS NOT DISTINCT FROM kept.district_id AND raw.service_id IS NOT DISTINCT FROM kept.service_id"""

_COMPARED_COLUMNS = """request_id, submitted_at, resolved_at, priority, status,
    round(resolution_hours, 1)::DECIMAL(18, 4) AS resolution_hours, sla_met"""

COMPARE_CLEANING_POLICIES = f"""
WITH analyst AS (SELECT {_COMPARED_COLUMNS} FROM ({CLEAN_REQUESTS})), warehouse AS (SELECT {_COMPARED_COLUMNS} FROM ({REQUEST_FACT}))
SELECT 'analyst' AS side, * FROM (FROM analyst EXCEPT FROM warehouse)
UNION ALL SELECT 'warehouse', * FROM (FROM warehouse EXCEPT FROM analyst)"""

CHECK_REQUEST_SEQUENCE = """
SELECT request_id, lag(request_id) OVER (ORDER BY request_id) AS previous_id,
    request_id - previous_id - 1 AS missing_ids
FROM (SELECT DISTINCT request_id FROM service_requests) QUALIFY missing_ids > 0"""

CHECK_DISTRICT_GROUPS = f"""{WITH_STAGED}
SELECT * FROM (
    SELECT district_id, channel_id, unnest([
        CASE WHEN count(satisfaction_score) = 0 THEN 'at_least_one' END,
        CASE WHEN count(DISTINCT priority) = 1 THEN 'not_constant' END,
        CASE WHEN 100 * count(citizen_age_band) < 85 * count(*) THEN 'not_null_proportion' END,
        CASE WHEN max(submitted_at) < {AS_OF} - INTERVAL 30 DAY THEN 'recency' END]) AS check_name, count(*) AS requests
    FROM staged GROUP BY 1, 2)
WHERE check_name IS NOT NULL"""
