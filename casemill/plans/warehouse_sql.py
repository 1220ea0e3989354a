"""DuckDB queries for the warehouse's check results and build status."""

from casemill.plans.history_sql import SERVICE_HISTORY
from casemill.plans.marts_sql import DEPARTMENT_BACKLOG, MONTH_SERIES, WITH_ENRICHED

_DIMENSION_NAMES = ("service", "channel", "district", "department")
_TABLES = {
    "stg_service_requests": "staged",
    "fct_service_requests": "enriched",
    "mart_department_backlog": "backlog",
    **{f"stg_{dim}s": f"{dim}s" for dim in _DIMENSION_NAMES},
    **{f"dim_{dim}": f"{dim}s" for dim in _DIMENSION_NAMES},
}
_PRIMARY_KEYS = [
    ("stg_service_requests", "request_id"),
    ("fct_service_requests", "request_id"),
    *[
        (name, f"{dim}_id")
        for dim in _DIMENSION_NAMES
        for name in (f"stg_{dim}s", f"dim_{dim}")
    ],
]
_ACCEPTED_VALUES = [
    ("stg_service_requests", "priority", ("Low", "Medium", "High")),
    ("stg_service_requests", "status", ("Resolved", "Open", "Reopened")),
    ("fct_service_requests", "sla_met", (0, 1)),
    ("fct_service_requests", "resolution_band", ("Fast", "On-time", "Slow")),
]

# Each entry is (object name, column, check name, SQL clauses that return one row per failure).
_CHECKS = [
    *[
        (name, key, "unique", f"GROUP BY {key} HAVING count({key}) > 1")
        for name, key in _PRIMARY_KEYS
    ],
    *[(name, key, "not_null", f"WHERE {key} IS NULL") for name, key in _PRIMARY_KEYS],
    *[
        (name, c, "accepted_values", f"WHERE {c} NOT IN {values} GROUP BY {c}")
        for name, c, values in _ACCEPTED_VALUES
    ],
    *[
        (
            "stg_service_requests",
            f"{dim}_id",
            "relationships",
            f"ANTI JOIN {dim}s USING ({dim}_id) WHERE {dim}_id IS NOT NULL",
        )
        for dim in _DIMENSION_NAMES
    ],
    ("stg_service_requests", "submitted_at", "not_null", "WHERE submitted_at IS NULL"),
    (
        "fct_service_requests",
        "resolution_hours",
        "positive",
        "WHERE resolution_hours <= 0",
    ),
    (
        "fct_service_requests",
        "resolved_at",
        "time_order",
        "WHERE resolved_at < submitted_at",
    ),
    (
        "fct_service_requests",
        "sla_met",
        "consistent",
        "WHERE sla_met <> (resolution_hours <= target_resolution_hours)",
    ),
    (
        "mart_department_backlog",
        "cumulative_backlog",
        "not_null",
        "WHERE cumulative_backlog IS NULL",
    ),
    (
        "mart_department_backlog",
        "department_id",
        "dense",
        "GROUP BY 1 HAVING count(*) < (SELECT count(*) FROM spine)",
    ),
]

_FAILURE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', '{column}', '{check}', count(*) FROM (SELECT {column} FROM {_TABLES[name]} {clauses})"
    for name, column, check, clauses in _CHECKS
)

WAREHOUSE_CHECKS = f"""{WITH_ENRICHED},
backlog AS ({DEPARTMENT_BACKLOG}),
spine AS (SELECT {MONTH_SERIES} FROM staged),
counted (object_name, column_name, check_name, failures) AS ({_FAILURE_COUNTS})
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'time_order' THEN 'warn' ELSE 'error' END AS status
FROM counted"""

BUILD_WAREHOUSE = f"""{WITH_ENRICHED},
objects (object_name, layer, is_gated, row_count) AS (
    SELECT 'stg_service_requests', 'staging', false, count(*) FROM staged
    UNION ALL SELECT 'dim_service', 'marts', false, count(*) FROM services
    UNION ALL SELECT 'dim_channel', 'marts', false, count(*) FROM channels
    UNION ALL SELECT 'dim_district', 'marts', false, count(*) FROM districts
    UNION ALL SELECT 'dim_department', 'marts', false, count(*) FROM departments
    UNION ALL SELECT 'scd_services', 'snapshots', false, count(*) FROM ({SERVICE_HISTORY})
    UNION ALL SELECT 'int_requests_enriched', 'intermediate', true, count(*) FROM enriched
    UNION ALL SELECT 'fct_service_requests', 'marts', true, count(*) FROM enriched
    UNION ALL SELECT 'ml_request_features', 'marts', true, count(*) FROM enriched
    UNION ALL SELECT 'mart_department_backlog', 'marts', true, count(*) FROM ({DEPARTMENT_BACKLOG})
    UNION ALL SELECT 'mart_sla_performance', 'marts', true, count(*)
        FROM (SELECT DISTINCT submitted_month_start, service_id FROM enriched)
),
gated AS (
    SELECT *, is_gated AND EXISTS (
        FROM ({WAREHOUSE_CHECKS}) c WHERE c.object_name = 'stg_service_requests' AND status = 'error') AS is_skipped
    FROM objects
)
SELECT object_name, layer, if(is_skipped, 'skipped', 'built') AS status, if(is_skipped, NULL, row_count) AS row_count
FROM gated"""
