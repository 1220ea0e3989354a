"""DuckDB SQL for the export jobs."""

from casemill.plans.marts_sql import FEATURE_COLUMN_LIST, WITH_FEATURES

UNPIVOT_REQUESTS = """
SELECT request_id, field_name, nullif(value, '') AS value
FROM (SELECT request_id, COLUMNS(* EXCLUDE (request_id, citizen_age_band))::VARCHAR FROM service_requests)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (request_id))))"""

REQUEST_SURROGATE_KEYS = """
SELECT request_id,
    md5(array_to_string([coalesce(field, '_null_') FOR field IN fields], '-')) AS row_key,
    md5(array_to_string([coalesce(field, '') FOR field IN fields], '-')) AS row_key_blank_nulls
FROM (
    SELECT request_id, [request_id::VARCHAR, submitted_at, status, resolved_at, citizen_age_band] AS fields
    FROM service_requests)"""

DISTRICT_SLUGS = """
SELECT district_id, if(kept[1] BETWEEN '0' AND '9', '_' || kept, kept) AS slug,
    count(*) OVER (PARTITION BY slug) AS districts_with_slug
FROM (
    SELECT district_id, regexp_replace(
        regexp_replace(lower(coalesce(district_name, '')), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS kept
    FROM districts)"""

ORDERED_FEATURE_EXPORT = f"""{WITH_FEATURES}
SELECT row_number() OVER (ORDER BY sla_met, resolution_hours, {FEATURE_COLUMN_LIST}, satisfaction_score, request_id) AS position,
    *
FROM features"""
