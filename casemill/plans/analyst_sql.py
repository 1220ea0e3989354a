"""DuckDB reference queries for the analyst's cleaned requests and feature table."""

from casemill.plans.marts_sql import CALENDAR_AND_RANK, FEATURE_COLUMN_LIST
from casemill.plans.staging_sql import TYPED_FIELDS

WITH_CLEANED = f"""
WITH distinct_typed AS (SELECT * REPLACE ({TYPED_FIELDS}) FROM (SELECT DISTINCT * FROM service_requests)),
blanked AS (
    SELECT * REPLACE (
        if(resolved_at < submitted_at, NULL, resolved_at) AS resolved_at,
        if(resolution_hours BETWEEN 0 AND 8760, resolution_hours, NULL) AS resolution_hours,
        coalesce(nullif(citizen_age_band, ''), 'Unknown') AS citizen_age_band)
    FROM distinct_typed
),
cleaned AS (
    SELECT b.*, target_resolution_hours,
        CASE WHEN status IN ('Resolved', 'Reopened') AND resolution_hours IS NOT NULL
            THEN coalesce(resolution_hours <= target_resolution_hours, false)::INT END AS sla_met
    FROM blanked b LEFT JOIN services USING (service_id)
)"""

CLEAN_REQUESTS = f"{WITH_CLEANED} SELECT * FROM cleaned"

DAY_PART = """
    CASE WHEN submitted_hour BETWEEN 6 AND 11 THEN 'morning' WHEN submitted_hour BETWEEN 12 AND 17 THEN 'afternoon'
        WHEN submitted_hour BETWEEN 18 AND 21 THEN 'evening' WHEN submitted_hour >= 0 THEN 'night' END AS day_part"""

ENGINEER_FEATURES = f"""{WITH_CLEANED},
derived AS (
    SELECT c.*, {CALENDAR_AND_RANK}, is_digital::INT AS is_digital, population,
        resolution_hours::DOUBLE / nullif(target_resolution_hours, 0) AS sla_ratio
    FROM cleaned c LEFT JOIN channels USING (channel_id) LEFT JOIN districts USING (district_id)
)
SELECT request_id, sla_met, resolution_hours, {FEATURE_COLUMN_LIST}, satisfaction_score, {DAY_PART},
    sla_ratio, (sla_ratio > 1)::INT AS over_target
FROM derived"""
