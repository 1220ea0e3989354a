"""DuckDB queries for the visit log's data quality checks and metrics."""

from casemill.plans.staging_sql import WITH_STAGED

CHECK_VISIT_ROWS = """
SELECT * FROM (
    SELECT visit_id, unnest([
        CASE WHEN to_lat NOT BETWEEN -90 AND 90 OR isnan(to_lat) THEN 'latitude_range' END,
        CASE WHEN labour_cents NOT BETWEEN 1 AND 999999 THEN 'labour_range' END,
        CASE WHEN rebate_cents > labour_cents::BIGINT + material_cents THEN 'rebate_within_cost' END,
        CASE WHEN outcome IN ('TEST', 'Void') THEN 'forbidden_outcome' END,
        CASE WHEN trim(outcome, ' ') = '' THEN 'blank_outcome' END,
        CASE WHEN started_at IS NULL THEN 'start_missing' END,
        CASE WHEN count(*) OVER (PARTITION BY request_id, crew_id, started_at) > 1 THEN 'repeated_booking' END]) AS rule
    FROM crew_visits)
WHERE rule IS NOT NULL"""

CHECK_ORPHAN_VISITS = """
SELECT visit_id, request_id,
    if(request_id IN (SELECT request_id FROM service_requests), 'not_closed', 'unknown_request') AS reason
FROM crew_visits
WHERE outcome = 'Fixed' AND request_id IS NOT NULL
    AND request_id NOT IN (SELECT request_id FROM service_requests WHERE status IN ('Resolved', 'Reopened'))"""

CHECK_VISIT_OVERLAPS = """
SELECT visit_id, crew_id, started_at, ended_at, lead(started_at) OVER rota AS next_started_at,
    lead(visit_id) OVER rota IS NULL AS is_last, (started_at < ended_at) IS NOT TRUE AS bad_range,
    NOT is_last AND (ended_at <= next_started_at) IS NOT TRUE AS overlaps_next
FROM crew_visits WINDOW rota AS (PARTITION BY crew_id ORDER BY started_at, ended_at, visit_id)
QUALIFY bad_range OR overlaps_next"""

UNVISITED_OPEN_REQUESTS = f"""{WITH_STAGED}
SELECT request_id, department_id, district_id, priority, submitted_at
FROM staged ANTI JOIN (FROM crew_visits WHERE coalesce(outcome, '') NOT IN ('TEST', 'Void')) USING (request_id)
WHERE status = 'Open'
"""

VISIT_COSTS = """
SELECT visit_id, coalesce(labour_cents, 0)::BIGINT + coalesce(material_cents, 0) AS gross_cents,
    gross_cents - coalesce(rebate_cents, 0) AS net_cents,
    material_cents::DOUBLE / nullif(labour_cents, 0) AS material_per_labour
FROM crew_visits"""

VISIT_DISTANCES = """
SELECT visit_id,
    CASE WHEN isfinite(from_lat) AND isfinite(from_lon) AND isfinite(to_lat) AND isfinite(to_lon) THEN
        2 * 3961 * asin(sqrt(least(1, greatest(0, sin(radians(to_lat - from_lat) / 2) ** 2
            + cos(radians(from_lat)) * cos(radians(to_lat)) * sin(radians(to_lon - from_lon) / 2) ** 2))))
        END AS miles,
    miles * 1.60934 AS km,
    CASE WHEN km >= 50 THEN 11 ELSE floor(km / 5)::INT + 1 END AS km_bucket
FROM crew_visits"""

VISIT_URL_FIELDS = """
SELECT visit_id, split_part(address, '/', 1) AS host, substr(address, length(host) + 2) AS path,
    nullif(regexp_extract(job_url, '[?&]utm_source=([^&]*)', 1), '') AS utm_source,
    nullif(regexp_extract(job_url, '[?&]id=([^&]*)', 1), '') AS id_parameter
FROM (
    SELECT *, string_split(regexp_replace(job_url, '^(https?|android-app)://', ''), '?')[1] AS address
    FROM crew_visits WHERE job_url IS NOT NULL)
UNION ALL SELECT visit_id, NULL, NULL, NULL, NULL FROM crew_visits WHERE job_url IS NULL"""
