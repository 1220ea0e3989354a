"""DuckDB SQL for the star schema and mart jobs."""

from casemill.plans.staging_sql import WITH_STAGED, quantile_sql, rounded_ratio_sql

FEATURE_COLUMN_LIST = """submitted_hour, submitted_dow, submitted_month, is_weekend, is_digital, population, priority_rank,
    target_resolution_hours"""

CALENDAR_AND_RANK = """
    hour(submitted_at)::INT AS submitted_hour,
    (isodow(submitted_at) - 1)::INT AS submitted_dow,
    month(submitted_at)::INT AS submitted_month,
    date_trunc('month', submitted_at)::DATE AS submitted_month_start,
    coalesce(isodow(submitted_at) >= 6, false)::INT AS is_weekend,
    CASE priority WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS priority_rank"""

WITH_ENRICHED = f"""{WITH_STAGED},
enriched AS (
    SELECT r.*, service_name, category AS service_category, target_resolution_hours, channel_name, is_digital,
        district_name, region, population, department_name, {CALENDAR_AND_RANK},
        CASE WHEN status = 'Open' OR resolution_hours IS NULL THEN NULL
            WHEN resolution_hours <= target_resolution_hours THEN 1 ELSE 0 END AS sla_met,
        CASE WHEN resolution_hours IS NULL THEN NULL WHEN 2 * resolution_hours <= target_resolution_hours THEN 'Fast'
            WHEN resolution_hours <= target_resolution_hours THEN 'On-time' ELSE 'Slow' END AS resolution_band,
        coalesce(status = 'Open', false)::INT AS is_open
    FROM staged r LEFT JOIN services USING (service_id) LEFT JOIN channels USING (channel_id)
        LEFT JOIN districts USING (district_id) LEFT JOIN departments USING (department_id)
)"""

WITH_FEATURES = f"""{WITH_ENRICHED},
features AS (
    SELECT request_id, sla_met, resolution_hours, {FEATURE_COLUMN_LIST}, satisfaction_score
    FROM (SELECT * REPLACE (is_digital::INT AS is_digital) FROM enriched)
)"""

ENRICH_REQUESTS = f"{WITH_ENRICHED} SELECT * FROM enriched"

REQUEST_FEATURES = f"{WITH_FEATURES} SELECT * FROM features"

REQUEST_FACT = f"""{WITH_ENRICHED}
SELECT request_id, service_id, channel_id, district_id, department_id, submitted_at, resolved_at,
    submitted_month_start, status, priority, priority_rank, resolution_hours, target_resolution_hours, sla_met,
    resolution_band, satisfaction_score, is_open, has_invalid_duration, has_impossible_timestamps
FROM enriched"""

PUBLISH_DIMENSIONS = """
SELECT 'dim_service' AS dimension, service_id AS member_id, service_name AS member_name,
    category AS service_category, target_resolution_hours, NULL::BOOLEAN AS is_digital, NULL::VARCHAR AS region,
    NULL::INT AS population
FROM services
UNION ALL SELECT 'dim_channel', channel_id, channel_name, NULL, NULL, is_digital, NULL, NULL FROM channels
UNION ALL SELECT 'dim_district', district_id, district_name, NULL, NULL, NULL, region, population FROM districts
UNION ALL SELECT 'dim_department', department_id, department_name, NULL, NULL, NULL, NULL, NULL FROM departments"""

SLA_PERFORMANCE = f"""{WITH_ENRICHED}
SELECT submitted_month_start AS month_start, service_id, service_name, service_category,
    count(*) AS requests, count(sla_met) AS requests_judged, sum(sla_met)::BIGINT AS requests_within_sla,
    {rounded_ratio_sql("sum(sla_met)", "count(sla_met)", 4)} AS sla_met_rate,
    {rounded_ratio_sql("sum(resolution_hours)", "count(resolution_hours)", 1)} AS mean_resolution_hours,
    round({quantile_sql("resolution_hours", 0.5)}::DECIMAL(18, 6), 1)::DOUBLE AS median_resolution_hours,
    {rounded_ratio_sql("sum(satisfaction_score)", "count(satisfaction_score)", 2)} AS mean_satisfaction,
    sum(is_open)::BIGINT AS still_open
FROM enriched GROUP BY 1, 2, 3, 4"""

SERVICE_SLA_ROLLUP = f"""
SELECT service_name, sum(requests_within_sla)::BIGINT AS met, sum(requests_judged)::BIGINT AS judged,
    {rounded_ratio_sql("100 * sum(requests_within_sla)", "sum(requests_judged)", 1)} AS sla_pct
FROM ({SLA_PERFORMANCE}) GROUP BY 1"""

MONTH_SERIES = """unnest(generate_series(date_trunc('month', min(submitted_at))::TIMESTAMP, max(submitted_at),
    INTERVAL 1 MONTH))::DATE AS month_start"""

DEPARTMENT_BACKLOG = f"""{WITH_STAGED},
months AS (SELECT {MONTH_SERIES} FROM staged),
counts AS (
    SELECT d.department_id, department_name, month_start, count(request_id) AS requests_opened,
        count(*) FILTER (status <> 'Open') AS requests_closed,
        count(*) FILTER (status = 'Open') AS unresolved_opened_this_month
    FROM (SELECT *, unnest((SELECT list(month_start) FROM months)) AS month_start FROM departments) d
    LEFT JOIN staged s ON s.department_id = d.department_id AND date_trunc('month', submitted_at) = month_start
    GROUP BY ALL
)
SELECT *, (sum(unresolved_opened_this_month) OVER so_far)::BIGINT AS cumulative_backlog,
    unresolved_opened_this_month - lag(unresolved_opened_this_month) OVER so_far AS backlog_added_change
FROM counts WINDOW so_far AS (PARTITION BY department_id ORDER BY month_start)"""
