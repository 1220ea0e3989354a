"""DuckDB queries for the operational reports."""

from casemill.plans.analyst_sql import DAY_PART, WITH_CLEANED
from casemill.plans.audits_sql import AS_OF
from casemill.plans.marts_sql import MONTH_SERIES, WITH_ENRICHED
from casemill.plans.staging_sql import WITH_STAGED

MOST_OVERDUE_REQUESTS = f"""{WITH_ENRICHED}
SELECT department_id,
    (row_number() OVER (PARTITION BY department_id ORDER BY overdue_seconds DESC, request_id))::INT AS position,
    request_id, service_id, priority, submitted_at, overdue_seconds
FROM (
    SELECT *, date_diff('second', submitted_at + to_hours(target_resolution_hours), {AS_OF}) AS overdue_seconds
    FROM enriched)
WHERE is_open = 1 AND overdue_seconds > 0 QUALIFY position <= 100"""

WEEKLY_DISTRICT_VOLUME = f"""{WITH_STAGED},
weeks AS (
    SELECT district_id, week_no::INT AS week_no, DATE '2024-01-01' + 7 * (week_no::INT - 1) AS week_start
    FROM (SELECT district_id, unnest(generate_series(1, 61)) AS week_no FROM districts)
),
counts AS (
    SELECT w.*, count(request_id) AS requests
    FROM weeks w LEFT JOIN staged s ON s.district_id = w.district_id AND date_trunc('week', submitted_at) = week_start
    GROUP BY ALL
)
SELECT *, (sum(requests) OVER so_far)::BIGINT AS running_requests, requests - lag(requests) OVER so_far AS change
FROM counts WINDOW so_far AS (PARTITION BY district_id ORDER BY week_no)"""

MONTHLY_VOLUME = f"""{WITH_CLEANED}
SELECT month_start, count(request_id) AS requests,
    count(request_id) - lag(count(request_id)) OVER (ORDER BY month_start) AS change
FROM (SELECT {MONTH_SERIES} FROM cleaned) LEFT JOIN cleaned ON date_trunc('month', submitted_at) = month_start GROUP BY 1"""

PIVOT_STATUS_BY_DISTRICT = f"""{WITH_STAGED}
SELECT district_id,
    count(*) FILTER (status = 'Resolved') AS status_resolved,
    count(*) FILTER (status = 'Open') AS status_open,
    count(*) FILTER (status = 'Reopened') AS status_reopened,
    coalesce(sum(resolution_hours) FILTER (priority = 'Low'), 0)::DOUBLE AS low_hours,
    coalesce(sum(resolution_hours) FILTER (priority = 'Medium'), 0)::DOUBLE AS medium_hours,
    coalesce(sum(resolution_hours) FILTER (priority = 'High'), 0)::DOUBLE AS high_hours
FROM staged GROUP BY 1"""

MONTH_END_BACKLOG = f"""{WITH_STAGED},
spans AS (
    SELECT department_id, date_trunc('month', submitted_at) AS came,
        CASE WHEN status = 'Open' THEN NULL WHEN resolved_at >= submitted_at THEN date_trunc('month', resolved_at)
            WHEN status = 'Resolved' THEN came END AS went
    FROM staged WHERE submitted_at IS NOT NULL
),
months AS (
    SELECT unnest(range(min(came), date_trunc('month', {AS_OF}), INTERVAL 1 MONTH))::DATE AS month_start FROM spans
)
SELECT department_id, department_name, month_start, count(*) FILTER (came = month_start) AS arrived,
    count(*) FILTER (went = month_start) AS resolved,
    count(*) FILTER (came <= month_start AND (went IS NULL OR went > month_start)) AS open_at_month_end
FROM (SELECT *, unnest((SELECT list(month_start) FROM months)) AS month_start FROM departments)
LEFT JOIN spans USING (department_id) GROUP BY 1, 2, 3"""

SLA_BY_SUBMISSION_TIME = f"""{WITH_ENRICHED}
SELECT submitted_dow, {DAY_PART}, count(*) AS requests, 100 * avg(sla_met) AS sla_met_pct,
    avg(resolution_hours::DOUBLE / nullif(target_resolution_hours, 0)) AS mean_sla_ratio
FROM enriched WHERE submitted_at IS NOT NULL GROUP BY 1, 2"""
