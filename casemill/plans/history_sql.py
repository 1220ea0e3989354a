"""DuckDB SQL for the service history and SLA restatement jobs."""

from casemill.plans.marts_sql import WITH_ENRICHED

SERVICE_HISTORY = """
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY captured_at) AS capture_no FROM service_captures),
islands AS (
    SELECT *, capture_no - row_number() OVER (
        PARTITION BY service_id, service_name, category, target_resolution_hours ORDER BY captured_at) AS island
    FROM numbered
),
versions AS (
    SELECT service_id, service_name, category, target_resolution_hours, island,
        min(captured_at) AS valid_from, max(captured_at) AS last_seen
    FROM islands GROUP BY ALL
)
SELECT service_id, valid_from,
    (SELECT min(captured_at) FROM service_captures WHERE captured_at > last_seen) AS valid_to,
    service_name, category, target_resolution_hours
FROM versions"""

SLA_RESTATEMENT = f"""{WITH_ENRICHED},
history AS (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY service_id) AS is_first FROM ({SERVICE_HISTORY})),
verdicts AS (
    SELECT e.service_id, submitted_month_start AS month_start, sla_met, h.target_resolution_hours AS target_then,
        coalesce(resolution_hours <= h.target_resolution_hours, false)::INT AS verdict_then
    FROM enriched e LEFT JOIN history h ON h.service_id = e.service_id AND (is_first OR valid_from <= submitted_at)
        AND (valid_to IS NULL OR submitted_at < valid_to)
    WHERE sla_met IS NOT NULL AND submitted_at IS NOT NULL
)
SELECT service_id, month_start, count(*) AS judged, sum(verdict_then)::BIGINT AS met_then,
    sum(sla_met)::BIGINT AS met_now, count(*) - count(target_then) AS without_target_then,
    count(*) FILTER (verdict_then <> sla_met) AS flipped, avg(verdict_then) AS rate_then, avg(sla_met) AS rate_now
FROM verdicts GROUP BY ALL"""
