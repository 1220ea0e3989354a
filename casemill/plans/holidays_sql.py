"""DuckDB SQL for the holiday feed fetch, ingestion and SLA effect jobs."""

from casemill.plans.marts_sql import WITH_ENRICHED
from casemill.plans.staging_sql import quantile_sql

FETCH_HOLIDAY_FEEDS = """
WITH calls AS (
    SELECT district_id, url, n, replies[n].body AS body, if(replies[n].seconds > 5, NULL, replies[n].status) AS status
    FROM (SELECT *, unnest([1, 2, 3]) AS n FROM holiday_feeds)
),
verdicts AS (
    SELECT *, CASE WHEN status BETWEEN 400 AND 499 THEN 'client_error' WHEN status < 400 AND json_valid(body) THEN 'ok'
        WHEN n = 3 THEN 'exhausted' END AS outcome
    FROM calls
)
SELECT district_id, url, outcome, n AS attempts, n * (n - 1) // 2 AS backoff_seconds, status AS last_status,
    if(outcome = 'ok', body, NULL) AS body
FROM verdicts WHERE outcome IS NOT NULL QUALIFY n = min(n) OVER (PARTITION BY district_id)"""

INGEST_HOLIDAY_FEEDS = f"""
WITH documents AS (
    SELECT district_id, coalesce(body, fallback_body) AS text, if(outcome = 'ok', 'api', 'fixture') AS source
    FROM ({FETCH_HOLIDAY_FEEDS}) JOIN holiday_feeds USING (district_id)
),
elements AS (
    SELECT district_id, source, unnest(holidays) AS holiday, generate_subscripts(holidays, 1)::INT AS position
    FROM (SELECT *, json_extract(if(json_valid(text), text, NULL), '$.holidays[*]') AS holidays FROM documents)
)
SELECT district_id, position,
    CASE WHEN regexp_full_match(holiday ->> 'date', '\\d{{4}}-\\d\\d-\\d\\d') THEN TRY_CAST(holiday ->> 'date' AS DATE)
        END AS holiday_date,
    holiday ->> 'name' AS name, holiday ->> 'scope' AS scope, source
FROM elements"""

HOLIDAY_SLA_EFFECT = f"""{WITH_ENRICHED},
days_off AS (SELECT * FROM ({INGEST_HOLIDAY_FEEDS}) WHERE holiday_date IS NOT NULL),
classed AS (
    SELECT *, CASE
        WHEN submitted_at IS NULL OR NOT EXISTS (FROM days_off d WHERE d.district_id = e.district_id) THEN 'unknown'
        WHEN EXISTS (FROM days_off d WHERE d.district_id = e.district_id AND holiday_date = submitted_at::DATE)
            THEN 'holiday'
        WHEN is_weekend = 1 THEN 'weekend' ELSE 'workday' END AS day_type
    FROM enriched e
)
SELECT service_id, day_type, count(*) AS requests, count(sla_met) AS judged, avg(sla_met) AS sla_met_rate,
    {quantile_sql("resolution_hours", 0.5)} AS median_hours
FROM classed GROUP BY ALL"""
