"""DuckDB queries for the baseline predictors' evaluation metrics."""

from casemill.plans.marts_sql import WITH_ENRICHED

TARGET_FORECAST_ERRORS = f"""{WITH_ENRICHED},
errors AS (
    SELECT unnest(if(priority IN ('Low', 'Medium', 'High'), ['all', priority], ['all'])) AS group_name,
        resolution_hours::DOUBLE AS actual, (resolution_hours - target_resolution_hours)::DOUBLE AS miss
    FROM enriched WHERE resolution_hours IS NOT NULL AND target_resolution_hours IS NOT NULL
)
SELECT group_name, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM errors GROUP BY 1"""

BAND_CONFUSION_MATRIX = f"""{WITH_ENRICHED},
banded AS (
    SELECT priority, is_digital, resolution_band AS actual,
        count(*) OVER (PARTITION BY priority, is_digital, resolution_band) AS alike
    FROM enriched WHERE resolution_band IS NOT NULL
),
guessed AS (
    SELECT actual, alike,
        first(actual) OVER (PARTITION BY priority, is_digital ORDER BY alike DESC, actual) AS predicted
    FROM banded
),
pairs AS (
    SELECT actual, unnest(['Fast', 'On-time', 'Slow']) AS predicted
    FROM (SELECT unnest(['Fast', 'On-time', 'Slow']) AS actual)
)
SELECT actual, predicted, count(alike) AS requests,
    count(alike) / nullif(sum(count(alike)) OVER (PARTITION BY actual), 0) AS row_share
FROM pairs LEFT JOIN guessed USING (actual, predicted) GROUP BY 1, 2"""

BAND_CLASSIFICATION_REPORT = f"""
WITH confusion AS ({BAND_CONFUSION_MATRIX}),
margins AS (
    SELECT actual AS label, requests AS hits, sum(requests) OVER (PARTITION BY actual) AS support,
        sum(requests) OVER (PARTITION BY predicted) AS guesses
    FROM confusion QUALIFY actual = predicted
),
bands AS (
    SELECT *, if(guesses = 0, 0, hits / guesses) AS p, if(support = 0, 0, hits / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM margins
),
lines AS (
    SELECT label, p, r, f1, support FROM bands
    UNION ALL SELECT 'macro', avg(p), avg(r), avg(f1), sum(support) FROM bands WHERE support + guesses > 0
    UNION ALL SELECT 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f1, support),
        sum(support) FROM bands WHERE support > 0
)
SELECT label, coalesce(p, 0) AS "precision", coalesce(r, 0) AS recall, coalesce(f1, 0) AS f1,
    coalesce(support, 0)::BIGINT AS support,
    (SELECT coalesce(sum(hits) / nullif(sum(support), 0), 0) FROM bands) AS accuracy
FROM lines"""

MISS_THRESHOLD_SWEEP = f"""{WITH_ENRICHED},
scored AS (
    SELECT sla_met, sum(sla_met) OVER alike AS met, count(*) OVER alike AS judged,
        unnest(generate_series(5, 95, 5)) AS cutoff_pct
    FROM enriched WHERE sla_met IS NOT NULL WINDOW alike AS (PARTITION BY service_id, priority, is_digital)
)
SELECT cutoff_pct::INT AS cutoff_pct,
    count(*) FILTER (flagged AND sla_met = 0) AS tp, count(*) FILTER (flagged AND sla_met = 1) AS fp,
    count(*) FILTER (NOT flagged AND sla_met = 0) AS fn, count(*) FILTER (NOT flagged AND sla_met = 1) AS tn,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM generate_series(5, 95, 5) cutoffs (cutoff_pct)
LEFT JOIN (SELECT *, 100 * met < cutoff_pct * judged AS flagged FROM scored) USING (cutoff_pct)
GROUP BY 1"""
