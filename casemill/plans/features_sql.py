"""DuckDB SQL for the feature preprocessing and feature scoring jobs."""

from casemill.plans.marts import FEATURE_COLUMNS
from casemill.plans.marts_sql import FEATURE_COLUMN_LIST, WITH_ENRICHED, WITH_FEATURES

_WITH_IMPUTED = f"""{WITH_FEATURES},
long AS (
    FROM (SELECT request_id, sla_met, COLUMNS(* EXCLUDE (request_id, sla_met))::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_COLUMN_LIST}, satisfaction_score, resolution_hours))
),
medians AS (SELECT feature, median(value) FILTER (sla_met IS NOT NULL) AS middle FROM long GROUP BY 1),
filled AS (
    SELECT request_id, sla_met, feature, coalesce(value, middle) AS x,
        list_position({[*FEATURE_COLUMNS, "satisfaction_score"]}, feature) AS position
    FROM long JOIN medians USING (feature)
),
candidates AS (SELECT * FROM filled WHERE sla_met IS NOT NULL AND position IS NOT NULL)"""

_PIVOTED_FEATURES = ", ".join(
    f"max(z) FILTER (feature = '{name}') AS {name}" for name in FEATURE_COLUMNS
)

IMPUTE_AND_SCALE = f"""{_WITH_IMPUTED},
moments AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation FROM candidates GROUP BY 1 HAVING min(x) < max(x)
)
SELECT request_id, {_PIVOTED_FEATURES}
FROM (SELECT *, coalesce((x - mean) / deviation, 0) AS z FROM filled LEFT JOIN moments USING (feature)) GROUP BY 1"""

ONE_HOT_CHANNELS = f"""{WITH_ENRICHED},
known AS (
    SELECT *, (SELECT coalesce(list_sort(list_distinct(list(channel_name))), []) FROM enriched) AS levels FROM enriched
)
SELECT request_id, channel_name, list_position(levels, channel_name) AS level_position,
    [(level IS NOT DISTINCT FROM channel_name)::INT FOR level IN levels] AS indicators
FROM known"""

REDUNDANT_FEATURES = f"""{_WITH_IMPUTED}
SELECT a.feature AS feature_a, b.feature AS feature_b, abs(corr(a.x, b.x)) AS abs_correlation,
    (row_number() OVER (ORDER BY round(abs(corr(a.x, b.x)), 10) DESC, a.position, b.position))::INT AS position
FROM candidates a JOIN candidates b ON a.request_id = b.request_id AND a.position < b.position
GROUP BY a.feature, b.feature, a.position, b.position
HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND abs(corr(a.x, b.x)) > 0.3"""

FEATURE_FILTER_SCORES = f"""{_WITH_IMPUTED},
anova AS (
    SELECT feature, position, CASE WHEN count(DISTINCT (sla_met, x)) > 2 AND count(DISTINCT sla_met) = 2
        THEN (count(*) - 2) * corr(x, sla_met) ** 2 / (1 - corr(x, sla_met) ** 2) END AS f_score
    FROM candidates GROUP BY ALL
),
joint AS (
    SELECT feature, if(feature = 'population', floor(x / 10000), x) AS category, sla_met, count(*) AS n
    FROM candidates GROUP BY ALL
),
terms AS (
    SELECT feature, n / sum(n) OVER own * ln(n * sum(n) OVER own / sum(n) OVER (PARTITION BY feature, category)
        / sum(n) OVER (PARTITION BY feature, sla_met)) AS term
    FROM joint WINDOW own AS (PARTITION BY feature)
)
SELECT *, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, position))::INT AS f_rank, f_rank <= 5 AS selected
FROM anova JOIN (SELECT feature, sum(term) AS mutual_information FROM terms GROUP BY 1) USING (feature)"""

FEATURE_ROC_AUC = f"""{_WITH_IMPUTED},
ranked AS (
    SELECT feature, sla_met,
        rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid
    FROM long WHERE sla_met IS NOT NULL AND value IS NOT NULL
)
SELECT feature, count(*) FILTER (sla_met = 1) AS positives, count(*) FILTER (sla_met = 0) AS negatives,
    (sum(mid) FILTER (sla_met = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT unnest({[*FEATURE_COLUMNS, "resolution_hours", "satisfaction_score"]}) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY 1"""
