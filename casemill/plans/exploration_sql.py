"""DuckDB queries for column profiles, summary statistics and chart data."""

from casemill.plans.analyst_sql import WITH_CLEANED
from casemill.plans.inputs import REQUEST_ID_COLUMNS
from casemill.plans.staging_sql import quantile_sql

_NUMERIC_COLUMNS = ("resolution_hours", "target_resolution_hours", "satisfaction_score")
_QUARTILES = ", ".join(
    f"{quantile_sql('x', p)} AS {name}"
    for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]
)

_WITH_HOURS = f"""{WITH_CLEANED},
hours AS (
    SELECT resolution_hours AS x, priority, channel_name, is_digital
    FROM cleaned LEFT JOIN channels USING (channel_id) WHERE resolution_hours IS NOT NULL
)"""

TOP_RAW_VALUES = """
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS position,
    value, count(*) AS row_count, count(value) OVER (PARTITION BY column_name) AS distinct_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM service_requests) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value QUALIFY position <= 20"""

_COLUMNS_BY_KIND = {
    "id": REQUEST_ID_COLUMNS,
    "time": ("submitted_at", "resolved_at"),
    "number": (*_NUMERIC_COLUMNS, "sla_met"),
    "text": ("priority", "status", "citizen_age_band"),
}
_STATS_BY_KIND = {
    "number": f"""avg(x::DOUBLE) AS mean, stddev_samp(x::DOUBLE) AS stddev, min(x)::DOUBLE AS min_value, {_QUARTILES},
        max(x)::DOUBLE AS max_value""",
    "text": "first(x ORDER BY copies DESC, x) AS top_value, nullif(max(copies), 0) AS top_count",
}

PROFILE_COLUMNS = WITH_CLEANED + " UNION ALL BY NAME ".join(
    f"""SELECT '{column}' AS column_name, '{kind}' AS kind, count(*) AS row_count, count(x) AS non_null_count,
        count(DISTINCT x) AS distinct_count, {_STATS_BY_KIND.get(kind, "")}
    FROM (SELECT {column} AS x, count({column}) OVER (PARTITION BY {column}) AS copies FROM cleaned)"""
    for kind, columns in _COLUMNS_BY_KIND.items()
    for column in columns
)

RESOLUTION_SUMMARY = f"""{_WITH_HOURS}
SELECT count(*) AS n, avg(x::DOUBLE) AS mean, stddev_samp(x::DOUBLE) AS stddev, {_QUARTILES}, q3 - q1 AS iqr,
    {quantile_sql("x", 0.95)} AS p95, CASE WHEN min(x) < max(x) THEN skewness(x::DOUBLE) END AS skewness
FROM hours"""

GROUP_PERFORMANCE = f"""{WITH_CLEANED},
long AS (
    FROM (
        SELECT resolution_hours AS x, sla_met,
            COLUMNS(['channel_name', 'is_digital', 'priority', 'service_id'])::VARCHAR
        FROM cleaned LEFT JOIN channels USING (channel_id))
    UNPIVOT (group_value FOR group_by IN (channel_name, is_digital, priority, service_id))
)
SELECT *, (row_number() OVER (PARTITION BY group_by ORDER BY median_hours, group_value))::INT AS position
FROM (
    SELECT group_by, group_value, count(*) AS row_count, count(x) AS hours_count, avg(x::DOUBLE) AS mean_hours,
        {quantile_sql("x", 0.5)} AS median_hours, stddev_samp(x::DOUBLE) AS stddev_hours,
        100 * avg(sla_met) AS sla_met_pct
    FROM long GROUP BY ALL)"""

CORRELATION_MATRIX = WITH_CLEANED + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pairs,
        CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
    FROM cleaned WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)

RESOLUTION_HISTOGRAM = f"""{_WITH_HOURS},
units AS (SELECT (x * 10000)::BIGINT AS x FROM hours),
bins AS (
    SELECT unnest(generate_series(1, 50))::INT AS bin, min(x) - if(min(x) = max(x), 5000, 0) AS low,
        if(min(x) = max(x), 10000, max(x) - min(x)) AS width
    FROM units HAVING count(*) > 0
)
SELECT bin, (low + width * (bin - 1) / 50) / 10000 AS lower_edge, (low + width * bin / 50) / 10000 AS upper_edge,
    count(x) AS row_count
FROM bins LEFT JOIN units
    ON 50 * x >= 50 * low + width * (bin - 1) AND 50 * x < 50 * low + width * bin + (bin = 50)::INT
GROUP BY ALL"""

RESOLUTION_DENSITY = f"""{_WITH_HOURS},
grouped AS (
    SELECT 'all' AS group_name, x::DOUBLE AS x FROM hours
    UNION ALL SELECT priority, x FROM hours WHERE priority IN ('Low', 'Medium', 'High')
),
grid AS (
    SELECT group_name, unnest(generate_series(1, 200))::INT AS point, min(x) AS low, max(x) AS high,
        stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
    FROM grouped GROUP BY 1 HAVING min(x) < max(x)
)
SELECT group_name, point, place AS hours, bandwidth,
    avg(exp(-pow((place - x) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM (SELECT *, low + (high - low) * (point - 1) / 199 AS place FROM grid) JOIN grouped USING (group_name)
GROUP BY 1, 2, 3, 4"""

CHANNEL_BOX_STATS = f"""{_WITH_HOURS},
boxes AS (SELECT channel_name, count(*) AS n, {_QUARTILES} FROM hours WHERE channel_name IS NOT NULL GROUP BY 1),
fenced AS (
    SELECT *, x BETWEEN (q1 - 1.5 * (q3 - q1))::DECIMAL(18, 8) AND (q3 + 1.5 * (q3 - q1))::DECIMAL(18, 8) AS is_within
    FROM boxes JOIN hours USING (channel_name)
)
SELECT channel_name, (row_number() OVER (ORDER BY median, channel_name))::INT AS position, n, q1, median, q3,
    (min(x) FILTER (is_within))::DOUBLE AS whisker_low, (max(x) FILTER (is_within))::DOUBLE AS whisker_high,
    count(*) FILTER (NOT is_within) AS outliers
FROM fenced GROUP BY channel_name, n, q1, median, q3"""
