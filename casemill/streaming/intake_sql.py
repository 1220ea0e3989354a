"""DuckDB query for the daily counts of data quality issues."""

from casemill.plans.staging_sql import WITH_STAGED

DAILY_FAULTS = f"""{WITH_STAGED}
SELECT submitted_at::DATE AS submitted_date, channel_id, count(*) AS row_count,
    count(*) FILTER (status = 'Open') AS open_rows,
    count(*) FILTER (has_invalid_duration) AS invalid_durations,
    count(*) FILTER (has_impossible_timestamps) AS impossible_timestamps,
    count(*) FILTER (priority <> raw_priority) AS repaired_priorities
FROM repaired GROUP BY ALL"""
