"""DuckDB queries for the staged requests, and SQL fragments shared by the other queries."""


def parse_timestamp_sql(column: str, mixed: bool = False) -> str:
    """Return SQL that parses an ISO timestamp string. With ``mixed``, also accept the month-name format."""
    month_name_case = f"""WHEN regexp_full_match({column}, '\\d\\d-[A-Za-z]{{3}}-\\d{{4}} \\d\\d:\\d\\d')
        THEN try_strptime({column}, '%d-%b-%Y %H:%M')"""
    return f"""CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
        THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') {month_name_case if mixed else ""} END"""


def parse_decimal_sql(column: str) -> str:
    """Return SQL that parses a plain decimal string, yielding null if it is malformed."""
    return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?\\d{{1,14}}(\\.\\d+)? *')
        THEN TRY_CAST(trim({column}) AS DECIMAL(18, 4)) END"""


def parse_integer_sql(column: str) -> str:
    """Return SQL that parses an integer string, yielding null if it is malformed."""
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?\\d{{1,18}} *') THEN TRY_CAST(trim({column}) AS BIGINT) END"


def rounded_ratio_sql(total: str, count: str, places: int) -> str:
    """Return SQL for ``total / count`` with exact rounding. ``total`` may have up to four decimal places."""
    scaled = f"(abs({total})::DECIMAL(30, 4) * 10000)::HUGEINT * {2 * 10**places}"
    return f"(sign({total}) * (({scaled} + {count} * 10000) // nullif({count} * 20000, 0)))::DOUBLE / {10**places}"


def quantile_sql(column: str, quantile: float) -> str:
    """Return a SQL aggregate for the interpolated quantile, as a double, of values with up to four decimal places."""
    return f"(quantile_cont(({column}::DECIMAL(30, 4) * 10000)::DOUBLE, {quantile}) / 10000)"


CLEAN_PRIORITY = """CASE WHEN trim(priority, ' ') = '2' THEN 'Medium' ELSE array_to_string(
    [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(priority, ' '), ' ')], ' ') END"""

TYPED_FIELDS = f"""
    {parse_timestamp_sql("submitted_at", mixed=True)} AS submitted_at,
    {parse_timestamp_sql("resolved_at")} AS resolved_at,
    {parse_decimal_sql("resolution_hours")} AS resolution_hours,
    {parse_decimal_sql("satisfaction_score")} AS satisfaction_score,
    {CLEAN_PRIORITY} AS priority"""


def build_staging_ctes(raw_table: str) -> str:
    """Build the ``typed``, ``repaired`` and ``staged`` CTEs over ``raw_table``."""
    return f"""
typed AS (SELECT * REPLACE ({TYPED_FIELDS}), priority AS raw_priority FROM {raw_table}),
repaired AS (
    SELECT request_id, submitted_at, resolved_at, service_id, channel_id, district_id, department_id, priority, status,
        CASE WHEN t.resolution_hours > 0 AND t.resolution_hours <= 8760 THEN t.resolution_hours END AS resolution_hours,
        satisfaction_score,
        nullif(nullif(trim(citizen_age_band, ' '), ''), 'Unknown') AS citizen_age_band,
        t.resolution_hours <= 0 OR t.resolution_hours > 8760 AS has_invalid_duration,
        CASE WHEN resolved_at IS NULL THEN false ELSE resolved_at < submitted_at END AS has_impossible_timestamps,
        raw_priority
    FROM typed t
),
staged AS (
    SELECT * EXCLUDE (raw_priority) FROM repaired
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY submitted_at IS NULL, resolved_at, submitted_at,
        service_id, channel_id, district_id, department_id, priority, status, resolution_hours, satisfaction_score,
        citizen_age_band, has_invalid_duration) = 1
)"""


WITH_STAGED = f"WITH {build_staging_ctes('service_requests')}"

STAGE_REQUESTS = f"{WITH_STAGED} SELECT * FROM staged"
