"""DuckDB SQL equivalents of the `ingestion` queries."""

from landfall.plans.summary_sql import ALL_USERS

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_DECIMAL = r"'-?\d+(\.\d+)?'"


def split_lines(table: str) -> str:
    """Build SQL that splits each line into unquoted fields `f` (null if quoting is malformed)."""
    return f"""
    SELECT *, line_no = 1 OR line_text = '' AS skipped,
           CASE WHEN regexp_full_match(line_text || ',', '({_FIELD},)+') THEN [
               if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
               FOR x IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
           ] END AS f
    FROM {table}
    """


def is_number(field: str) -> str:
    return f"({field} IN ('', 'NaN') OR regexp_full_match({field}, {_DECIMAL}))"


def is_date(field: str) -> str:
    return f"({field} = '' OR length({field}) = 10 AND try_cast({field} AS DATE)::TEXT = {field})"


VALIDATED_SESSION_LINES = f"""
SELECT line_id, file_name, nullif(f[1], '') AS user_id, nullif(f[2], '') AS action,
       nullif(f[3], '') AS action_type, nullif(f[4], '') AS action_detail,
       nullif(f[5], '') AS device_type, try_cast(nullif(f[6], 'NaN') AS DOUBLE) AS secs_elapsed,
       CASE WHEN skipped THEN 'skipped' WHEN f IS NULL OR len(f) != 6 THEN 'bad_shape'
            WHEN {is_number("f[6]")} THEN 'accepted' ELSE 'bad_value' END AS verdict
FROM ({split_lines("session_lines")})
"""

_VALIDATED_USER_LINES = f"""
SELECT line_id, file_name, if(starts_with(file_name, 'train'), 'train', 'test') AS split,
       nullif(f[1], '') AS id, try_cast(f[2] AS DATE) AS date_account_created,
       try_cast(f[3] AS DATE) AS date_first_booking, nullif(f[4], '') AS gender,
       try_cast(nullif(f[5], 'NaN') AS DOUBLE) AS age, nullif(f[6], '') AS signup_method,
       try_cast(f[7] AS INT) AS signup_flow, nullif(f[8], '') AS language,
       nullif(f[9], '') AS affiliate_provider, nullif(f[10], '') AS first_affiliate_tracked,
       nullif(f[11], '') AS first_browser, nullif(f[12], '') AS country_destination,
       CASE WHEN skipped THEN 'skipped'
            WHEN f IS NULL OR len(f) != if(split = 'train', 12, 11) THEN 'bad_shape'
            WHEN f[1] != '' AND {is_date("f[2]")} AND {is_date("f[3]")} AND {is_number("f[5]")}
                 AND regexp_full_match(f[7], '[0-9]{{0,9}}') AND (split = 'test' OR f[12] != '')
            THEN 'accepted' ELSE 'bad_value' END AS verdict
FROM ({split_lines("user_lines")})
"""

INGEST_SESSIONS_CSV = f"""
SELECT * EXCLUDE (line_id, verdict) FROM ({VALIDATED_SESSION_LINES}) WHERE verdict = 'accepted'
"""

INGEST_USERS_CSV = f"""
SELECT * EXCLUDE (line_id, verdict) FROM ({_VALIDATED_USER_LINES}) WHERE verdict = 'accepted'
"""

CSV_LOAD_REPORT = f"""
SELECT source_table, file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM (
    SELECT 'session_lines' AS source_table, file_name, verdict FROM ({VALIDATED_SESSION_LINES})
    UNION ALL SELECT 'user_lines', file_name, verdict FROM ({_VALIDATED_USER_LINES})
)
GROUP BY source_table, file_name
"""

INFER_CSV_SCHEMA = f"""
WITH lines AS (
    SELECT 'session_lines' AS source_table, * FROM ({split_lines("session_lines")})
    UNION ALL SELECT 'user_lines', * FROM ({split_lines("user_lines")})
),
cells AS (
    SELECT source_table, file_name, line_no, len(f) AS width,
           generate_subscripts(f, 1)::INT AS position, unnest(f) AS text
    FROM lines WHERE line_text != ''
)
SELECT source_table, file_name, position, h.text AS column_name,
       CASE WHEN bool_and(regexp_full_match(v.text, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN coalesce(bool_and({is_number("v.text")}), true) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (v.text IN ('', 'NaN')) AS missing_count
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE line_no != 1) v USING (source_table, file_name, width, position)
GROUP BY source_table, file_name, position, h.text
"""

UPSERT_USERS = f"""
SELECT * FROM (
    SELECT *, NULL::BIGINT AS line_id FROM ({ALL_USERS})
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, verdict) FROM ({_VALIDATED_USER_LINES}) WHERE verdict = 'accepted'
)
QUALIFY row_number() OVER (PARTITION BY split, id ORDER BY line_id DESC NULLS LAST) = 1
"""
