"""DuckDB reference queries for `cleaning`, applying each stage in sequence."""

SECONDS_NAN_TO_NULL = "if(isnan(secs_elapsed), NULL, secs_elapsed)"

EVENTS_WITH_USER = """
SELECT * REPLACE (coalesce(action, 'message') AS action) FROM sessions WHERE user_id IS NOT NULL
"""

VALID_EVENTS = f"""
SELECT * REPLACE ({SECONDS_NAN_TO_NULL} AS secs_elapsed) FROM ({EVENTS_WITH_USER})
"""


def group_mode_sql(source: str, keys: str, column: str) -> str:
    """Build a query for a column's most frequent non-null value per key, as `<column>_mode`."""
    return f"""
    SELECT {keys}, {column} AS {column}_mode FROM {source} WHERE {column} IS NOT NULL
    GROUP BY {keys}, {column}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {column}) = 1
    """


def _impute_by_mode_sql(source: str, keys: str) -> str:
    return f"""
    SELECT user_id, action, coalesce(action_type, action_type_mode) AS action_type,
           coalesce(action_detail, action_detail_mode) AS action_detail, device_type, secs_elapsed
    FROM {source}
    LEFT JOIN ({group_mode_sql(source, keys, "action_type")}) USING ({keys})
    LEFT JOIN ({group_mode_sql(source, keys, "action_detail")}) USING ({keys})
    """


OVERRIDDEN_COLUMNS = """
CASE WHEN action = 'similar_listings_v2' THEN 'data'
     WHEN action IN ('lookup', 'track_page_view') THEN action ELSE action_type END AS action_type,
CASE WHEN action = 'similar_listings_v2' THEN 'similar_listings'
     WHEN action IN ('lookup', 'track_page_view') THEN action
     ELSE action_detail END AS action_detail
"""

DEFAULTED_COLUMNS = """
coalesce(action_type, 'missing') AS action_type, coalesce(action_detail, 'missing') AS action_detail
"""

_MEDIAN_IMPUTED_SECONDS = (
    "coalesce(secs_elapsed, median(secs_elapsed) OVER (PARTITION BY action))"
)

_STAGES = {
    "raw": f"SELECT * REPLACE ({SECONDS_NAN_TO_NULL} AS secs_elapsed) FROM sessions",
    "has_user": "SELECT * FROM raw WHERE user_id IS NOT NULL",
    "action_default": "SELECT * REPLACE (coalesce(action, 'message') AS action) FROM has_user",
    "user_mode": _impute_by_mode_sql("action_default", "user_id, action"),
    "action_mode": _impute_by_mode_sql("user_mode", "action"),
    "overrides": f"SELECT * REPLACE ({OVERRIDDEN_COLUMNS}) FROM action_mode",
    "missing_default": f"SELECT * REPLACE ({DEFAULTED_COLUMNS}) FROM overrides",
    "median": f"SELECT * REPLACE ({_MEDIAN_IMPUTED_SECONDS} AS secs_elapsed) FROM missing_default",
}
_WITH_STAGES = "WITH " + ",\n".join(
    f"{stage} AS ({sql})" for stage, sql in _STAGES.items()
)

CLEAN_SESSIONS = f"{_WITH_STAGES} SELECT * FROM median"

FIT_ACTION_STATISTICS = f"""
{_WITH_STAGES}
SELECT action, count(*) AS events, any_value(action_type_mode) AS action_type,
       any_value(action_detail_mode) AS action_detail, median(secs_elapsed) AS median_secs
FROM user_mode
LEFT JOIN ({group_mode_sql("user_mode", "action", "action_type")}) USING (action)
LEFT JOIN ({group_mode_sql("user_mode", "action", "action_detail")}) USING (action)
GROUP BY action
"""

IMPUTE_BY_USER_MODE = f"""
WITH owned AS ({EVENTS_WITH_USER}) {_impute_by_mode_sql("owned", "user_id, action")}
"""

IMPUTE_BY_ACTION_MODE = (
    f"WITH owned AS ({EVENTS_WITH_USER}) {_impute_by_mode_sql('owned', 'action')}"
)

IMPUTE_SECONDS_BY_ACTION = f"""
SELECT * EXCLUDE (filled) REPLACE (filled AS secs_elapsed),
       secs_elapsed IS NULL AND filled IS NOT NULL AS was_filled
FROM (SELECT *, {_MEDIAN_IMPUTED_SECONDS} AS filled FROM ({VALID_EVENTS}))
"""

NULL_COUNT_COLUMNS = f"""
count(*) - count(user_id) AS null_user_id, count(*) - count(action) AS null_action,
count(*) - count(action_type) AS null_action_type,
count(*) - count(action_detail) AS null_action_detail,
count(*) - count(device_type) AS null_device_type,
count(*) - count({SECONDS_NAN_TO_NULL}) AS null_secs_elapsed
"""

IMPUTATION_AUDIT = _WITH_STAGES + " UNION ALL ".join(f"""
    SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count, {NULL_COUNT_COLUMNS}
    FROM {stage}
    """ for stage_no, stage in enumerate(_STAGES))

IMPUTATION_BACKTEST = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{column}' AS column_name, sum(n)::BIGINT AS known,
           sum(if(len(rest) > 0, n, 0))::BIGINT AS fillable,
           sum(if(rest[1][2] = value, n, 0))::BIGINT AS correct,
           correct / nullif(fillable, 0) AS accuracy
    FROM (
        SELECT n, value, list_sort([
            ((other.v = value)::INT - other.n, other.v)
            FOR other IN others IF other.n > (other.v = value)::INT
        ]) AS rest
        FROM (
            SELECT {column} AS value, count(*) AS n,
                   list({{v: {column}, n: count(*)}}) OVER (PARTITION BY {keys}) AS others
            FROM ({EVENTS_WITH_USER}) WHERE {column} IS NOT NULL GROUP BY {keys}, {column}
        )
    )
    HAVING known > 0
    """
    for stage, keys in [("user_mode", "user_id, action"), ("action_mode", "action")]
    for column in ("action_type", "action_detail")
)

UNREPAIRABLE_ACTIONS = f"""
{_WITH_STAGES},
gaps AS (
    SELECT action, 'action_type' AS column_name FROM action_mode WHERE action_type IS NULL
    UNION ALL SELECT action, 'action_detail' FROM action_mode WHERE action_detail IS NULL
    UNION ALL SELECT action, 'secs_elapsed' FROM median WHERE secs_elapsed IS NULL
)
SELECT action, column_name, count(*) AS events,
       action IN ('similar_listings_v2', 'lookup', 'track_page_view')
       AND column_name != 'secs_elapsed' AS has_override
FROM gaps GROUP BY action, column_name
"""
