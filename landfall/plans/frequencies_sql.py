"""DuckDB SQL equivalents of the `frequencies` queries."""

from collections.abc import Sequence

from landfall.plans.cleaning_sql import EVENTS_WITH_USER, VALID_EVENTS
from landfall.plans.summary_sql import ALL_USERS
from landfall.sources.schemas import (
    ACTION_LABELS,
    EVENT_CATEGORIES,
    LABEL,
    USER_CATEGORIES,
)


def unpivot_non_null_sql(source: str, columns: Sequence[str]) -> str:
    """Build SQL that unpivots `columns` into `column_name` and `value` rows, skipping nulls."""
    union_sql = " UNION ALL ".join(
        f"SELECT *, '{c}' AS column_name, {c}::TEXT AS value FROM source WHERE {c} IS NOT NULL"
        for c in columns
    )
    return f"WITH source AS ({source}) {union_sql}"


def _ranked_counts_sql(source: str, columns: Sequence[str], count_alias: str) -> str:
    return f"""
    SELECT column_name, value, count(*) AS {count_alias},
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rank
    FROM ({unpivot_non_null_sql(source, columns)}) GROUP BY column_name, value
    """


SESSION_VALUE_COUNTS = _ranked_counts_sql(
    "FROM sessions WHERE user_id IS NOT NULL", EVENT_CATEGORIES, "events"
)

USER_VALUE_COUNTS = _ranked_counts_sql(
    ALL_USERS, [*USER_CATEGORIES, "signup_flow", LABEL], "users"
)

MISSING_VALUE_CONTEXT = f"""
WITH log AS ({VALID_EVENTS})
SELECT missing_column, context, count(*) AS events FROM (
    SELECT 'action' AS missing_column, action_type AS context FROM sessions
    WHERE user_id IS NOT NULL AND action IS NULL AND action_type IS NOT NULL
    UNION ALL SELECT 'action_type', action FROM log WHERE action_type IS NULL
    UNION ALL SELECT 'action_detail', action FROM log WHERE action_detail IS NULL
    UNION ALL SELECT 'secs_elapsed', action FROM log WHERE secs_elapsed IS NULL
)
GROUP BY ALL
"""

ACTION_LABEL_COUNTS = f"""
SELECT action, column_name, value, count(*) AS events
FROM ({unpivot_non_null_sql(EVENTS_WITH_USER, ACTION_LABELS)}) GROUP BY ALL
"""

USER_ACTION_TOP_VALUES = f"""
SELECT *, count(*) OVER tied AS winners, value = min(value) OVER tied AS chosen
FROM (
    SELECT user_id, action, column_name, value, count(*) AS events
    FROM ({unpivot_non_null_sql(EVENTS_WITH_USER, ACTION_LABELS)})
    GROUP BY user_id, action, column_name, value
    QUALIFY rank() OVER (PARTITION BY user_id, action, column_name ORDER BY count(*) DESC) = 1
)
WINDOW tied AS (PARTITION BY user_id, action, column_name)
"""

MOST_ACTIVE_USERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id,
       count(*) AS action_count, count(*) / sum(count(*)) OVER () AS event_share
FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY rank <= 25
"""

COMPARE_TRAIN_TEST = f"""
SELECT column_name, value, count(*) FILTER (split = 'train') AS train_count,
       count(*) FILTER (split = 'test') AS test_count,
       train_count / (SELECT nullif(count(*), 0) FROM train_users) AS train_share,
       test_count / (SELECT nullif(count(*), 0) FROM test_users) AS test_share
FROM ({unpivot_non_null_sql(ALL_USERS, USER_CATEGORIES)}) GROUP BY column_name, value
"""
