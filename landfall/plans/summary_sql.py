"""DuckDB SQL equivalents of the `summary` plans."""

from landfall.plans.cleaning_sql import CLEAN_SESSIONS, VALID_EVENTS, group_mode_sql
from landfall.presets import DEVICE_GROUPS
from landfall.sources.schemas import EVENT_CATEGORIES

ALL_USERS = """
SELECT * REPLACE (if(isnan(age), NULL, age) AS age)
FROM (SELECT 'train' AS split, * FROM train_users UNION ALL SELECT 'test', *, NULL FROM test_users)
"""

TOTAL_COLUMNS = """
count(*) AS action_count, coalesce(sum(secs_elapsed), 0) AS duration,
max(secs_elapsed) AS max_duration, min(secs_elapsed) AS min_duration,
coalesce(sum(secs_elapsed), 0) / count(*) AS avg_duration
"""

_EVENTS_WITH_USER_ID = "SELECT * FROM sessions WHERE user_id IS NOT NULL"
_MODE_JOINS = " ".join(
    f"LEFT JOIN ({group_mode_sql('log', 'user_id', c)}) USING (user_id)"
    for c in EVENT_CATEGORIES
)
_MODES = ", ".join(f"any_value({c}_mode) AS {c}" for c in EVENT_CATEGORIES)
_DISTINCT_COUNTS = ", ".join(
    f"count(DISTINCT [log.{c}]) AS unique_{c}s" for c in EVENT_CATEGORIES
)
_DEVICE_FLAGS = ", ".join(
    f"if(device_type IN {names}, 1, 0) AS {group}"
    for group, names in DEVICE_GROUPS.items()
)

SUMMARIZE_SESSIONS = f"""
WITH log AS ({CLEAN_SESSIONS})
SELECT *, {_DEVICE_FLAGS} FROM (
    SELECT user_id, {TOTAL_COLUMNS}, {_MODES}, {_DISTINCT_COUNTS}
    FROM log {_MODE_JOINS} GROUP BY user_id
)
"""

_DEFAULTS = {
    **dict.fromkeys(["action_count", "duration", "max_duration", "min_duration"], "0"),
    "avg_duration": "0",
    **dict.fromkeys(EVENT_CATEGORIES, "'missing'"),
    **dict.fromkeys([*(f"unique_{c}s" for c in EVENT_CATEGORIES), *DEVICE_GROUPS], "0"),
}

ENRICH_USERS = f"""
SELECT u.*, {", ".join(f"coalesce({c}, {default}) AS {c}" for c, default in _DEFAULTS.items())}
FROM ({ALL_USERS}) u LEFT JOIN ({SUMMARIZE_SESSIONS}) ON id = user_id
"""

USER_ACTIVITY_TOTALS = (
    f"SELECT user_id, {TOTAL_COLUMNS} FROM ({VALID_EVENTS}) GROUP BY user_id"
)

USER_COMMONEST_VALUES = f"""
WITH log AS ({_EVENTS_WITH_USER_ID}) SELECT user_id, {_MODES} FROM log {_MODE_JOINS} GROUP BY user_id
"""

USER_DISTINCT_COUNTS = f"SELECT user_id, {_DISTINCT_COUNTS} FROM ({_EVENTS_WITH_USER_ID}) log GROUP BY user_id"

DEVICE_GROUP_SIZES = " UNION ALL ".join(f"""
    SELECT '{group}' AS device_group, count(*) FILTER (device_type_mode IN {names}) AS members,
           count(*) - members AS non_members
    FROM ({ALL_USERS}) LEFT JOIN ({group_mode_sql("sessions", "user_id", "device_type")}) ON id = user_id
    """ for group, names in DEVICE_GROUPS.items())
