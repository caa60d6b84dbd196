"""DuckDB SQL batch equivalent of the final summary produced by `activity`."""

from landfall.plans.cleaning_sql import VALID_EVENTS, group_mode_sql
from landfall.plans.summary_sql import TOTAL_COLUMNS

STREAM_USER_SUMMARY = f"""
WITH log AS ({VALID_EVENTS})
SELECT user_id, {TOTAL_COLUMNS}, count(DISTINCT log.action) AS unique_actions,
       any_value(action_mode) AS action, any_value(device_type_mode) AS device_type
FROM log
LEFT JOIN ({group_mode_sql("log", "user_id", "action")}) USING (user_id)
LEFT JOIN ({group_mode_sql("log", "user_id", "device_type")}) USING (user_id)
GROUP BY user_id
"""
