"""DuckDB SQL batch equivalents of the final tables produced by `events`."""

from landfall.plans.cleaning_sql import (
    DEFAULTED_COLUMNS,
    FIT_ACTION_STATISTICS,
    SECONDS_NAN_TO_NULL,
    OVERRIDDEN_COLUMNS,
)
from landfall.plans.ingestion_sql import VALIDATED_SESSION_LINES

STREAM_INGEST_SESSIONS = f"""
SELECT * EXCLUDE (file_name, verdict) FROM ({VALIDATED_SESSION_LINES}) WHERE verdict = 'accepted'
"""

STREAM_CLEAN_SESSIONS = f"""
WITH filled AS (
    SELECT user_id, coalesce(e.action, 'message') AS action,
           coalesce(e.action_type, s.action_type) AS action_type,
           coalesce(e.action_detail, s.action_detail) AS action_detail, device_type,
           coalesce({SECONDS_NAN_TO_NULL}, median_secs) AS secs_elapsed
    FROM late_sessions e
    LEFT JOIN ({FIT_ACTION_STATISTICS}) s ON s.action = coalesce(e.action, 'message')
    WHERE user_id IS NOT NULL
)
SELECT * REPLACE ({DEFAULTED_COLUMNS}) FROM (SELECT * REPLACE ({OVERRIDDEN_COLUMNS}) FROM filled)
"""
