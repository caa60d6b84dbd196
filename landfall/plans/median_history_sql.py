"""DuckDB SQL equivalent of the `median_history` query, using cumulative medians over all events."""

from landfall.plans.cleaning_sql import VALID_EVENTS
from landfall.plans.refresh_sql import FIRST_ARRIVALS

ACTION_MEDIAN_HISTORY = f"""
WITH all_events AS (
    SELECT *, 0 AS delivery_no FROM sessions UNION ALL BY NAME
    SELECT *, dense_rank() OVER (ORDER BY arrival_no, delivery) AS delivery_no
    FROM ({FIRST_ARRIVALS})
), medians AS (
    SELECT DISTINCT action, delivery_no, delivery,
           median(secs_elapsed) OVER (PARTITION BY action ORDER BY delivery_no) AS median_secs
    FROM (WITH sessions AS (FROM all_events) FROM ({VALID_EVENTS}))
    WHERE secs_elapsed IS NOT NULL
)
SELECT *, lag(median_secs) OVER (PARTITION BY action ORDER BY delivery_no) AS previous_secs
FROM medians
"""
