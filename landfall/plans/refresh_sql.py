"""DuckDB SQL equivalents of the `refresh` plans, written as full recomputes over all events."""

from landfall.plans.summary_sql import SUMMARIZE_SESSIONS

REFRESH_SESSION_SUMMARY = f"""
WITH all_events AS (
    SELECT *, false AS late FROM sessions UNION ALL SELECT *, true FROM late_sessions
)
SELECT *
FROM (WITH sessions AS (SELECT * EXCLUDE (late) FROM all_events) FROM ({SUMMARIZE_SESSIONS}))
JOIN (
    SELECT user_id, count(*) FILTER (late) AS late_events, bool_and(late) AS is_new
    FROM all_events GROUP BY user_id
) USING (user_id)
"""

FIRST_ARRIVALS = """
FROM session_deliveries QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY delivery)
"""

REFRESH_MANY_DELIVERIES = f"""
WITH all_events AS (FROM sessions UNION ALL BY NAME {FIRST_ARRIVALS})
SELECT *
FROM (
    WITH sessions AS (SELECT * EXCLUDE (row_id, arrival_no, delivery) FROM all_events)
    FROM ({SUMMARIZE_SESSIONS})
)
JOIN (
    SELECT user_id, count(delivery) AS late_events,
           first(delivery ORDER BY arrival_no DESC NULLS LAST, delivery DESC) AS last_delivery,
           count(delivery) = count(*) AS is_new
    FROM all_events GROUP BY user_id
) USING (user_id)
"""

WITHDRAW_DELIVERY = f"""
WITH faulty AS (
    SELECT delivery FROM ({FIRST_ARRIVALS}) GROUP BY delivery
    ORDER BY count(*) FILTER (secs_elapsed IS NULL OR isnan(secs_elapsed)) / count(*) DESC, delivery
    LIMIT 1
), sound AS (FROM session_deliveries ANTI JOIN faulty USING (delivery))
FROM (WITH session_deliveries AS (FROM sound) FROM ({REFRESH_MANY_DELIVERIES}))
"""

WITHDRAW_AUTOMATED_ACCOUNTS = f"""
WITH people AS (
    SELECT user_id FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id
    QUALIFY count(*) < 50 * avg(count(*)) OVER ()
), their_events AS (FROM sessions SEMI JOIN people USING (user_id))
FROM (WITH sessions AS (FROM their_events) FROM ({SUMMARIZE_SESSIONS}))
"""
