"""DuckDB SQL batch equivalents of the final counts produced by `monitors`."""

from landfall.plans.cleaning_sql import NULL_COUNT_COLUMNS

STREAM_NULL_MONITOR = f"""
SELECT coalesce(action, 'message') AS action, count(*) AS events, {NULL_COUNT_COLUMNS}
FROM sessions GROUP BY 1
"""

STREAM_MONTHLY_DESTINATIONS = """
SELECT coalesce(strftime(date_account_created, '%Y-%m'), 'unknown') AS signup_month,
       country_destination, count(*) AS users
FROM train_users GROUP BY ALL
"""
