"""DuckDB SQL reference query for the only exact result in `estimates`."""

from landfall.plans.frequencies_sql import unpivot_non_null_sql
from landfall.sources.schemas import EVENT_CATEGORIES

APPROX_FREQUENT_VALUES = f"""
SELECT column_name, value, count(*) AS events
FROM ({unpivot_non_null_sql("FROM sessions", ["user_id", *EVENT_CATEGORIES])})
GROUP BY column_name, value HAVING 200 * count(*) >= (SELECT count(*) FROM sessions)
"""
