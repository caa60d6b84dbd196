"""DuckDB SQL equivalents of the `user_fields` plans."""

from collections.abc import Iterable

from landfall.plans.frequencies_sql import unpivot_non_null_sql
from landfall.plans.summary_sql import ALL_USERS
from landfall.presets import MOBILE_BROWSERS, RARE_RULES
from landfall.sources.schemas import USER_CATEGORIES

AGE_GROUP_COLUMN = """
CASE WHEN age IS NULL THEN 0 WHEN age < 18 THEN 1 WHEN age <= 33 THEN 2 WHEN age <= 42 THEN 3
     ELSE 4 END AS age_group
"""

BROWSER_COLUMN = (
    f"if(first_browser IN {MOBILE_BROWSERS}, 'Mobile', first_browser) AS first_browser"
)

_FIELDS = ("first_browser", "affiliate_provider", "language")


def collapse_rare_sql(columns: Iterable[str], reference_table: str) -> str:
    """Build SELECT expressions that replace non-null values not frequent in `reference_table`."""
    return ", ".join(f"""
        if({c} IS NULL OR {c} IN (
            SELECT {c} FROM {reference_table} WHERE {c} IS NOT NULL GROUP BY {c}
            HAVING count(*) >= {RARE_RULES[c].share} * (SELECT count(*) FROM {reference_table})
        ), {c}, '{RARE_RULES[c].replacement}') AS {c}
        """ for c in columns)


CLEAN_AGES = f"""
SELECT split, id, coalesce(age, median(age) OVER ()) AS age, {AGE_GROUP_COLUMN}
FROM (SELECT split, id, if(age > 80, 80, age) AS age FROM ({ALL_USERS}))
"""

COLLAPSE_RARE_CATEGORIES = f"""
WITH users AS (SELECT * REPLACE ({BROWSER_COLUMN}) FROM ({ALL_USERS}))
SELECT split, id, {collapse_rare_sql(_FIELDS, "users")} FROM users
"""

ONE_HOT_USERS = f"""
SELECT *, (max(position) OVER () + 1)::INT AS width FROM (
    SELECT split, id, column_name, value AS level,
           (dense_rank() OVER (ORDER BY column_name, value) - 1)::INT AS position
    FROM ({unpivot_non_null_sql(ALL_USERS, USER_CATEGORIES)})
)
"""

ENCODE_NEW_USERS = f"""
WITH users AS (
    SELECT * REPLACE ({BROWSER_COLUMN}, least(coalesce(age, 33), 80) AS age) FROM ({ALL_USERS})
),
labelled AS (FROM users WHERE split = 'train')
SELECT id, {collapse_rare_sql(_FIELDS, "labelled")},
       coalesce((age - (SELECT min(age) FROM labelled))
                / (SELECT nullif(max(age) - min(age), 0) FROM labelled), 0) AS scaled_age
FROM users WHERE split = 'test'
"""
