"""DuckDB SQL reference queries for `features`."""

from landfall.plans.dates_sql import CALENDAR_FEATURES
from landfall.plans.features import DISCRETE_FEATURES
from landfall.plans.frequencies_sql import unpivot_non_null_sql
from landfall.plans.summary_sql import ALL_USERS, ENRICH_USERS
from landfall.plans.user_fields_sql import (
    AGE_GROUP_COLUMN,
    BROWSER_COLUMN,
    CLEAN_AGES,
    collapse_rare_sql,
)
from landfall.presets import RARE_RULES

_MERGED_BROWSERS = f"SELECT * REPLACE ({BROWSER_COLUMN}) FROM ({ENRICH_USERS})"
_USER_COUNT = f"(SELECT count(*) FROM ({ALL_USERS}))"

ACTIVITY_BUCKET_COLUMN = """
CASE WHEN action_count = 0 THEN 0 WHEN action_count <= 17 THEN 1 WHEN action_count <= 43 THEN 2
     WHEN action_count <= 97 THEN 3 ELSE 4 END AS action_count_quartile
"""

ENGINEER_FEATURES = f"""
WITH enriched AS ({_MERGED_BROWSERS}),
collapsed AS (
    SELECT * EXCLUDE (date_account_created, date_first_booking)
             REPLACE ({collapse_rare_sql(RARE_RULES, "enriched")}),
           {ACTIVITY_BUCKET_COLUMN}, {AGE_GROUP_COLUMN}
    FROM enriched
)
SELECT collapsed.* REPLACE (
           least(coalesce(age, 33), 80) AS age,
           coalesce(first_affiliate_tracked, 'untracked') AS first_affiliate_tracked
       ),
       CASE WHEN duration = 0 THEN 0 WHEN duration <= 877166.25 THEN 1 ELSE 2 END AS duration_group,
       CASE WHEN avg_duration = 0 THEN 0 WHEN avg_duration <= 16553.7889474 THEN 1 ELSE 2 END
       AS avg_duration_group,
       (signup_flow IS DISTINCT FROM 0)::INT AS signup_flow_simple,
       (language IS DISTINCT FROM 'en')::INT AS not_english,
       dates.* EXCLUDE (split, id)
FROM collapsed JOIN ({CALENDAR_FEATURES}) dates USING (split, id)
"""

FIT_AND_APPLY_FEATURES = f"""
WITH features AS ({ENGINEER_FEATURES}),
edges AS (
    SELECT quantile_cont(nullif(action_count, 0), [0.25, 0.5, 0.75]) AS counts,
           quantile_cont(duration, 0.75) AS total, quantile_cont(avg_duration, 0.75) AS average
    FROM features
)
SELECT features.* REPLACE (
           ages.age AS age,
           if(action_count = 0, 0, 1 + len([e FOR e IN counts IF e < action_count]))::INT
           AS action_count_quartile,
           if(duration = 0, 0, 1 + (total < duration)::INT) AS duration_group,
           if(avg_duration = 0, 0, 1 + (average < avg_duration)::INT) AS avg_duration_group
       )
FROM features JOIN ({CLEAN_AGES}) ages USING (split, id), edges
"""

RARE_VALUE_REPORT = f"""
SELECT column_name, value, count(*) AS users,
       if(column_name = 'affiliate_provider', 'other', 'Other') AS replacement
FROM ({unpivot_non_null_sql(_MERGED_BROWSERS, list(RARE_RULES))}) GROUP BY column_name, value
HAVING count(*) * if(column_name = 'language', 1000, 200) < {_USER_COUNT}
"""

FEATURE_VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS users, count(*) / {_USER_COUNT} AS share
FROM ({unpivot_non_null_sql(ENGINEER_FEATURES, DISCRETE_FEATURES)})
GROUP BY column_name, value
"""

FEATURE_INFORMATION = f"WITH features AS ({ENGINEER_FEATURES})" + " UNION ALL ".join(
    f"""
    SELECT '{c}' AS feature, count(DISTINCT [{c}]) AS levels,
           entropy([{c}]) + entropy(country_destination) - entropy(({c}, country_destination))
           AS bits
    FROM features WHERE split = 'train' HAVING count(*) > 0
    """ for c in DISCRETE_FEATURES
)
