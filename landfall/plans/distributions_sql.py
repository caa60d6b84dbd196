"""DuckDB SQL reference queries for `distributions`."""

from landfall.plans.cleaning_sql import IMPUTE_SECONDS_BY_ACTION
from landfall.plans.summary import SUMMARY_NUMBERS
from landfall.plans.summary_sql import ALL_USERS, ENRICH_USERS

_WITH_USER_METRICS = f"""
WITH numbers AS (
    SELECT split, id, age, if(age > 80, 80, age) AS capped_age, signup_flow,
           coalesce(n, 0) AS action_count, n AS active_action_count,
           coalesce(seconds, 0) AS duration, coalesce(seconds / n, 0) AS avg_duration
    FROM ({ALL_USERS}) LEFT JOIN (
        SELECT user_id, count(*) AS n, sum(secs_elapsed) AS seconds
        FROM ({IMPUTE_SECONDS_BY_ACTION}) GROUP BY user_id
    ) ON id = user_id
)
"""
_ACTIVITY_COLUMNS = ("action_count", "duration", "avg_duration")

DESCRIBE_USER_NUMBERS = _WITH_USER_METRICS + " UNION ALL ".join(f"""
    SELECT '{c}' AS measure, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,
           min({c})::DOUBLE AS minimum, quantile_cont({c}, 0.25) AS p25,
           quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
           max({c})::DOUBLE AS maximum
    FROM numbers
    """ for c in (*_ACTIVITY_COLUMNS, "active_action_count", "age", "capped_age"))

DURATION_PERCENTILES = _WITH_USER_METRICS + " UNION ALL ".join(f"""
    SELECT '{c}' AS measure, {p} AS percentile, quantile_cont({c}, {p / 100}) AS value FROM numbers
    """ for c in ("duration", "avg_duration") for p in (50, 51, 75))

USER_HISTOGRAMS = f"""
{_WITH_USER_METRICS},
points AS (
    SELECT 'action_count' AS measure, 10 AS bins, action_count::DOUBLE AS x
    FROM numbers WHERE action_count > 0
    UNION ALL SELECT 'age', 80, age FROM numbers WHERE age <= 100
    UNION ALL SELECT 'duration', 100, duration FROM numbers
    UNION ALL SELECT 'avg_duration', 100, avg_duration FROM numbers
),
axes AS (
    SELECT measure, bins, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
           max(x) + margin AS hi, unnest(range(1, bins + 1))::INT AS bin
    FROM points GROUP BY measure, bins
)
SELECT measure, bin, lo + (bin - 1) * (hi - lo) / bins AS lower_edge,
       lo + bin * (hi - lo) / bins AS upper_edge,
       count(*) FILTER (least(1 + floor((x - lo) * bins / (hi - lo)), bins) = bin) AS users
FROM axes JOIN points USING (measure, bins) GROUP BY ALL
"""

_AGE_PAIRS = " UNION ALL ".join(f"""
    SELECT '{c}' AS feature, count(*) AS n,
           if(min(age) < max(age) AND min({c}) < max({c}), corr(age, {c}), NULL) AS r
    FROM aged WHERE {c} IS NOT NULL
    """ for c in ("signup_flow", *SUMMARY_NUMBERS))

# For integer degrees of freedom, the Student's t CDF has a finite series in powers of 1 - r^2.
AGE_CORRELATIONS = f"""
WITH aged AS (SELECT * REPLACE (least(age, 80) AS age) FROM ({ENRICH_USERS}) WHERE age IS NOT NULL),
pairs AS ({_AGE_PAIRS}),
series AS (
    SELECT *, greatest(1 - r * r, 0) AS rest, list_reduce(
        [k::DOUBLE FOR k IN range(n - 4, 1, -2)],
        lambda total, k: 1 + total * rest * (k - 1) / k, 1::DOUBLE
    ) AS total
    FROM pairs
),
tails AS (
    SELECT *, 1 - CASE WHEN n % 2 = 0 THEN abs(r) * total
        ELSE (asin(least(abs(r), 1)) + if(n > 3, abs(r) * sqrt(rest) * total, 0)) * 2 / pi()
    END AS p
    FROM series
)
SELECT feature, n, r, CASE WHEN n >= 3 AND r IS NOT NULL THEN if(p < 1e-6, 0, p) END AS p_value
FROM tails
"""

FITTED_ACTIVITY_BUCKETS = f"""
{_WITH_USER_METRICS}
SELECT split, id,
       if(action_count = 0, 0,
          1 + (quantile_cont(active_action_count, 0.25) OVER () < action_count)::INT
            + (quantile_cont(active_action_count, 0.5) OVER () < action_count)::INT
            + (quantile_cont(active_action_count, 0.75) OVER () < action_count)::INT)
       AS action_count_quartile,
       if(duration = 0, 0, 1 + (quantile_cont(duration, 0.75) OVER () < duration)::INT)
       AS duration_group,
       if(avg_duration = 0, 0, 1 + (quantile_cont(avg_duration, 0.75) OVER () < avg_duration)::INT)
       AS avg_duration_group
FROM numbers
"""


def _min_max_scale_sql(c: str) -> str:
    return f"({c} - min({c}) OVER ()) / coalesce(nullif(max({c}) OVER () - min({c}) OVER (), 0), 1)"


MIN_MAX_SCALE_USERS = f"""
{_WITH_USER_METRICS}
SELECT split, id, {_min_max_scale_sql("capped_age")} AS age,
       {", ".join(f"{_min_max_scale_sql(c)} AS {c}" for c in ("signup_flow", *_ACTIVITY_COLUMNS))}
FROM numbers
"""
