"""DuckDB SQL reference queries for `destinations`."""

from landfall.plans.features_sql import ACTIVITY_BUCKET_COLUMN

CLASS_WEIGHTS = """
SELECT country_destination,
       (row_number() OVER (ORDER BY country_destination) - 1)::INT AS label_index,
       count(*) AS users, sum(count(*)) OVER () / count(*) AS weight,
       sum(count(*)) OVER ()::DOUBLE AS weighted_total
FROM train_users GROUP BY country_destination
"""

LABELLED_USERS = f"""
SELECT train_users.*, label_index, weight,
       if(('0x' || md5('2:' || id)[:8])::BIGINT < 0.2 * 4294967296, 'holdout', 'fit') AS subset
FROM train_users JOIN ({CLASS_WEIGHTS}) USING (country_destination)
"""

WEIGHTED_TARGETS = f"""
SELECT id, country, index::INT AS label_index,
       if(country = country_destination, weight, 0) AS target
FROM (
    SELECT *, unnest(names) AS country, generate_subscripts(names, 1) - 1 AS index
    FROM (SELECT *, list_sort(list(DISTINCT country_destination) OVER ()) AS names
          FROM ({LABELLED_USERS}))
)
"""

PRIOR_BASELINE = """
SELECT row_number() OVER commonest_first::INT AS k, country, users,
       sum(users) OVER commonest_first / sum(users) OVER () AS accuracy
FROM (SELECT country_destination AS country, count(*) AS users FROM train_users GROUP BY ALL)
WINDOW commonest_first AS (ORDER BY users DESC, country)
"""

WRITE_BASELINE_SUBMISSION = f"""
SELECT id, generate_subscripts(names, 1)::INT AS rank, unnest(names) AS country
FROM (SELECT id, (SELECT list(country ORDER BY k)[:5] FROM ({PRIOR_BASELINE})) AS names
      FROM test_users)
"""

DESTINATIONS_BY_ACTIVITY = f"""
SELECT *, users / sum(users) OVER (PARTITION BY action_count_quartile) AS share
FROM (
    SELECT {ACTIVITY_BUCKET_COLUMN}, country_destination, count(*) AS users
    FROM (SELECT *, (SELECT count(*) FROM sessions WHERE user_id = id) AS action_count
          FROM train_users)
    GROUP BY ALL
)
"""

BOOKING_DATE_LEAKAGE = """
SELECT *, with_booking / users AS booking_share,
       (users - with_booking) / nullif(sum(users - with_booking) OVER (), 0) AS share_of_undated
FROM (SELECT country_destination, count(*) AS users, count(date_first_booking) AS with_booking
      FROM train_users GROUP BY ALL)
"""
