"""DuckDB SQL equivalent of the one inference-only plan in `training`."""

from landfall.plans.destinations_sql import CLASS_WEIGHTS
from landfall.plans.matrix_sql import WITH_MATRIX


def _weighted_sums_sql(source: str, layer: int, num_units: str) -> str:
    return f"""
    SELECT id, unit, coalesce(x, 0) AS x
    FROM (SELECT id, unnest(range({num_units})) AS unit FROM test_users)
    LEFT JOIN (
        SELECT id, to_unit AS unit, sum(value * weight) AS x
        FROM {source} JOIN start_weights ON layer = {layer} AND from_unit = {source}.unit
        GROUP BY id, to_unit
    ) USING (id, unit)
    """


SCORE_WITH_STORED_WEIGHTS = f"""
{WITH_MATRIX},
classes AS ({CLASS_WEIGHTS}),
inputs AS (
    SELECT id, generate_subscripts(features, 1) - 1 AS unit, unnest(features) AS value
    FROM vectors WHERE split = 'test'
),
hidden1 AS (SELECT *, 1 / (1 + exp(-x)) AS value FROM ({_weighted_sums_sql("inputs", 1, "50")})),
hidden2 AS (SELECT *, 1 / (1 + exp(-x)) AS value FROM ({_weighted_sums_sql("hidden1", 2, "66")}))
SELECT id, country_destination AS country,
       exp(x) / sum(exp(x)) OVER (PARTITION BY id) AS probability
FROM ({_weighted_sums_sql("hidden2", 3, "(SELECT count(*) FROM classes)")})
JOIN classes ON label_index = unit
"""
