"""DuckDB SQL equivalents of the `matrix` queries."""

from landfall.plans.dates import DATE_PARTS
from landfall.plans.destinations_sql import LABELLED_USERS
from landfall.plans.features_sql import ENGINEER_FEATURES
from landfall.sources.schemas import EVENT_CATEGORIES, USER_CATEGORIES

_CATEGORICAL = [*USER_CATEGORIES, *EVENT_CATEGORIES, *DATE_PARTS]
_NOT_CONTINUOUS = ", ".join(["split", "id", "country_destination", *_CATEGORICAL])

# Add an all-null row so every continuous feature gets a position even if there are no users.
WITH_MATRIX = f"""
WITH features AS ({ENGINEER_FEATURES}),
numbers AS (
    FROM (
        SELECT split, id, COLUMNS(* EXCLUDE ({_NOT_CONTINUOUS}))::DOUBLE
        FROM (FROM features UNION ALL BY NAME SELECT NULL AS id)
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (split, id))))
),
indicators AS (
    FROM (SELECT split, id, COLUMNS({_CATEGORICAL})::TEXT FROM features)
    UNPIVOT (level FOR feature IN (COLUMNS(* EXCLUDE (split, id))))
),
layout AS (
    SELECT (row_number() OVER (ORDER BY role DESC, feature, level) - 1)::INT AS position, *,
           feature NOT LIKE '%first_booking' AS in_model
    FROM (
        SELECT feature, NULL AS level, 'continuous' AS role, min(x) AS minimum, max(x) AS maximum
        FROM numbers GROUP BY feature
        UNION ALL SELECT DISTINCT feature, level, 'categorical', NULL, NULL FROM indicators
    )
),
matrix AS (
    SELECT split, id, position, feature, level, (x - minimum) / (maximum - minimum) AS value
    FROM numbers JOIN layout USING (feature) WHERE x > minimum
    UNION ALL
    SELECT split, id, position, feature, level, 1 FROM indicators JOIN layout USING (feature, level)
),
vectors AS (
    SELECT split, id, [coalesce(held[p], 0) FOR p IN used] AS features
    FROM (
        SELECT split, id, map(list(position), list(value)) AS held,
               (SELECT list(position ORDER BY position) FROM layout WHERE in_model) AS used
        FROM matrix GROUP BY split, id
    )
)
"""

BUILD_FEATURE_MATRIX = f"{WITH_MATRIX} SELECT * FROM matrix"

FEATURE_DICTIONARY = f"""
{WITH_MATRIX}
SELECT * EXCLUDE (in_model),
       (SELECT count(*) FROM matrix WHERE matrix.position = layout.position) AS nonzero_users,
       in_model
FROM layout
"""

PREPARE_TRAINING_SET = f"""
{WITH_MATRIX}
SELECT id, subset, country_destination, label_index, weight, features
FROM ({LABELLED_USERS}) JOIN vectors USING (id) WHERE split = 'train'
"""
