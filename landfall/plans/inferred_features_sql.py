"""DuckDB SQL equivalent of the `inferred_features` query."""

from landfall.plans.ingestion_sql import is_date, is_number, split_lines

CSV_TO_INFERRED_FEATURES = f"""
WITH lines AS ({split_lines("user_lines")}),
headers AS (
    SELECT file_name, f AS names FROM lines
    WHERE line_no = 1 AND NOT list_contains(f, '') AND list_unique(f) = len(f)
),
cells AS (
    SELECT line_id, if(starts_with(file_name, 'train'), 'train', 'test') AS split,
           unnest(names) AS feature, unnest(f) AS text
    FROM lines JOIN headers USING (file_name) WHERE NOT skipped AND len(f) = len(names)
),
accepted AS (
    SELECT line_id, split, max(text) FILTER (feature = 'id') AS id
    FROM cells GROUP BY line_id, split
    HAVING id != '' AND bool_or(split = 'test' OR feature = 'country_destination' AND text != '')
       AND bool_and(CASE WHEN feature IN ('date_account_created', 'date_first_booking')
                         THEN coalesce({is_date("text")}, false)
                         WHEN feature = 'age' THEN {is_number("text")}
                         WHEN feature = 'signup_flow' THEN regexp_full_match(text, '[0-9]{{0,9}}')
                         ELSE true END)
),
known AS (
    SELECT *, bool_and({is_number("text")}) OVER (PARTITION BY feature) AS is_number,
           try_cast(text AS DOUBLE) AS x
    FROM cells
    JOIN (SELECT max(line_id) AS line_id, id FROM accepted GROUP BY split, id) USING (line_id)
    WHERE text NOT IN ('', 'NaN')
      AND feature NOT IN ('id', 'country_destination', 'date_account_created', 'date_first_booking')
)
SELECT split, id, feature, if(is_number, NULL, text) AS level,
       if(is_number, coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0), 1)
       AS value
FROM known WINDOW w AS (PARTITION BY feature)
"""
