"""DuckDB reference query for the summary change feed, computed by diffing two full summaries."""

from landfall.operators.changes import FLOAT_TOLERANCE
from landfall.plans.refresh_sql import REFRESH_SESSION_SUMMARY
from landfall.plans.summary import SUMMARY_COLUMNS
from landfall.plans.summary_sql import SUMMARIZE_SESSIONS


def _name_if_changed(column: str) -> str:
    old = f"earlier.{column}"
    new = f"present.{column}"
    unchanged_sql = f"{old} IS NOT DISTINCT FROM {new}"
    if column.endswith("duration"):
        unchanged_sql += f" OR abs({old} - {new}) < {FLOAT_TOLERANCE} * least(abs({old}), abs({new}))"
    return f"CASE WHEN {unchanged_sql} THEN NULL ELSE '{column}' END"


SESSION_SUMMARY_CHANGES = f"""
FROM (
    SELECT user_id,
           CASE WHEN earlier.action_count IS NULL THEN 'added'
                WHEN present.action_count IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN change = 'changed'
                THEN concat_ws(',', {", ".join(map(_name_if_changed, SUMMARY_COLUMNS))})
           END AS changed_columns,
           {", ".join(f"present.{column}" for column in SUMMARY_COLUMNS)}
    FROM ({SUMMARIZE_SESSIONS}) AS earlier
    FULL JOIN ({REFRESH_SESSION_SUMMARY}) AS present USING (user_id)
)
WHERE changed_columns IS DISTINCT FROM ''
"""
