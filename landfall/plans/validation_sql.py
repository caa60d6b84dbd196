"""DuckDB SQL equivalents of the `validation` plans."""

from landfall.plans.summary_sql import ALL_USERS
from landfall.sources.schemas import INPUT_TABLES, TABLES, USER_DATES

_CHECKS = {
    "no_user": ("sessions", "user_id IS NULL"),
    "unknown_user": (
        "sessions",
        "user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)",
    ),
    "null_action_not_message": (
        "sessions",
        "action IS NULL AND action_type IS DISTINCT FROM 'message_post'",
    ),
    "type_detail_apart": (
        "sessions",
        "(action_type IS NULL) != (action_detail IS NULL)",
    ),
    "no_device": ("sessions", "device_type IS NULL"),
    "id_in_both": (
        "users",
        "id IN (SELECT id FROM train_users JOIN test_users USING (id))",
    ),
    "age_over_80": ("users", "age > 80"),
    "unrepaired_null": (
        "users",
        """date_account_created IS NULL OR gender IS NULL OR signup_method IS NULL
        OR signup_flow IS NULL OR language IS NULL OR affiliate_provider IS NULL
        OR first_browser IS NULL""",
    ),
}

VALIDATE_INPUTS = f"WITH users AS ({ALL_USERS})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER ({predicate}) AS violations
    FROM {table}
    """ for name, (table, predicate) in _CHECKS.items())

TABLE_SHAPES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count
    FROM {table}
    """ for table in INPUT_TABLES)

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({c} IS NULL OR typeof({c}) = 'DOUBLE' AND {c}::TEXT = 'nan')
           AS null_count
    FROM {table}
    """ for table in INPUT_TABLES for c in TABLES[table].names)

DATE_RANGES = " UNION ALL ".join(f"""
    SELECT '{c}' AS column_name, min({c}) AS earliest, max({c}) AS latest, count({c}) AS known
    FROM ({ALL_USERS})
    """ for c in USER_DATES)

USERS_WITHOUT_SESSIONS = f"""
SELECT split, id, date_account_created FROM ({ALL_USERS}) ANTI JOIN sessions ON id = user_id
"""

SESSION_COVERAGE = f"""
SELECT split, coalesce(year(date_account_created), 0)::INT AS signup_year, count(*) AS users,
       count(*) FILTER (n > 0) AS matched_users, count(*) FILTER (n = 0) AS unmatched_users,
       sum(n)::BIGINT AS events
FROM (SELECT *, (SELECT count(*) FROM sessions WHERE user_id = id) AS n FROM ({ALL_USERS}))
GROUP BY ALL
"""
