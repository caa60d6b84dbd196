"""Input data quality checks: table sizes, null counts and session coverage of user records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.profiling import (
    aggregate_rows,
    null_counts,
    compute_column_ranges,
    shape,
    union_with_source,
)
from landfall.plans.summary import count_events_per_user
from landfall.presets import AGE_CAP, DEFAULT_ACTION_TYPE
from landfall.sources.schemas import INPUT_TABLES, TABLES, USER_DATES, USER_KEY
from landfall.sources.tables import (
    read_checked,
    read_table,
    read_users,
    union_users,
    table_path,
)

_NON_IMPUTED_COLUMNS = (
    "date_account_created",
    "gender",
    "signup_method",
    "signup_flow",
    "language",
    "affiliate_provider",
    "first_browser",
)
_EVENT_CHECKS = {
    "no_user": "user_id IS NULL",
    "null_action_not_message": f"action IS NULL AND NOT action_type <=> '{DEFAULT_ACTION_TYPE}'",
    "type_detail_apart": "(action_type IS NULL) != (action_detail IS NULL)",
    "no_device": "device_type IS NULL",
}
_USER_CHECKS = {
    "age_over_80": f"age > {AGE_CAP}",
    "unrepaired_null": " OR ".join(
        f"{column} IS NULL" for column in _NON_IMPUTED_COLUMNS
    ),
}


def check_assumptions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Count the rows checked and the violations for each assumption made by downstream steps.

    Both sides are aggregated by user before the join, so hot keys cannot skew it.
    """
    event_counts = sessions.groupBy("user_id").agg(
        expr("count(*) AS events"),
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in _EVENT_CHECKS.items()
        ),
    )
    user_counts = users.groupBy("id").agg(
        expr("count(*) AS records"),
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in _USER_CHECKS.items()
        ),
    )
    joined = event_counts.join(user_counts, expr("user_id = id"), "full").withColumns(
        {
            "unknown_user": expr("if(user_id IS NOT NULL AND id IS NULL, events, 0)"),
            "id_in_both": expr("if(records > 1, records, 0)"),
        }
    )
    count_columns = dict.fromkeys([*_EVENT_CHECKS, "unknown_user"], "events")
    count_columns |= dict.fromkeys([*_USER_CHECKS, "id_in_both"], "records")
    return aggregate_rows(
        joined,
        (
            f"'{name}' AS check_name, nvl(sum({count_column}), 0) AS rows_checked,"
            f" nvl(sum({name}), 0) AS violations"
            for name, count_column in count_columns.items()
        ),
    )


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject inputs with a mismatched schema, then count data quality violations."""
    sessions, train_users, test_users = (
        read_checked(spark, table_path(data_dir, name), TABLES[name])
        for name in INPUT_TABLES
    )
    return check_assumptions(sessions, union_users(train_users, test_users))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual row and column counts of each input, ignoring its declared schema."""
    shapes = {
        name: shape(spark.read.parquet(table_path(data_dir, name)))
        for name in INPUT_TABLES
    }
    return union_with_source(shapes, "table_name")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of each input table."""
    profiles = {
        name: null_counts(read_table(spark, data_dir, name)) for name in INPUT_TABLES
    }
    return union_with_source(profiles, "table_name")


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges of sign-ups and first bookings, to help spot outliers."""
    ranges = compute_column_ranges(read_users(spark, data_dir), USER_DATES)
    return ranges.withColumnsRenamed({"minimum": "earliest", "maximum": "latest"})


def users_without_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with no session events, whose predictions rely on profile fields alone."""
    event_counts = count_events_per_user(read_table(spark, data_dir, "sessions"))
    unmatched_users = read_users(spark, data_dir).join(event_counts, "id", "left_anti")
    return unmatched_users.select(*USER_KEY, "date_account_created")


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched users, unmatched users and events by split and sign-up year (0 if unknown)."""
    event_counts = count_events_per_user(read_table(spark, data_dir, "sessions"))
    users = read_users(spark, data_dir).join(event_counts, "id", "left")
    return users.groupBy(
        "split", expr("nvl(year(date_account_created), 0) AS signup_year")
    ).agg(
        expr("count(*) AS users"),
        expr("count(action_count) AS matched_users"),
        expr("count_if(action_count IS NULL) AS unmatched_users"),
        expr("nvl(sum(action_count), 0) AS events"),
    )
