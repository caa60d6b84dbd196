"""Value frequency reports for the raw session log and user tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, try_divide, when

from landfall.operators.frequencies import to_long_format, get_top_values, value_counts
from landfall.operators.profiling import is_missing_sql, ranked_value_counts
from landfall.plans.cleaning import (
    USER_ACTION_KEY,
    action_or_default,
    count_events,
    find_hot_users,
    get_events_with_user,
)
from landfall.plans.summary import count_events_per_user
from landfall.sources.schemas import (
    ACTION_LABELS,
    EVENT_CATEGORIES,
    LABEL,
    USER_CATEGORIES,
)
from landfall.sources.tables import read_table, read_users


def session_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the actions, types, details and devices logged by users by event count."""
    events = read_table(spark, data_dir, "sessions").where("user_id IS NOT NULL")
    event_counts = count_events(events, EVENT_CATEGORIES)
    counts = ranked_value_counts(event_counts, EVENT_CATEGORIES, weight="events")
    return counts.withColumnRenamed("count", "events")


def user_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each categorical user column and the label by user count."""
    columns = [*USER_CATEGORIES, "signup_flow", LABEL]
    counts = ranked_value_counts(read_users(spark, data_dir), columns)
    return counts.withColumnRenamed("count", "users")


def missing_value_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing actions by action type, and other missing session values by action."""
    events = read_table(spark, data_dir, "sessions").where("user_id IS NOT NULL")
    contexts = {"action": col("action_type")}
    contexts |= dict.fromkeys([*ACTION_LABELS, "secs_elapsed"], action_or_default())
    missing = events.select(
        *(
            when(expr(is_missing_sql(events, c)), ctx).alias(c)
            for c, ctx in contexts.items()
        )
    )
    return value_counts(missing, list(contexts)).toDF(
        "missing_column", "context", "events"
    )


def action_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each action's types and details. Overrides are based on these counts."""
    events = get_events_with_user(read_table(spark, data_dir, "sessions"))
    event_counts = count_events(events, ["action", *ACTION_LABELS])
    counts = value_counts(event_counts, ACTION_LABELS, ["action"], weight="events")
    return counts.withColumnRenamed("count", "events")


def user_action_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all type and detail modes per user and action. Ties make imputation ambiguous."""
    events = get_events_with_user(read_table(spark, data_dir, "sessions"))
    top_values = get_top_values(
        events, USER_ACTION_KEY, ACTION_LABELS, find_hot_users(events)
    )
    return top_values.withColumnRenamed("count", "events")


def most_active_users(spark: SparkSession, data_dir: str, top_n: int = 25) -> DataFrame:
    """Return the top users by event count with their share of events, to help detect bots."""
    sessions = read_table(spark, data_dir, "sessions")
    top_users = (
        count_events_per_user(sessions).orderBy(desc("action_count"), "id").limit(top_n)
    )
    ranked = top_users.agg(
        expr("sort_array(collect_list(struct(-action_count, *))) AS leaders")
    )
    total_events = sessions.agg(count("user_id")).scalar()
    return ranked.selectExpr("posexplode(leaders) AS (place, leader)").select(
        expr("place + 1 AS rank"),
        expr("leader.id AS user_id"),
        expr("leader.action_count AS action_count"),
        (col("leader.action_count") / total_events).alias("event_share"),
    )


def compare_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category frequencies between train and test users to detect drift."""
    splits = ("train", "test")
    users = read_users(spark, data_dir)
    values = to_long_format(users, USER_CATEGORIES, ["split"]).where(
        "value IS NOT NULL"
    )
    counts = values.groupBy("column_name", "value").agg(
        *(expr(f"count_if(split = '{split}') AS {split}_count") for split in splits)
    )
    sizes = {
        split: users.where(f"split = '{split}'").agg(count("*")) for split in splits
    }
    return counts.withColumns(
        {
            f"{s}_share": try_divide(f"{s}_count", size.scalar())
            for s, size in sizes.items()
        }
    )
