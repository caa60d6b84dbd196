"""Aggregate the event log to one row per user and join the result to the user records.

A tally aggregates a user's events that match on every column except duration. Tallies are packed
by user and imputed with the same rules as events, so the cleaned log need not be materialized.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.concurrency import run_concurrently
from landfall.functions.scalars import isin_flag
from landfall.operators.frequencies import (
    compute_group_modes,
    compute_group_profiles,
    compute_group_statistics,
)
from landfall.operators.lookup import Lookup
from landfall.operators.packed import PackedRows
from landfall.operators.profiling import aggregate_rows, null_counts
from landfall.operators.skew import HotKeys
from landfall.plans.cleaning import (
    TallyProfile,
    action_fills,
    compute_action_medians,
    count_action_votes,
    find_hot_users,
    compute_packed_user_fills,
    impute_action_labels,
    impute_durations,
    to_unit_tallies,
    tally,
    duration_aggregates,
    get_valid_events,
)
from landfall.presets import DEVICE_GROUPS, MISSING
from landfall.sources.schemas import EVENT_CATEGORIES
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.tables import read_table, read_users

TOTALS = ("action_count", "duration", "max_duration", "min_duration", "avg_duration")
TIME_AGGREGATIONS = {"duration": "sum", "max_duration": "max", "min_duration": "min"}
DISTINCT_COUNTS = {column: f"unique_{column}s" for column in EVENT_CATEGORIES}
SUMMARY_NUMBERS = (*TOTALS, *DISTINCT_COUNTS.values(), *DEVICE_GROUPS)
SUMMARY_COLUMNS = (
    *TOTALS,
    *EVENT_CATEGORIES,
    *DISTINCT_COUNTS.values(),
    *DEVICE_GROUPS,
)


def with_avg_duration(totals: DataFrame) -> DataFrame:
    """Add the average seconds per event. The denominator includes events with a null duration."""
    return totals.withColumn("avg_duration", expr("duration / action_count"))


def compute_activity_totals(events: DataFrame) -> DataFrame:
    """Compute each user's event count and total, maximum, minimum and average duration."""
    action_count = expr("count(*) AS action_count")
    return with_avg_duration(
        events.groupBy("user_id").agg(action_count, *duration_aggregates())
    )


def count_events_per_user(sessions: DataFrame) -> DataFrame:
    """Return the `action_count` for each non-null user `id` in the log."""
    user_ids = sessions.selectExpr("user_id AS id").where("id IS NOT NULL")
    return user_ids.groupBy("id").agg(expr("count(*) AS action_count"))


def _summarize(
    tallies: DataFrame | PackedRows,
    extra_aggs: Mapping[str, str],
    hot_users: HotKeys | None = None,
) -> DataFrame:
    aggregations = {**TIME_AGGREGATIONS, **extra_aggs}
    profiles = compute_group_profiles(
        tallies, "user_id", DISTINCT_COUNTS, aggregations, hot_users
    )
    totals = profiles.withColumnRenamed("count", "action_count")
    flags = {
        group: isin_flag("device_type", names) for group, names in DEVICE_GROUPS.items()
    }
    return (
        with_avg_duration(totals)
        .withColumns(flags)
        .select("user_id", *SUMMARY_COLUMNS, *extra_aggs)
    )


def summarize_tallies(
    tallies: DataFrame, hot_users: HotKeys, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one summary row per user. `extra_aggs` maps additional columns to 'sum' or 'max'."""
    return _summarize(
        tallies.withColumnRenamed("events", "count"), extra_aggs or {}, hot_users
    )


def summarize_packed(
    tallies: PackedRows, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Like `summarize_tallies`, for tallies packed with their duration and `extra_aggs` columns."""
    return _summarize(tallies, extra_aggs or {})


def summarize_clean(events: DataFrame) -> DataFrame:
    """Summarize an already cleaned event log by user."""
    tallies = materialize(tally(events))
    return summarize_tallies(tallies, find_hot_users(tallies))


def summarize_raw(sessions: DataFrame) -> DataFrame:
    """Summarize a raw event log by user. Equivalent to cleaning it and then summarizing."""
    events = get_valid_events(sessions)
    tallies = to_unit_tallies(events)
    profile, medians = run_concurrently(
        events.sparkSession,
        lambda: TallyProfile.of(tallies),
        lambda: compute_action_medians(events),
    )
    packed = profile.pack(
        impute_durations(tallies, Lookup.over(medians, ["action"])), TIME_AGGREGATIONS
    )
    votes = count_action_votes(profile.kinds, compute_packed_user_fills(packed))
    action_lookup = Lookup.build(
        action_fills(votes, medians), ["action"], demand="events"
    )
    return summarize_packed(impute_action_labels(packed, action_lookup))


def store_summary(summary: DataFrame, store: Store) -> DataFrame:
    """Write the `summary` table and a `null_report` of its remaining nulls."""
    stored_summary = store.write("summary", summary)
    store.write("null_report", null_counts(stored_summary))
    return stored_summary


def summarize_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per user with activity totals, modes, distinct counts and device flags."""
    store = Store(spark, output)
    summary = store_summary(
        summarize_raw(read_table(spark, data_dir, "sessions")), store
    )
    store.commit()
    return summary


def enrich_with_summary(users: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join the summary to users, filling null summary columns with 'missing' or 0."""
    joined = users.join(summary, expr("id = user_id"), "left")
    defaults = dict.fromkeys(EVENT_CATEGORIES, MISSING) | dict.fromkeys(
        SUMMARY_NUMBERS, 0
    )
    return joined.select(*users.columns, *SUMMARY_COLUMNS).fillna(defaults)


def enrich_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled and new users joined to their activity summaries."""
    summary = summarize_raw(read_table(spark, data_dir, "sessions"))
    return enrich_with_summary(read_users(spark, data_dir), summary)


def user_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's event count and duration statistics without imputing durations."""
    return compute_activity_totals(
        get_valid_events(read_table(spark, data_dir, "sessions"))
    )


def _read_events_with_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sessions").where("user_id IS NOT NULL")


def user_commonest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent action, type, detail and device, before imputation."""
    events = _read_events_with_user_id(spark, data_dir)
    return compute_group_modes(
        events, ["user_id"], EVENT_CATEGORIES, find_hot_users(events)
    )


def user_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's distinct actions, types, details and devices. Null counts as a value."""
    events = _read_events_with_user_id(spark, data_dir)
    stats = compute_group_statistics(
        events, ["user_id"], EVENT_CATEGORIES, heavy=find_hot_users(events)
    )
    count_exprs = (
        f"{column}_values AS {name}" for column, name in DISTINCT_COUNTS.items()
    )
    return stats.selectExpr("user_id", *count_exprs)


def device_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and non-members of each device group by each user's most frequent device."""
    devices = compute_group_modes(
        _read_events_with_user_id(spark, data_dir), ["user_id"], ["device_type"]
    )
    flags = {
        group: isin_flag("device_type", names) for group, names in DEVICE_GROUPS.items()
    }
    users = read_users(spark, data_dir).join(devices, expr("id = user_id"), "left")
    return aggregate_rows(
        users.withColumns(flags),
        (
            f"'{group}' AS device_group, count_if({group} = 1) AS members,"
            f" count_if({group} = 0) AS non_members"
            for group in DEVICE_GROUPS
        ),
    )
