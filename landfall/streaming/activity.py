"""A per-user activity summary, updated incrementally from the event stream.

Spark keeps a running count per (user, action), per (user, device) and per user overall. Each is a
separate small state entry, so a high-volume user causes neither a large state value nor a skewed
task. Counts only increase, so a user's mode is either the stored value or one whose count just
changed, and a micro-batch never has to scan history. The stored table has one row per user, plus
one per (user, action), from which the distinct action count is derived.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.frequencies import to_long_format
from landfall.plans.cleaning import duration_aggregates, get_valid_events
from landfall.plans.summary import TOTALS, with_avg_duration
from landfall.sources.folding import append_and_compact
from landfall.sources.scratch import new_scratch_path
from landfall.sources.store import Store
from landfall.streaming.sinks import start_store_sink
from landfall.streaming.source import read_table_stream

_MODE_COLUMNS = ("action", "device_type")


def _aggregate_running_counts(sessions: DataFrame) -> DataFrame:
    events = get_valid_events(sessions).withColumn("overall", lit(""))
    long_df = to_long_format(
        events, ["overall", *_MODE_COLUMNS], ["user_id", "secs_elapsed"]
    )
    grouped = long_df.where("value IS NOT NULL").groupBy(
        "user_id", "column_name", "value"
    )
    return grouped.agg(expr("count(*) AS action_count"), *duration_aggregates())


def _to_update_rows(updated_counts: DataFrame) -> DataFrame:
    totals = "struct(action_count, duration, max_duration, min_duration)"
    mode_sort_key = "struct(-action_count AS rarity, value)"
    return updated_counts.selectExpr(
        "user_id",
        f"if(column_name = 'overall', {totals}, NULL) AS totals",
        "if(column_name = 'action', value, NULL) AS counted_action",
        *(
            f"if(column_name = '{column}', {mode_sort_key}, NULL) AS {column}"
            for column in _MODE_COLUMNS
        ),
    )


def _latest_value_aggregates() -> list[Column]:
    return [
        F.max("totals").alias("totals"),
        *(F.min(column).alias(column) for column in _MODE_COLUMNS),
    ]


def _compact_updates(updates: DataFrame) -> DataFrame:
    return updates.groupBy("user_id", "counted_action").agg(*_latest_value_aggregates())


def start_user_summary(
    sessions: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the summary of every user with events in a micro-batch."""

    def write_batch(updated_counts: DataFrame, store: Store) -> None:
        append_and_compact(
            store, "summary", _to_update_rows(updated_counts), _compact_updates
        )

    return start_store_sink(
        _aggregate_running_counts(sessions),
        location,
        write_batch,
        interval,
        mode="update",
    )


def read_user_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per user, as of the latest micro-batch of `start_user_summary`."""
    compacted_df = _compact_updates(Store(spark, location).read("summary"))
    users = compacted_df.groupBy("user_id").agg(
        *_latest_value_aggregates(), expr("count(counted_action) AS unique_actions")
    )
    return with_avg_duration(users.select("*", "totals.*")).selectExpr(
        "user_id",
        *TOTALS,
        "unique_actions",
        *(f"{column}.value AS {column}" for column in _MODE_COLUMNS),
    )


def stream_user_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw sessions in `data_dir` into a per-user summary, and return the summary."""
    location = output or new_scratch_path(spark)
    sessions = read_table_stream(spark, data_dir, "sessions", location)
    start_user_summary(sessions, location).awaitTermination()
    return read_user_summary(spark, location)
