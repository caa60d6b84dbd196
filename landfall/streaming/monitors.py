"""Streaming monitors for logging failures and drift in the destination distribution.

Neither uses a watermark, so late rows are always counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.profiling import is_missing_sql
from landfall.plans.cleaning import action_or_default
from landfall.sources.folding import append_and_compact
from landfall.sources.schemas import LABEL, SESSIONS
from landfall.sources.scratch import new_scratch_path
from landfall.sources.store import Store
from landfall.streaming.sinks import start_store_sink
from landfall.streaming.source import read_table_stream


def _get_latest_counts(updates: DataFrame) -> DataFrame:
    count_columns = [column for column in updates.columns if column != "action"]
    return updates.groupBy("action").agg(
        *(F.max(column).alias(column) for column in count_columns)
    )


def start_null_monitor(
    sessions: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts events, and missing values in each column, per action."""
    counts = sessions.groupBy(action_or_default().alias("action")).agg(
        expr("count(*) AS events"),
        *(
            expr(f"count_if({is_missing_sql(sessions, c)}) AS null_{c}")
            for c in SESSIONS.names
        ),
    )

    def write_batch(updated_counts: DataFrame, store: Store) -> None:
        append_and_compact(store, "null_counts", updated_counts, _get_latest_counts)

    return start_store_sink(counts, location, write_batch, interval, mode="update")


def read_null_counts(spark: SparkSession, location: str) -> DataFrame:
    """Read the counts as of the latest micro-batch of `start_null_monitor`."""
    return _get_latest_counts(Store(spark, location).read("null_counts"))


def stream_null_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the sessions in `data_dir` through the null monitor, and return the final counts."""
    location = output or new_scratch_path(spark)
    sessions = read_table_stream(spark, data_dir, "sessions", location)
    start_null_monitor(sessions, location).awaitTermination()
    return read_null_counts(spark, location)


def start_monthly_destinations(
    users: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Count labelled users by sign-up month and destination, writing the small `monthly` table."""
    month = expr(
        "nvl(date_format(date_account_created, 'yyyy-MM'), 'unknown') AS signup_month"
    )
    counts = users.groupBy(month, LABEL).agg(expr("count(*) AS users"))

    def write_batch(all_counts: DataFrame, store: Store) -> None:
        store.write("monthly", all_counts)

    return start_store_sink(counts, location, write_batch, interval, mode="complete")


def stream_monthly_destinations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the labelled users in `data_dir`, and return the final monthly destination counts."""
    location = output or new_scratch_path(spark)
    users = read_table_stream(spark, data_dir, "train_users", location)
    start_monthly_destinations(users, location).awaitTermination()
    return Store(spark, location).read("monthly")
