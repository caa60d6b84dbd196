"""Incrementally refresh new users' rankings as late events and user exports arrive.

Both inputs are unioned into one query, so the store has a single writer and each micro-batch is one
commit. After each commit, the rankings match a refresh over all rows received so far.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from landfall.plans.destination_model import DestinationModel
from landfall.plans.reranking import refresh_rankings, write_initial_rankings
from landfall.sources.schemas import EXPORT_LINES, SESSIONS
from landfall.sources.store import Store
from landfall.streaming.sinks import start_store_sink
from landfall.streaming.source import read_table_stream

# Readers of the rankings have this many micro-batches to finish before their files may expire.
KEEP_COMMITS = 100


def start_refreshing(
    late_events: DataFrame,
    user_lines: DataFrame,
    location: str,
    interval: str | None = None,
    keep_commits: int | None = KEEP_COMMITS,
) -> StreamingQuery:
    """Apply both streams to the store at `location`, initialized by `write_initial_rankings`.

    Event batches are identified by batch number rather than content, so identical events in a
    later batch are counted again.
    """
    model = DestinationModel.load(Store(late_events.sparkSession, location))
    events = late_events.withColumn("kind", lit("late"))
    lines = user_lines.withColumn("kind", lit("lines"))

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        staging = Store(store.spark)
        staging.route(
            batch_df, col("kind"), {"late": SESSIONS.names, "lines": EXPORT_LINES.names}
        )
        delivery_id = f"batch {store.facts.get('batch', -1) + 1}"
        refresh_rankings(
            store, model, delivery_id, staging.read("late"), staging.read("lines")
        )

    combined_df = events.unionByName(lines, allowMissingColumns=True)
    return start_store_sink(
        combined_df, location, write_batch, interval, keep_commits=keep_commits
    )


def stream_refresh_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the late events and user exports in `data_dir`, and return the refreshed rankings.

    An empty `output` is first initialized with rankings computed from the sessions, users and
    stored weights in `data_dir`. The model and its feature statistics are frozen after that.
    """
    store = Store(spark, output)
    if "rankings" not in store:
        write_initial_rankings(store, data_dir)
        store.commit()
    late_events, user_lines = (
        read_table_stream(spark, data_dir, name, f"{store.location}/{name}")
        for name in ("late_sessions", "user_lines")
    )
    start_refreshing(late_events, user_lines, store.location).awaitTermination()
    return Store(spark, store.location).read("rankings")
