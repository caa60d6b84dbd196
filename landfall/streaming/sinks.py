"""Streaming sinks that write each micro-batch exactly once, even across restarts.

With a trigger `interval` such as "1 minute", a query runs until it is stopped. Without one, it
processes all available data and terminates, which suits scheduled jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.sources.scratch import scratch_scope
from landfall.sources.store import Store


def _start_query(
    writer: DataStreamWriter, location: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{location}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_file_sink(
    stream: DataFrame,
    location: str,
    table_name: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table under `location` using Spark's built-in file sink."""
    writer = stream.writeStream.format("parquet").option(
        "path", f"{location}/{table_name}"
    )
    return _start_query(writer.partitionBy(*partition_by), location, interval)


def start_store_sink(
    stream: DataFrame,
    location: str,
    write_batch: Callable[[DataFrame, Store], object],
    interval: str | None,
    mode: str = "append",
    keep_commits: int | None = None,
) -> StreamingQuery:
    """Write each micro-batch to the store at `location` using `write_batch`.

    The batch ID is committed with the data, so batches replayed after a restart are not written
    twice. If `keep_commits` is set, data that this run wrote for older commits is deleted.
    """
    store = Store(stream.sparkSession, location)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.facts.get("batch", -1):
            # A replayed batch must still be evaluated, or Spark's state would not advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            write_batch(batch_df, store)
        store.facts["batch"] = batch_id
        store.commit()
        if keep_commits:
            store.expire(keep_commits)

    return _start_query(
        stream.writeStream.outputMode(mode).foreachBatch(commit_batch),
        location,
        interval,
    )
