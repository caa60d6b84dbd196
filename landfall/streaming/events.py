"""Stateless streaming ingestion and cleaning of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.operators.lookup import Lookup
from landfall.plans.cleaning import (
    fit_action_statistics,
    impute_events,
    get_valid_events,
)
from landfall.plans.ingestion import (
    QUARANTINE_COLUMNS,
    parse_session_lines,
    classify_lines,
)
from landfall.sources.schemas import EXPORT_LINES, SESSIONS
from landfall.sources.scratch import new_scratch_path
from landfall.sources.store import Store
from landfall.streaming.sinks import start_file_sink
from landfall.streaming.source import read_table_stream

_VALIDATED_LINES_SCHEMA = (
    StructType([*EXPORT_LINES, *SESSIONS])
    .add("reason", "string")
    .add("outcome", "string")
)


def start_ingest(
    lines: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of CSV lines. Accepted and quarantined rows are partitions of one sink."""
    validated_lines = classify_lines(lines, parse_session_lines).select(
        *_VALIDATED_LINES_SCHEMA.names
    )
    return start_file_sink(
        validated_lines, location, "lines", interval, partition_by=["outcome"]
    )


def _read_lines_by_outcome(
    spark: SparkSession, location: str, outcome: str
) -> DataFrame:
    validated_lines = spark.read.schema(_VALIDATED_LINES_SCHEMA).parquet(
        f"{location}/lines"
    )
    return validated_lines.where(f"outcome = '{outcome}'")


def read_ingested_events(spark: SparkSession, location: str) -> DataFrame:
    """Read the events accepted by `start_ingest`, each with its source `line_id`."""
    return _read_lines_by_outcome(spark, location, "accepted").select(
        "line_id", *SESSIONS.names
    )


def read_quarantined_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines quarantined by `start_ingest`, each with its rejection reason."""
    return _read_lines_by_outcome(spark, location, "quarantine").select(
        *QUARANTINE_COLUMNS
    )


def stream_ingest_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the exported session lines in `data_dir` into a typed table, and return the table."""
    location = output or new_scratch_path(spark)
    lines = read_table_stream(spark, data_dir, "session_lines", location)
    start_ingest(lines, location).awaitTermination()
    return read_ingested_events(spark, location)


def start_cleaning(
    sessions: DataFrame,
    statistics: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Impute missing event values from stored action statistics, appending to `events`."""
    fill_values = statistics.withColumnRenamed("median_secs", "secs_elapsed")
    action_lookup = Lookup.over(fill_values, ["action"], demand="events")
    return start_file_sink(
        impute_events(get_valid_events(sessions), [action_lookup]),
        location,
        "events",
        interval,
    )


def stream_clean_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream and clean the late events in `data_dir`, with statistics fitted once on `sessions`."""
    location = output or new_scratch_path(spark)
    statistics_path = f"{location}/statistics"
    if "action_statistics" not in Store(spark, statistics_path):
        fit_action_statistics(spark, data_dir, statistics_path)
    statistics = Store(spark, statistics_path).read("action_statistics")
    sessions = read_table_stream(spark, data_dir, "late_sessions", location)
    start_cleaning(sessions, statistics, location).awaitTermination()
    return spark.read.schema(SESSIONS).parquet(f"{location}/events")
