"""Approximate, sketch-based profiling for initial exploration of very large datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, get, lit, posexplode, struct

from landfall.operators.profiling import aggregate_rows, union_with_source
from landfall.operators.sketches import (
    approximate_distinct_sql,
    approximate_percentiles,
    find_heavy_hitters,
)
from landfall.plans.cleaning import get_events_with_user, get_valid_events
from landfall.plans.summary import compute_activity_totals
from landfall.sources.schemas import EVENT_CATEGORIES, INPUT_TABLES
from landfall.sources.tables import read_table

_QUARTILES = (25, 50, 75)


def approx_action_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median `secs_elapsed` per action in a single scan, with its non-null count."""
    by_action = get_valid_events(read_table(spark, data_dir, "sessions")).groupBy(
        "action"
    )
    median = get(approximate_percentiles("secs_elapsed", [50]), 0)
    return by_action.agg(
        count("secs_elapsed").alias("known"), median.alias("median_secs")
    )


def _estimate_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    sketches = (
        struct(
            lit(column).alias("measure"),
            count(column).alias("n"),
            approximate_percentiles(column, _QUARTILES)
            .cast("array<double>")
            .alias("found"),
        )
        for column in columns
    )
    measures = df.agg(array(*sketches).alias("sketches")).selectExpr("inline(sketches)")
    exploded = measures.select(
        "*", posexplode(lit(list(_QUARTILES))).alias("index", "percentile")
    )
    return exploded.selectExpr(
        "measure", "percentile", "n", "get(found, index) AS value"
    )


def approx_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of seconds per event, and of event count and duration per user."""
    events = get_valid_events(read_table(spark, data_dir, "sessions"))
    user_quartiles = _estimate_quartiles(
        compute_activity_totals(events), ["action_count", "duration"]
    )
    return _estimate_quartiles(events, ["secs_elapsed"]).unionByName(user_quartiles)


def _estimate_cardinalities(df: DataFrame) -> DataFrame:
    return aggregate_rows(
        df,
        (
            f"'{column}' AS column_name, count({column}) AS known,"
            f" {approximate_distinct_sql(column)} AS distinct_values"
            for column, data_type in df.dtypes
            if data_type == "string"
        ),
    )


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, which determines its encoded width."""
    cardinalities = {
        name: _estimate_cardinalities(read_table(spark, data_dir, name))
        for name in INPUT_TABLES
    }
    return union_with_source(cardinalities, "table_name")


def approx_action_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and approximate distinct user count for each action."""
    by_action = get_events_with_user(read_table(spark, data_dir, "sessions")).groupBy(
        "action"
    )
    distinct_users = expr(approximate_distinct_sql("user_id"))
    return by_action.agg(count("*").alias("events"), distinct_users.alias("users"))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the user IDs and category values that each account for at least `share` of events."""
    sessions = read_table(spark, data_dir, "sessions")
    heavy_hitters = find_heavy_hitters(sessions, ["user_id", *EVENT_CATEGORIES], share)
    return heavy_hitters.withColumnRenamed("count", "events")
