"""Distributions of user age and activity, and the bucketing and scaling derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landfall.functions.scalars import bucket_with_zero
from landfall.operators.imputation import impute_median
from landfall.operators.percentiles import column_percentiles
from landfall.operators.profiling import (
    aggregate_rows,
    compute_correlations,
    describe,
    compute_histograms,
)
from landfall.operators.scaling import column_bounds, min_max_scale
from landfall.plans.cleaning import get_valid_events
from landfall.plans.features import ACTIVITY_BUCKETS, fit_bucket_edges_and_median_age
from landfall.plans.summary import (
    SUMMARY_NUMBERS,
    compute_activity_totals,
    enrich_users,
)
from landfall.plans.user_fields import capped_age
from landfall.sources.schemas import USER_KEY
from landfall.sources.scratch import materialize
from landfall.sources.tables import read_table, read_users

ACTIVITY_COLUMNS = ("action_count", "duration", "avg_duration")
HISTOGRAM_BINS = {"action_count": 10, "age": 80, "duration": 100, "avg_duration": 100}
MAX_PLOTTED_AGE = 100
NEGLIGIBLE_P_VALUE = 1e-6


def compute_user_metrics(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's age, sign-up flow and three activity metrics (0 without events).

    The metrics match the user summary, but need only the cheap `secs_elapsed` imputation.
    """
    totals = compute_activity_totals(
        impute_median(get_valid_events(sessions), ["action"], "secs_elapsed")
    )
    joined = users.join(totals, expr("id = user_id"), "left")
    return joined.select(*USER_KEY, "age", "signup_flow", *ACTIVITY_COLUMNS).fillna(
        0, list(ACTIVITY_COLUMNS)
    )


def _materialize_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_table(spark, data_dir, "sessions")
    metrics = materialize(compute_user_metrics(sessions, read_users(spark, data_dir)))
    return metrics.withColumn("active_action_count", expr("nullif(action_count, 0)"))


def describe_user_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for activity, active users' event counts, age and capped age."""
    metrics = _materialize_user_metrics(spark, data_dir).withColumn(
        "capped_age", capped_age()
    )
    return describe(
        metrics, [*ACTIVITY_COLUMNS, "active_action_count", "age", "capped_age"]
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and average duration percentiles near the inactive/active user boundary."""
    measures = ("duration", "avg_duration")
    percentiles = (50, 51, 75)
    return aggregate_rows(
        column_percentiles(
            _materialize_user_metrics(spark, data_dir), measures, percentiles
        ),
        (
            f"'{measure}' AS measure, {p} AS percentile,"
            f" max(if(measure = '{measure}' AND percentile = {p}, value, NULL)) AS value"
            for measure in measures
            for p in percentiles
        ),
    )


def user_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of active users' event counts, plausible ages and all users' durations."""
    plot_data = _materialize_user_metrics(spark, data_dir).withColumns(
        {
            "action_count": col("active_action_count"),
            "age": expr(f"if(age <= {MAX_PLOTTED_AGE}, age, NULL)"),
        }
    )
    return compute_histograms(plot_data, HISTOGRAM_BINS).withColumnRenamed(
        "count", "users"
    )


def age_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric feature with age to find predictors for imputing missing ages."""
    users = (
        enrich_users(spark, data_dir)
        .where("age IS NOT NULL")
        .withColumn("age", capped_age())
    )
    correlations = compute_correlations(users, "age", ["signup_flow", *SUMMARY_NUMBERS])
    return correlations.withColumn(
        "p_value", expr(f"if(p_value < {NEGLIGIBLE_P_VALUE}, 0, p_value)")
    )


def fitted_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the activity metrics with edges from the data's percentiles instead of the presets."""
    metrics = _materialize_user_metrics(spark, data_dir)
    edges, _ = fit_bucket_edges_and_median_age(metrics)
    buckets = {
        bucket: bucket_with_zero(m, edges[m]) for m, bucket in ACTIVITY_BUCKETS.items()
    }
    return metrics.withColumns(buckets).select(*USER_KEY, *buckets)


def min_max_scale_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale capped age, sign-up flow and the activity metrics to [0, 1]."""
    metrics = _materialize_user_metrics(spark, data_dir).withColumn("age", capped_age())
    columns = ["age", "signup_flow", *ACTIVITY_COLUMNS]
    return min_max_scale(metrics, column_bounds(metrics, columns)).select(
        *USER_KEY, *columns
    )
