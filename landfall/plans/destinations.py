"""Label analysis: class imbalance, target leakage, holdout splits and resampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, try_divide

from landfall.functions.scalars import bucket_with_zero
from landfall.operators.labels import LabelDictionary
from landfall.operators.ranking import with_running_totals
from landfall.operators.sampling import balance_classes, exact_split, stable_split
from landfall.plans.summary import count_events_per_user
from landfall.presets import ACTIVITY_EDGES, HOLDOUT_SHARE, SEED, TOP_K
from landfall.sources.schemas import LABEL
from landfall.sources.store import Store
from landfall.sources.submission import read_submission, write_submission
from landfall.sources.tables import read_table


def with_subset(users: DataFrame) -> DataFrame:
    """Add `subset`, the deterministic fit/holdout split shared by all models."""
    return stable_split(users, "id", HOLDOUT_SHARE, SEED)


def _read_labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_users").select("id", LABEL)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's label index, user count, class weight and weighted total."""
    labels = LabelDictionary.fit(_read_labelled_users(spark, data_dir), LABEL)
    return labels.table.selectExpr("*", "weight * users AS weighted_total")


def weighted_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a target per user and destination: the class weight for the true label, else 0."""
    users = _read_labelled_users(spark, data_dir)
    labels = LabelDictionary.fit(users, LABEL)
    label_indices_sql = f"explode(sequence(0, {labels.table.count() - 1})) AS index"
    targets = (
        labels.with_targets(users)
        .selectExpr("*", label_indices_sql)
        .selectExpr(
            "id", "if(index = label_index, weight, 0) AS target", "index AS label_index"
        )
    )
    return labels.with_names(targets, "country").select(
        "id", "country", "label_index", "target"
    )


def exact_size_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return a seeded random split with an exact, rather than approximate, 20% holdout."""
    return exact_split(_read_labelled_users(spark, data_dir), "id", HOLDOUT_SHARE, seed)


def balanced_resample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return a seeded resample of users with approximately balanced destination classes."""
    resampled = balance_classes(
        _read_labelled_users(spark, data_dir), "id", LABEL, seed
    )
    return resampled.select("id", "copy_no", LABEL)


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-k accuracy of always predicting the `k` most frequent destinations."""
    users = _read_labelled_users(spark, data_dir)
    counts = users.groupBy(col(LABEL).alias("country")).agg(expr("count(*) AS users"))
    ranked = with_running_totals(
        counts, [desc("users"), "country"], {"k": lit(1), "covered": col("users")}
    )
    accuracy = col("covered") / users.agg(count("*")).scalar()
    return ranked.select(
        expr("int(k) AS k"), "country", "users", accuracy.alias("accuracy")
    )


def write_baseline_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a submission of the most frequent destinations for each test user and read it back."""
    counts = _read_labelled_users(spark, data_dir).groupBy(LABEL).count()
    top_labels = [
        label for label, _ in counts.orderBy(desc("count"), LABEL).take(TOP_K)
    ]
    countries = lit(top_labels).cast("array<string>").alias("countries")
    predictions = read_table(spark, data_dir, "test_users").select("id", countries)
    store = Store(spark, output)
    path = write_submission(predictions, store)
    store.commit()
    return read_submission(spark, path)


def destinations_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution per activity bucket to show if activity is predictive."""
    event_counts = count_events_per_user(read_table(spark, data_dir, "sessions"))
    users = (
        _read_labelled_users(spark, data_dir)
        .join(event_counts, "id", "left")
        .fillna(0, "action_count")
    )
    bucket = bucket_with_zero("action_count", ACTIVITY_EDGES["action_count"])
    grouped = users.groupBy(bucket.alias("action_count_quartile"), LABEL)
    bucket_total = F.sum("users").over(Window.partitionBy("action_count_quartile"))
    return grouped.agg(expr("count(*) AS users")).withColumn(
        "share", col("users") / bucket_total
    )


def booking_date_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with a booking date per destination to show that the date leaks the label."""
    users = read_table(spark, data_dir, "train_users")
    null_date_count = users.agg(expr("count_if(date_first_booking IS NULL)")).scalar()
    counts = users.groupBy(LABEL).agg(
        expr("count(*) AS users"), expr("count(date_first_booking) AS with_booking")
    )
    return counts.withColumns(
        {
            "booking_share": expr("with_booking / users"),
            "share_of_undated": try_divide(
                expr("users - with_booking"), null_date_count
            ),
        }
    )
