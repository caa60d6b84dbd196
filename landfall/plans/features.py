"""Feature engineering: human-readable features for each user.

A few statistics are fitted on all users. Given those, each user's features depend only on their
own row, so the same code serves training, batch scoring and streaming.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, nullifzero

from landfall import presets
from landfall.concurrency import run_concurrently
from landfall.functions.scalars import bucket_with_zero, differs_flag
from landfall.operators.frequencies import value_counts
from landfall.operators.percentiles import column_percentiles
from landfall.operators.profiling import compute_mutual_information, null_counts
from landfall.operators.rare_values import (
    collapse_rare_values,
    find_frequent_values,
    find_rare_values,
)
from landfall.plans.dates import DATE_PARTS, NoBookingSentinel, with_calendar_features
from landfall.plans.summary import enrich_users
from landfall.plans.user_fields import (
    age_group,
    capped_age,
    merge_mobile_browsers,
    cap_and_impute_age,
)
from landfall.sources.schemas import EVENT_CATEGORIES, LABEL, USER_CATEGORIES
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.tables import read_users

ACTIVITY_BUCKETS = {
    "action_count": "action_count_quartile",
    "duration": "duration_group",
    "avg_duration": "avg_duration_group",
}
DERIVED_FEATURES = (
    "action_count_quartile",
    "age_group",
    "duration_group",
    "avg_duration_group",
    "signup_flow_simple",
    "not_english",
)
DISCRETE_FEATURES = (
    *USER_CATEGORIES,
    *EVENT_CATEGORIES,
    *presets.DEVICE_GROUPS,
    *DERIVED_FEATURES,
    *DATE_PARTS,
)


def fit_bucket_edges_and_median_age(
    users: DataFrame,
) -> tuple[dict[str, list[float]], float | None]:
    """Return each activity metric's bucket edges and the median capped age (None if all null).

    Event count edges are computed only over users with at least one event.
    """
    metrics = users.withColumns(
        {"action_count": nullifzero("action_count"), "age": capped_age()}
    )
    percentiles_by_column = {**presets.ACTIVITY_PERCENTILES, "age": (50,)}
    all_percentiles = sorted(
        {p for percentiles in percentiles_by_column.values() for p in percentiles}
    )
    rows = sorted(
        column_percentiles(
            metrics, list(percentiles_by_column), all_percentiles
        ).collect()
    )
    edges = {
        name: [
            row.value
            for row in rows
            if row.measure == name and row.percentile in percentiles
        ]
        for name, percentiles in percentiles_by_column.items()
    }
    age_percentiles = edges.pop("age")
    return edges, age_percentiles[0] if age_percentiles else None


@dataclass(frozen=True)
class FeatureStatistics:
    """Statistics used to build features, either fitted on the data or taken from the presets."""

    frequent: dict[str, list[str]]
    no_booking: NoBookingSentinel
    edges: Mapping[str, Sequence[float]]
    fill_age: float | None

    @classmethod
    def fit(cls, enriched: DataFrame, learn_edges: bool = False) -> Self:
        """Fit on materialized enriched users; use preset edges and fill age unless `learn_edges`."""
        users = merge_mobile_browsers(enriched)
        defaults = presets.ACTIVITY_EDGES, presets.DEFAULT_AGE
        frequent_values, no_booking, (edges, fill_age) = run_concurrently(
            users.sparkSession,
            lambda: find_frequent_values(users, presets.RARE_RULES, users.count()),
            lambda: NoBookingSentinel.fit(users),
            lambda: fit_bucket_edges_and_median_age(users) if learn_edges else defaults,
        )
        return cls(frequent_values, no_booking, edges, fill_age)

    @classmethod
    def from_json(cls, document: dict) -> Self:
        """Deserialize the statistics from the output of `to_json`."""
        return cls(
            **(document | {"no_booking": NoBookingSentinel(**document["no_booking"])})
        )

    def to_json(self) -> dict:
        """Return the statistics as a JSON-serializable dict."""
        return vars(self) | {"no_booking": self.no_booking._asdict()}


def transform_features(enriched: DataFrame, statistics: FeatureStatistics) -> DataFrame:
    """Transform enriched users into features without a join or shuffle."""
    users = collapse_rare_values(
        merge_mobile_browsers(enriched), presets.RARE_RULES, statistics.frequent
    )
    derived = {
        bucket: bucket_with_zero(measure, statistics.edges[measure])
        for measure, bucket in ACTIVITY_BUCKETS.items()
    }
    derived["age_group"] = age_group()
    derived["signup_flow_simple"] = differs_flag(
        "signup_flow", presets.BASE_SIGNUP_FLOW
    )
    derived["not_english"] = differs_flag("language", presets.BASE_LANGUAGE)
    features = (
        users.withColumns({name: derived[name] for name in DERIVED_FEATURES})
        .withColumn("age", cap_and_impute_age(statistics.fill_age))
        .fillna(presets.UNTRACKED, "first_affiliate_tracked")
    )
    return with_calendar_features(features, statistics.no_booking)


def write_features(enriched: DataFrame, store: Store) -> DataFrame:
    """Write the `features` table, its fitted statistics and a `null_report` of remaining nulls."""
    statistics = FeatureStatistics.fit(enriched)
    store.facts["statistics"] = statistics.to_json()
    features = store.write("features", transform_features(enriched, statistics))
    store.write("null_report", null_counts(features))
    return features


def fit_transform_features(enriched: DataFrame) -> tuple[DataFrame, FeatureStatistics]:
    """Return the features and fitted statistics, materializing the input to make reuse cheap."""
    materialized = materialize(enriched)
    statistics = FeatureStatistics.fit(materialized)
    return transform_features(materialized, statistics), statistics


def engineer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all 41 features for every user to a human-readable, queryable table."""
    store = Store(spark, output)
    features = write_features(materialize(enrich_users(spark, data_dir)), store)
    store.commit()
    return features


def apply_saved_statistics(enriched: DataFrame, location: str) -> DataFrame:
    """Transform enriched users into features using the statistics committed at `location`."""
    statistics_json = Store(enriched.sparkSession, location).facts["statistics"]
    return transform_features(enriched, FeatureStatistics.from_json(statistics_json))


def fit_and_apply_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every user's features using bucket edges and a fill age fitted on these users.

    The statistics are saved under `output`/statistics first, and the features are built from the
    saved values, just as they will be for future users.
    """
    enriched = materialize(enrich_users(spark, data_dir))
    store = Store(spark, output)
    statistics_store = Store(spark, f"{store.location}/statistics")
    statistics_store.facts["statistics"] = FeatureStatistics.fit(
        enriched, learn_edges=True
    ).to_json()
    statistics_store.commit()
    features = store.write(
        "features", apply_saved_statistics(enriched, statistics_store.location)
    )
    store.commit()
    return features


def rare_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rare value that feature engineering collapses, with its user count."""
    users = merge_mobile_browsers(enrich_users(spark, data_dir))
    rare_values = find_rare_values(
        users, presets.RARE_RULES, total=read_users(spark, data_dir).count()
    )
    return rare_values.withColumnRenamed("count", "users")


def feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of users for each value of every discrete feature.

    A bucket that is nearly empty or holds nearly all users indicates a stale preset.
    """
    features, _ = fit_transform_features(enrich_users(spark, data_dir))
    counts = value_counts(features, DISCRETE_FEATURES).withColumnRenamed(
        "count", "users"
    )
    return counts.withColumn("share", col("users") / features.count())


def feature_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each discrete feature's mutual information with the label, in bits.

    Uses labelled users only. This ranks features without training, and leaky features rank highest.
    """
    features, _ = fit_transform_features(enrich_users(spark, data_dir))
    return compute_mutual_information(
        features.where("split = 'train'"), LABEL, DISCRETE_FEATURES
    )
