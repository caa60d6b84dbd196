"""Build the encoded feature matrix, the feature dictionary and the model input datasets."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from landfall.concurrency import run_concurrently
from landfall.operators.encoding import (
    FeatureLayout,
    FeatureRoles,
    assign_roles,
    explode_nonzero_entries,
    validate_vectors,
)
from landfall.operators.labels import LabelDictionary, LabelSet
from landfall.operators.lookup import Lookup
from landfall.operators.sampling import FIT, HOLDOUT
from landfall.plans.dates import BOOKING_FEATURES, DATE_PARTS
from landfall.plans.destinations import with_subset
from landfall.plans.features import FeatureStatistics, fit_transform_features
from landfall.plans.summary import enrich_users
from landfall.sources.schemas import LABEL, USER_KEY
from landfall.sources.scratch import materialize
from landfall.sources.store import Store, publish

EXAMPLE_COLUMNS = ("id", "subset", LABEL, "label_index", "weight", "features")


def get_feature_roles(
    features: DataFrame, leave_out: Collection[str] = ()
) -> FeatureRoles:
    """Return each feature's encoding role. Date parts are numeric but treated as categorical."""
    categorical = [column for column in DATE_PARTS if column not in leave_out]
    return assign_roles(features.schema, [*USER_KEY, LABEL, *leave_out], categorical)


def _encode_all_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureLayout]:
    features, _ = fit_transform_features(enrich_users(spark, data_dir))
    layout = FeatureLayout.fit(features, get_feature_roles(features))
    return layout.encode(features, USER_KEY), layout


def build_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's full feature vector and the layout, and return the nonzero entries.

    Vectors are stored in sparse format (`size`, `indices`, `values`) regardless of dimension.
    """
    vectors, layout = _encode_all_features(spark, data_dir)
    vectors = materialize(vectors)
    store = Store(spark, output)
    store.write("vectors", layout.to_sparse(vectors))
    layout.save(store)
    store.commit()
    layout_lookup = Lookup.over(store.read("layout"), ["position"])
    entries = layout_lookup.join(explode_nonzero_entries(vectors), "inner")
    return entries.select(*USER_KEY, "position", "feature", "level", "value")


def feature_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each vector position's feature, nonzero user count and whether the model uses it."""
    vectors, layout = _encode_all_features(spark, data_dir)
    user_counts = explode_nonzero_entries(vectors).groupBy("position").count()
    dictionary = (
        layout.positions.join(user_counts, "position", "left")
        .withColumn("nonzero_users", zeroifnull("count"))
        .withColumn("in_model", ~col("feature").isin(*BOOKING_FEATURES))
        .drop("count")
    )
    return publish("dictionary", dictionary, output)


@dataclass(frozen=True)
class ModelInputs:
    """Stored feature vectors for labelled and new users, with the fitted preprocessing state."""

    statistics: FeatureStatistics
    layout: FeatureLayout
    dictionary: LabelDictionary
    examples: DataFrame
    new_users: DataFrame

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the inputs written by `store_model_inputs`."""
        return cls(
            FeatureStatistics.from_json(store.facts["statistics"]),
            FeatureLayout.load(store),
            LabelDictionary(store.read("labels")),
            store.read(FIT).unionByName(store.read(HOLDOUT)),
            store.read("new_users"),
        )

    @cached_property
    def labels(self) -> LabelSet:
        """The labels, loaded into memory lazily because only a model needs them."""
        return self.dictionary.in_memory()

    def check(self) -> None:
        """Validate that all feature values are finite and all labels have equal total weight."""
        validate_vectors(
            self.examples.select("features").union(self.new_users.select("features"))
        )
        user_count = self.dictionary.table.agg(F.sum("users")).scalar()
        totals = self.examples.groupBy(LABEL).agg(F.sum("weight").alias("total"))
        if (
            row := totals.withColumn("due", user_count)
            .where("abs(total / due - 1) > 1e-6")
            .first()
        ):
            raise ValueError(
                f"label {row[LABEL]} weighs {row.total} in total, not {row.due}"
            )


def store_model_inputs(
    features: DataFrame,
    statistics: FeatureStatistics,
    store: Store,
    leave_out: Collection[str] = BOOKING_FEATURES,
) -> ModelInputs:
    """Write `fit`, `holdout` and `new_users` in one pass, along with `layout` and `labels`.

    Booking features exist only after booking, so they are excluded by default to avoid leakage.
    """
    layout, labels = run_concurrently(
        store.spark,
        lambda: FeatureLayout.fit(features, get_feature_roles(features, leave_out)),
        lambda: LabelDictionary.fit(features, LABEL),
    )
    examples = labels.with_targets(
        with_subset(layout.encode(features, [*USER_KEY, LABEL]))
    )
    tables = {
        FIT: EXAMPLE_COLUMNS,
        HOLDOUT: EXAMPLE_COLUMNS,
        "new_users": ["id", "features"],
    }
    run_concurrently(
        store.spark,
        lambda: store.route(
            examples, expr("if(split = 'train', subset, 'new_users')"), tables
        ),
        lambda: layout.save(store),
        lambda: store.write("labels", labels.table),
    )
    store.facts["statistics"] = statistics.to_json()
    return ModelInputs.load(store)


def model_inputs(
    spark: SparkSession, data_dir: str, leave_out: Collection[str] = BOOKING_FEATURES
) -> ModelInputs:
    """Build the model inputs for `data_dir` in a temporary store."""
    features, statistics = fit_transform_features(enrich_users(spark, data_dir))
    return store_model_inputs(features, statistics, Store(spark), leave_out)


def prepare_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and validate the fit and holdout examples, with balanced class weights."""
    store = Store(spark, output)
    inputs = store_model_inputs(
        *fit_transform_features(enrich_users(spark, data_dir)), store
    )
    inputs.check()
    store.commit()
    return inputs.layout.to_dense(inputs.examples)
