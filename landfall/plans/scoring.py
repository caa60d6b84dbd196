"""Batch-score users with a saved model, independently of the training run."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.evaluation import explode_label_probabilities
from landfall.plans.destination_model import DestinationModel
from landfall.plans.features import FeatureStatistics, transform_features
from landfall.plans.matrix import store_model_inputs
from landfall.plans.summary import enrich_users
from landfall.plans.training import train_model
from landfall.sources.scratch import materialize
from landfall.sources.store import Store, publish


def save_initial_model(enriched_users: DataFrame, store: Store) -> None:
    """Train a model on enriched users with the default settings, and commit it to `store`."""
    statistics = FeatureStatistics.fit(enriched_users)
    inputs = store_model_inputs(
        transform_features(enriched_users, statistics), statistics, Store(store.spark)
    )
    train_model(inputs, store)
    store.commit()


def score_with_saved_model(enriched_users: DataFrame, model_location: str) -> DataFrame:
    """Return a probability per user and destination, using the model at `model_location`."""
    model = DestinationModel.load(Store(enriched_users.sparkSession, model_location))
    return explode_label_probabilities(
        model.score_enriched(enriched_users, ["id"]), model.labels, ["id"]
    )


def score_new_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score new users with the model saved at `model`, and store their probabilities.

    If `model` is None, one is first trained on the labelled users in `data_dir` and saved.
    """
    enriched_users = materialize(enrich_users(spark, data_dir))
    if model is None:
        store = Store(spark)
        save_initial_model(enriched_users, store)
        model = store.location
    probabilities = score_with_saved_model(
        enriched_users.where("split = 'test'"), model
    )
    return publish("probabilities", probabilities, output)
