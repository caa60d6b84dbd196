"""Train the destination network and score users with it."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from landfall.concurrency import run_concurrently
from landfall.model.blocks import ExampleBlocks, task_count
from landfall.model.checkpoints import train_with_checkpoints
from landfall.model.perceptron import fit_perceptron
from landfall.model.training import Learner, EpochMetrics
from landfall.model.weights import load_network, build_weights_table
from landfall.model.wide import AnyNetwork, is_wide
from landfall.operators.evaluation import (
    compare_label_distributions,
    explode_label_probabilities,
    compute_overall_metrics,
    compute_classification_report,
    rankings,
    top_countries,
)
from landfall.operators.sampling import FIT, HOLDOUT, balance_classes
from landfall.plans.destination_model import DestinationModel, layer_sizes, init_learner
from landfall.plans.matrix import ModelInputs, model_inputs
from landfall.presets import SEED, SHORT_EPOCHS
from landfall.sources.schemas import LABEL, USER_KEY
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.submission import write_submission
from landfall.sources.tables import read_table, create_local_dataframe

SCORED_COLUMNS = ("id", "subset", LABEL, "label_index", "weight")
_HISTORY_SCHEMA = (
    "epoch int, subset string, top1_accuracy double, top5_accuracy double, loss double"
)


def _train(
    inputs: ModelInputs, start: Learner, epochs: int, store: Store, **options
) -> Learner:
    checkpoints = Store(store.spark, f"{store.location}/checkpoints")
    with ExampleBlocks(inputs.examples) as blocks:
        return train_with_checkpoints(blocks, start, epochs, checkpoints, **options)


def _write_history(history: Sequence[EpochMetrics], store: Store) -> DataFrame:
    return store.write(
        "history", create_local_dataframe(store.spark, history, _HISTORY_SCHEMA)
    )


def train_model(
    inputs: ModelInputs,
    store: Store,
    epochs: int = SHORT_EPOCHS,
    seed: int = SEED,
    start: AnyNetwork | None = None,
) -> DestinationModel:
    """Train the class-weighted network and save it with its training `history`.

    Weights are initialized from `start` if given, otherwise randomly from `seed`. Long runs write
    checkpoints under the store location, from which a later call resumes.
    """
    initial_learner = Learner.start(start) if start else init_learner(inputs, seed)
    learner = _train(inputs, initial_learner, epochs, store)
    model = DestinationModel.of(learner.network, inputs)
    model.save(store)
    _write_history(learner.history, store)
    return model


def store_evaluation(
    model: DestinationModel, examples: DataFrame, store: Store
) -> DataFrame:
    """Write the examples' `scores`, the `metrics` of both subsets and a holdout `class_report`."""
    scores = store.write("scores", model.score(examples, SCORED_COLUMNS))
    holdout = scores.where(f"subset = '{HOLDOUT}'")
    run_concurrently(
        store.spark,
        lambda: store.write("metrics", compute_overall_metrics(scores, ["subset"])),
        lambda: store.write(
            "class_report", compute_classification_report(holdout, model.labels)
        ),
    )
    return scores


def store_submission(
    model: DestinationModel, new_users: DataFrame, store: Store
) -> DataFrame:
    """Score new users and write their `rankings`, the `submission` files and `country_counts`."""
    scores = materialize(model.score(new_users, ["id"]))
    top_predictions = scores.select("id", top_countries(model.labels))
    run_concurrently(
        store.spark,
        lambda: write_submission(top_predictions, store),
        lambda: store.write(
            "country_counts", compare_label_distributions(top_predictions, model.labels)
        ),
        lambda: store.write("rankings", rankings(scores, model.labels, ["id"])),
    )
    return store.read("rankings")


def _explode_scores(scores: DataFrame, model: DestinationModel) -> DataFrame:
    exploded = explode_label_probabilities(
        scores, model.labels, ["id", "subset", LABEL]
    )
    return exploded.select("id", "country", "subset", LABEL, "probability")


def train_destination_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = SHORT_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Train, evaluate and save the network. Return its probabilities for the labelled users."""
    inputs = model_inputs(spark, data_dir)
    store = Store(spark, output)
    model = train_model(inputs, store, epochs, seed)
    scores = store_evaluation(model, inputs.examples, store)
    store.commit()
    return _explode_scores(scores, model)


def refit_on_all_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = SHORT_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Train the final network with no holdout, write the submission and return all rankings."""
    inputs = model_inputs(spark, data_dir)
    store = Store(spark, output)
    all_examples = inputs.examples.withColumn("subset", lit(FIT))
    model = train_model(replace(inputs, examples=all_examples), store, epochs, seed)
    test_rankings = store_submission(model, inputs.new_users, store).selectExpr(
        "'test' AS split", "*"
    )
    store.commit()
    train_scores = model.score(all_examples.withColumn("split", lit("train")), USER_KEY)
    return rankings(train_scores, model.labels, USER_KEY).unionByName(test_rankings)


def train_resampled_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    iterations: int = SHORT_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Train on an unweighted, class-balanced resample of the fit subset and save the network.

    Resampling happens after the split, so holdout users cannot leak into training. The network is
    fitted on sparse vectors with L-BFGS. Because L-BFGS holds about twenty copies of the weights
    on one node, a wide network is instead fitted with Adam, keeping its weights in a table.
    Returns the predicted probabilities for the labelled users.
    """
    inputs = model_inputs(spark, data_dir)
    store = Store(spark, output)
    balanced = balance_classes(
        inputs.examples.where(f"subset = '{FIT}'"), "id", LABEL, seed
    )
    if is_wide(spark, sizes := layer_sizes(inputs)):
        unweighted = balanced.withColumns(
            {"id": struct("id", "copy_no"), "weight": lit(1.0)}
        )
        initial_learner = init_learner(inputs, seed)
        network = _train(
            replace(inputs, examples=unweighted), initial_learner, iterations, store
        ).network
    else:
        # Copies of an oversampled user are colocated, so repartition to avoid task skew. Sorting
        # makes the blocks over which the loss is averaged deterministic.
        num_partitions = task_count(spark, inputs.labels.total)
        repartitioned = balanced.repartition(
            num_partitions, "id", "copy_no"
        ).sortWithinPartitions("id", "copy_no")
        network = fit_perceptron(
            inputs.layout.to_sparse(repartitioned), sizes, iterations, seed
        )
    model = DestinationModel.of(network, inputs)
    model.save(store)
    store.commit()
    return _explode_scores(model.score(inputs.examples, SCORED_COLUMNS), model)


def build_initial_network(weights: DataFrame, inputs: ModelInputs) -> AnyNetwork:
    """Build a network for `inputs` from a weights table, with all biases set to 0."""
    num_numeric_features = len(inputs.layout.bounds)
    return load_network(
        weights.where("from_unit >= 0"), layer_sizes(inputs), num_numeric_features
    )


def load_stored_network(
    spark: SparkSession, data_dir: str, inputs: ModelInputs
) -> AnyNetwork:
    """Build the initial network from the `start_weights` table in `data_dir`."""
    return build_initial_network(read_table(spark, data_dir, "start_weights"), inputs)


def score_with_stored_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities for new users from the weights in `data_dir`, with zero biases."""
    inputs = model_inputs(spark, data_dir)
    model = DestinationModel.of(load_stored_network(spark, data_dir, inputs), inputs)
    return explode_label_probabilities(
        model.score(inputs.new_users, ["id"]), model.labels, ["id"]
    )


def training_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = SHORT_EPOCHS + 1,
) -> DataFrame:
    """Train reproducibly from the weights in `data_dir` and write the learning curves.

    Epochs are zero-indexed, so the default of 51 ends on an evaluation epoch.
    """
    inputs = model_inputs(spark, data_dir)
    store = Store(spark, output)
    learner = _train(
        inputs,
        Learner.start(load_stored_network(spark, data_dir, inputs)),
        epochs,
        store,
    )
    history = _write_history(learner.history, store)
    store.commit()
    return history


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = SHORT_EPOCHS,
    pause_after: int = 20,
) -> DataFrame:
    """Train like `training_history`, but in two runs, and write the final weights.

    The second run restores the first run's state solely from its checkpoint.
    """
    inputs = model_inputs(spark, data_dir)
    store = Store(spark, output)
    initial_network = load_stored_network(spark, data_dir, inputs)
    _train(
        inputs, Learner.start(initial_network), pause_after, store, every=pause_after
    )
    learner = _train(inputs, Learner.start(initial_network), epochs, store)
    weights = store.write("weights", build_weights_table(spark, learner.network))
    store.commit()
    return weights
