"""Warm-start training from a saved network after new sign-ups change the feature layout.

New users add category levels, widen numeric bounds and may add destinations, so feature positions
differ between the old and new layouts. The weights are remapped to match: categorical weights by a
join on feature and level, which keeps a wide network's first layer on the executors, and the few
remaining weights in memory. Training then resumes from the learned weights instead of random ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from landfall.model.blocks import ExampleBlocks
from landfall.model.network import Network
from landfall.model.training import Learner, train
from landfall.model.weights import load_network, build_weights_table
from landfall.operators.evaluation import compute_overall_metrics
from landfall.operators.profiling import union_with_source
from landfall.plans.destination_model import DestinationModel
from landfall.plans.features import fit_transform_features
from landfall.plans.matrix import ModelInputs, store_model_inputs
from landfall.plans.summary import enrich_users
from landfall.plans.training import SCORED_COLUMNS, train_model
from landfall.presets import SHORT_EPOCHS, STEP_SIZE
from landfall.sources.scratch import materialize
from landfall.sources.store import Store

# Adam's first updates move every weight by the full step size, so lower it to keep learned weights.
RETRAINING_STEP = STEP_SIZE / 10
RETRAINING_EPOCHS = 20
NEW_SIGNUP_DAYS = 90


def _remap_core_weights(model: DestinationModel, inputs: ModelInputs) -> Network:
    """Remap all non-categorical weights to the numeric features, bounds and labels of `inputs`."""
    old_core = model.network.core
    new_core = Network.zeros(
        (len(inputs.layout.bounds), *old_core.sizes[1:-1], len(inputs.labels))
    )
    (first, *hidden, last), (new_first, *new_hidden, new_last) = (
        old_core.layers(),
        new_core.layers(),
    )

    new_first[0], weights = first[0], dict(zip(model.layout.bounds, first[1:]))
    for row, (column, (low, high)) in enumerate(inputs.layout.bounds.items(), start=1):
        old_low, old_high = model.layout.bounds.get(column, (None, None))
        if old_low != old_high and low is not None:
            new_first[row] = weights[column] * (high - low) / (old_high - old_low)
            new_first[0] += weights[column] * (low - old_low) / (old_high - old_low)

    for layer, values in zip(new_hidden, hidden):
        layer[:] = values
    output_weights = dict(zip(model.labels.names, last.T))
    for index, label in enumerate(inputs.labels.names):
        new_last[:, index] = output_weights.get(label, 0)
    return new_core


def warm_start_model(model: DestinationModel, inputs: ModelInputs) -> DestinationModel:
    """Remap `model` to the layout of `inputs`, preserving its odds for the same features.

    New levels, numeric features and labels get zero weights, and obsolete ones are dropped. A
    missing numeric value is encoded as its column's minimum, so it shifts when that minimum does.
    """
    spark = inputs.examples.sparkSession
    old_layout = model.layout
    new_layout = inputs.layout
    if not inputs.labels:
        raise ValueError("there are no labelled users to carry a network over to")
    old_positions = old_layout.positions.selectExpr(
        "position AS from_unit", "feature", "level"
    )
    position_mapping = old_positions.join(
        new_layout.positions.hint("merge"), ["feature", "level"]
    )
    first_layer = build_weights_table(spark, model.network).where("layer = 1")
    level_weights = first_layer.join(position_mapping.hint("merge"), "from_unit")
    core = _remap_core_weights(model, inputs)
    weights = build_weights_table(spark, core).union(
        level_weights["layer", "position", "to_unit", "weight"]
    )
    network = load_network(
        weights, (new_layout.width, *core.sizes[1:]), len(new_layout.bounds)
    )
    return DestinationModel.of(network, inputs)


def retrain(
    model: DestinationModel,
    inputs: ModelInputs,
    store: Store,
    epochs: int = RETRAINING_EPOCHS,
) -> DataFrame:
    """Fine-tune `model` on `inputs`, save it, and write `metrics` from before and after."""

    def evaluate(candidate: DestinationModel) -> DataFrame:
        return compute_overall_metrics(
            candidate.score(inputs.examples, SCORED_COLUMNS), ["subset"]
        )

    warm_started = warm_start_model(model, inputs)
    learner = Learner.start(warm_started.network)
    with ExampleBlocks(inputs.examples) as blocks:
        train(blocks, [learner], epochs, RETRAINING_STEP, measure_every=None)
    retrained = DestinationModel.of(learner.network, inputs)
    retrained.save(store)
    metrics_by_stage = {
        "carried_over": evaluate(warm_started),
        "retrained": evaluate(retrained),
    }
    return store.write("metrics", union_with_source(metrics_by_stage, "stage"))


def _build_model_inputs(users: DataFrame) -> ModelInputs:
    return store_model_inputs(*fit_transform_features(users), Store(users.sparkSession))


def _filter_earlier_signups(users: DataFrame) -> DataFrame:
    """Return labelled users, excluding the last `NEW_SIGNUP_DAYS` but never the earliest date."""
    labelled = users.where("split = 'train'")
    signup_date = col("date_account_created")
    cutoff = labelled.agg(
        greatest(F.min(signup_date), F.max(signup_date) - NEW_SIGNUP_DAYS)
    ).scalar()
    return labelled.where(signup_date.isNull() | (signup_date <= cutoff))


def retrain_on_new_signups(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
    epochs: int = RETRAINING_EPOCHS,
    first_epochs: int = SHORT_EPOCHS,
) -> DataFrame:
    """Fine-tune a saved model on the users in `data_dir`, and report metrics before and after.

    Without a `model`, one is first trained for `first_epochs` on all but the latest sign-ups.
    Returns fit and holdout metrics for each `stage`: 'carried_over' and 'retrained'.
    """
    users = materialize(enrich_users(spark, data_dir))
    if model is None:
        base_model = train_model(
            _build_model_inputs(_filter_earlier_signups(users)),
            Store(spark),
            first_epochs,
        )
    else:
        base_model = DestinationModel.load(Store(spark, model))
    store = Store(spark, output)
    metrics = retrain(base_model, _build_model_inputs(users), store, epochs)
    store.commit()
    return metrics
