"""Tests that warm-starting a network on a new feature layout preserves its learned odds."""

import numpy as np
import pytest

from landfall.concurrency import run_concurrently
from landfall.model.network import Network
from landfall.model.weights import load_network, build_weights_table
from landfall.model.wide import WideNetwork, is_wide
from landfall.operators.encoding import FeatureLayout, FeatureRoles
from landfall.operators.labels import LabelDictionary
from landfall.plans.destination_model import DestinationModel
from landfall.plans.matrix import ModelInputs
from landfall.plans.retraining import warm_start_model, retrain_on_new_signups
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe
from tests.support import collect_sorted_tuples

SCHEMA = (
    "id int, age double, flow double, browser string, language string, label string"
)
RETAINED_ROWS = [(1, 20.0, 3.0, "m", "de", "B"), (2, 40.0, 3.0, "z", None, "D")]
REMOVED_ROWS = [(3, 30.0, 3.0, "gone", "m", "C")]
ADDED_ROWS = [(4, 5.0, 0.0, "a", "m", "A"), (5, 90.0, 9.0, "z", "a", "B")]


def build_model_inputs(spark, rows: list[tuple]) -> ModelInputs:
    users_df = create_local_dataframe(spark, rows, SCHEMA)
    layout = FeatureLayout.fit(
        users_df, FeatureRoles(["age", "flow"], ["browser", "language"])
    )
    return ModelInputs(
        None, layout, LabelDictionary.fit(users_df, "label"), users_df, users_df
    )


def test_warm_start_preserves_odds_when_categories_bounds_and_labels_change(
    spark, either_plan
):
    old_inputs, new_inputs = run_concurrently(
        spark,
        lambda: build_model_inputs(spark, RETAINED_ROWS + REMOVED_ROWS),
        lambda: build_model_inputs(spark, RETAINED_ROWS + ADDED_ROWS),
    )
    network = Network.zeros((old_inputs.layout.width, 4, 5, 3))
    network.parameters[:] = np.random.default_rng(1).normal(
        size=network.parameters.size
    )
    old_model = DestinationModel.of(
        load_network(build_weights_table(spark, network), network.sizes, 2), old_inputs
    )
    new_model = warm_start_model(old_model, new_inputs)

    def compute_b_to_d_odds(model: DestinationModel) -> list[float]:
        scored_df = model.score(
            model.layout.encode(new_inputs.examples, ["id"]), ["id"]
        )
        b, d = map(model.labels.names.index, "BD")
        return [
            probabilities[b] / probabilities[d]
            for _, probabilities in collect_sorted_tuples(scored_df)
        ]

    assert new_model.labels.names == ("A", "B", "D")
    assert new_model.network.sizes == (new_inputs.layout.width, 4, 5, 3)
    assert isinstance(new_model.network, WideNetwork) == is_wide(spark, network.sizes)
    assert compute_b_to_d_odds(new_model) == pytest.approx(
        compute_b_to_d_odds(old_model), rel=1e-12
    )


def test_retraining_lowers_the_loss_and_saves_the_model(spark, sample, tmp_path):
    metrics_df = retrain_on_new_signups(
        spark, sample, output=str(tmp_path), epochs=5, first_epochs=10
    )
    loss = {(row.stage, row.subset): row.loss for row in metrics_df.collect()}
    assert len(loss) == 4 and loss["retrained", "fit"] < loss["carried_over", "fit"]
    saved_model = DestinationModel.load(Store(spark, str(tmp_path)))
    assert saved_model.network.sizes[0] == saved_model.layout.width
    assert 2 * saved_model.labels.total == sum(
        row.users for row in metrics_df.collect()
    )
