"""Tests for the network's numerics and for parity between distributed and local computation."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from landfall.model.blocks import ExampleBlocks, View
from landfall.model.checkpoints import train_with_checkpoints
from landfall.model.inputs import PAD_INDEX, Inputs
from landfall.model.network import INIT_CHUNK_SIZE, Network
from landfall.model.scoring import with_probabilities
from landfall.model.training import PATIENCE, TRIAL_EPOCHS, Learner, train
from landfall.model.weights import load_network, read_network, build_weights_table
from landfall.model.wide import WideNetwork, init_network
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe
from tests.support import compute_local_gradient, stop_at_commit, collect_sorted_tuples

LAYER_SIZES = (5, 4, 3, 3)
RNG = np.random.default_rng(0)
LABELS = RNG.integers(0, 3, 60)
INPUTS = np.hstack([RNG.random((60, 2)), np.eye(3)[LABELS]])
WEIGHTS = RNG.random(60) * 5
IS_FIT = np.arange(60) < 45
FIRST_AND_LAST_VIEW = View(weighted=False, spans=(range(1), range(4, 5)))


@pytest.fixture
def examples(spark):
    rows = [
        (
            str(n),
            "fit" if is_fit else "holdout",
            int(label),
            float(weight),
            row[:2],
            [2 + int(label)],
        )
        for n, (is_fit, label, weight, row) in enumerate(
            zip(IS_FIT, LABELS, WEIGHTS, INPUTS.tolist())
        )
    ]
    schema = (
        "id string, subset string, label_index int, weight double,"
        " numbers array<double>, indicators array<int>"
    )
    return create_local_dataframe(spark, rows, schema).selectExpr(
        "*", "struct(numbers, indicators) features"
    )


def train_locally(
    network: Network, epochs: int, inputs=INPUTS, weights=WEIGHTS
) -> Network:
    parameters = network.parameters
    first_moment = 0
    second_moment = 0
    for t in range(1, epochs + 1):
        current = Network(network.sizes, parameters)
        gradient = compute_local_gradient(
            current, Inputs.dense(inputs[IS_FIT]), LABELS[IS_FIT], weights[IS_FIT]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        step_size = 0.05 * (1 - 0.999**t) ** 0.5 / (1 - 0.9**t)
        parameters = parameters - step_size * first_moment / (second_moment**0.5 + 1e-8)
    return Network(network.sizes, parameters)


def test_initial_weights_are_seeded_and_truncated():
    network = Network.random((100, 50, 3), seed=2)
    assert (network.parameters == Network.random((100, 50, 3), seed=2).parameters).all()
    assert not any(layer[0].any() for layer in network.layers())
    assert np.abs(network.parameters).max() < 2
    assert network.layers()[0][1:].std() == pytest.approx(0.88, abs=0.03)


@pytest.mark.parametrize(
    "bias", [0, -40], ids=["above the floor", "one label under it"]
)
def test_gradient_matches_finite_differences(bias):
    network = Network(LAYER_SIZES, np.random.default_rng(1).normal(size=51))
    network.layers()[-1][0, 0] = bias
    indicators = np.column_stack(
        [np.where(WEIGHTS > 1, 2 + LABELS, PAD_INDEX), np.full(60, PAD_INDEX)]
    )
    batch = Inputs(INPUTS[:, :2], indicators), LABELS, WEIGHTS
    assert (network.probabilities(batch[0])[:, 0] < 1e-10).all() == bool(bias)

    def compute_loss(delta: np.ndarray) -> float:
        return Network(LAYER_SIZES, network.parameters + delta).tally(*batch)[-1]

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6 for step in np.eye(51) * 1e-6
    ]
    assert compute_local_gradient(network, *batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_densifies_only_narrow_inputs_and_preserves_gradient(monkeypatch):
    network = Network.random((157, 50, 66, 3), seed=2)
    rng = np.random.default_rng(2)
    inputs = Inputs(
        rng.random((60, 23)), rng.choice([PAD_INDEX, *range(23, 157)], (60, 13))
    )
    assert inputs.for_products(157).numbers.shape == (60, 157)
    assert inputs.for_products(10**6) is inputs
    dense_gradient = compute_local_gradient(network, inputs, LABELS, WEIGHTS)
    monkeypatch.setattr("landfall.model.inputs._DENSE_POSITIONS", 0)
    assert dense_gradient == pytest.approx(
        compute_local_gradient(network, inputs, LABELS, WEIGHTS), rel=1e-9
    )


@pytest.mark.parametrize(
    "seen", [range(157), range(1, 157, 2)], ids=["all", "every other"]
)
def test_factoring_out_constant_features_preserves_gradient(seen):
    network = Network.random((len(seen), 50, 66, 3), seed=2)
    rng = np.random.default_rng(2)
    inputs = Inputs(
        rng.random((60, 23)), rng.choice([PAD_INDEX, *range(40, 50)], (60, 13))
    )
    inputs.numbers[:, 3:], inputs.indicators[:, :2] = inputs.numbers[0, 3:], [30, 31]
    assert inputs.condensed().for_products(157).numbers.shape == (13, 60)
    full, condensed = (
        (variant.narrowed(seen), LABELS, WEIGHTS)
        for variant in (inputs, inputs.condensed())
    )
    assert compute_local_gradient(network, *condensed) == pytest.approx(
        compute_local_gradient(network, *full), rel=1e-9
    )
    assert network.tally(*condensed) == pytest.approx(network.tally(*full), rel=1e-12)


def test_high_cardinality_inputs_stay_sparse():
    inputs = Inputs(INPUTS[:, :2], np.arange(2, 62)[:, np.newaxis])
    assert inputs.condensed() is inputs


def test_clipped_probabilities_have_finite_loss_and_zero_gradient():
    network = Network.zeros(LAYER_SIZES)
    network.layers()[-1][0] = [-1000, 0, 1000]
    clipped_batch = (Inputs.dense(INPUTS[:1]), np.array([0]), np.array([2.0]))
    assert network.tally(*clipped_batch)[-1] == pytest.approx(-2 * np.log(1e-10))
    assert not compute_local_gradient(network, *clipped_batch).any()


def test_only_seeded_learner_restarts_after_label_collapse(examples):
    initial = Network.zeros(LAYER_SIZES)
    initial.layers()[-1][0] = [-30, 0, 0]
    unseeded = Learner.start(initial)
    seeded = Learner.start(initial, seed=7)
    with ExampleBlocks(examples) as blocks:
        train(blocks, [unseeded, seeded], PATIENCE)
    assert unseeded.network.probabilities(Inputs.dense(INPUTS))[:, 0].max() < 1e-10
    expected = train_locally(Network.random(LAYER_SIZES, seed=8), PATIENCE)
    assert seeded.network.parameters == pytest.approx(expected.parameters)
    assert (unseeded.restarts, seeded.restarts, len(seeded.history)) == (0, 1, 2)


def test_late_label_collapse_does_not_restart_training(caplog):
    learner = Learner.start(Network.zeros(LAYER_SIZES), seed=7)
    for epoch in range(2 * TRIAL_EPOCHS):
        learner.advance(np.ones(51), 0.05, lost_a_label=epoch > TRIAL_EPOCHS - PATIENCE)
    assert (learner.restarts, learner.updates) == (0, 2 * TRIAL_EPOCHS)
    assert caplog.text.count("a label was lost") == 1


def test_probabilities_are_independent_of_batching():
    network = Network.random((157, 50, 66, 12), seed=2)
    rng = np.random.default_rng(2)
    inputs = Inputs(
        rng.random((301, 23)), rng.choice([PAD_INDEX, *range(23, 157)], (301, 13))
    )
    single_rows = (
        Inputs(row[None].copy(), indices[None, indices != PAD_INDEX])
        for row, indices in zip(*inputs)
    )
    assert (
        network.probabilities(inputs)
        == np.vstack([*map(network.probabilities, single_rows)])
    ).all()


def test_view_excludes_unselected_features(examples):
    narrow = Network.random((2, 4, 3), seed=2)
    actual = dict(
        with_probabilities(
            FIRST_AND_LAST_VIEW.narrowed(examples), narrow, ["id"]
        ).collect()
    )
    expected = narrow.probabilities(Inputs.dense(INPUTS[:, [0, 4]]))
    assert np.array([actual[str(n)] for n in range(60)]) == pytest.approx(expected)


def test_narrowed_inputs_are_reindexed_without_growing():
    inputs = Inputs(np.eye(2), np.array([[2, 5, 9], [3, 4, PAD_INDEX]], np.int32))
    narrow = inputs.narrowed([1, 3, 5])
    assert narrow.numbers.tolist() == [[0], [1]]
    assert narrow.indicators.tolist() == [
        [PAD_INDEX, 2, PAD_INDEX],
        [1, PAD_INDEX, PAD_INDEX],
    ]
    assert narrow.indicators.nbytes == inputs.indicators.nbytes
    assert inputs.narrowed([9, 12]).indicators.tolist() == [
        [PAD_INDEX, PAD_INDEX, 0],
        [PAD_INDEX] * 3,
    ]


@pytest.mark.parametrize("tasks", [2, 7])
def test_distributed_training_matches_local_training(examples, monkeypatch, tasks):
    monkeypatch.setattr("landfall.model.blocks.task_count", lambda *_: tasks)
    monkeypatch.setattr("landfall.model.scoring.BLOCK_ROWS", 4)
    initial = Network.random(LAYER_SIZES, seed=2)
    narrow = Network.random((2, 4, 3), seed=2)
    learners = [Learner.start(initial), Learner.start(narrow, FIRST_AND_LAST_VIEW)]
    with ExampleBlocks(examples, fan_in=2) as blocks:
        train(blocks, learners, epochs=3, measure_every=2)

    expected = train_locally(initial, 3), train_locally(
        narrow, 3, INPUTS[:, [0, 4]], np.ones(60)
    )
    for learner, network in zip(learners, expected):
        assert learner.network.parameters == pytest.approx(
            network.parameters, abs=1e-10
        )
    holdout = Inputs.dense(INPUTS[~IS_FIT]), LABELS[~IS_FIT], WEIGHTS[~IS_FIT]
    user_count, top1_hits, top_k_hits, loss = expected[0].tally(*holdout)
    last_measurement = learners[0].history[-1]
    assert last_measurement == (
        2,
        "holdout",
        top1_hits / user_count,
        top_k_hits / user_count,
        pytest.approx(loss),
    )


def test_training_survives_cache_eviction(spark, examples):
    initial = Network.random(LAYER_SIZES, seed=2)
    learner = Learner.start(initial)
    with ExampleBlocks(examples) as blocks:
        train(blocks, [learner], epochs=2, after_epoch=spark.catalog.clearCache)
    assert learner.network.parameters == pytest.approx(
        train_locally(initial, 2).parameters
    )


def test_training_resumes_from_the_last_complete_checkpoint(
    spark, examples, tmp_path, caplog
):
    initial = Network.random(LAYER_SIZES, seed=2)
    checkpoint_dir = str(tmp_path)
    caplog.set_level("INFO", "landfall")
    with ExampleBlocks(examples) as blocks:
        with stop_at_commit(lambda store: store.facts["updates"] == 8):
            train_with_checkpoints(
                blocks,
                Learner.start(initial),
                11,
                Store(spark, checkpoint_dir),
                every=4,
            )
        resumed = train_with_checkpoints(
            blocks, Learner.start(initial), 11, Store(spark, checkpoint_dir)
        )
    assert "resumes after update 4" in caplog.text
    assert resumed.network.parameters == pytest.approx(
        train_locally(initial, 11).parameters
    )
    assert [measurement.epoch for measurement in resumed.history] == [0, 0, 10, 10]

    caplog.clear()
    with ExampleBlocks(examples.where("id != '0'")) as other_blocks:
        train_with_checkpoints(
            other_blocks, Learner.start(initial), 4, Store(spark, checkpoint_dir)
        )
    assert "resumes" not in caplog.text


def test_task_code_runs_without_the_package_installed(tmp_path):
    script = (
        "import pickle, sys; sys.modules['landfall'] = None;"
        " network, inputs = pickle.load(sys.stdin.buffer); network.probabilities(inputs)"
    )
    payload = cloudpickle.dumps((Network.zeros(LAYER_SIZES), Inputs.dense(INPUTS)))
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_weights_table_round_trip(spark):
    network = Network(LAYER_SIZES, np.arange(51.0))
    assert (
        read_network(build_weights_table(spark, network), LAYER_SIZES).parameters
        == np.arange(51)
    ).all()


def to_wide_network(spark, network: Network, num_numeric_features: int) -> WideNetwork:
    wide = load_network(
        build_weights_table(spark, network), network.sizes, num_numeric_features
    )
    assert wide.core.sizes[0] == num_numeric_features
    return wide


def collect_parameters(spark, network: WideNetwork) -> list[float]:
    return [
        row[-1] for row in collect_sorted_tuples(build_weights_table(spark, network))
    ]


def test_distributed_initialization_matches_local_initialization(spark, as_if_huge):
    sizes = (2 * INIT_CHUNK_SIZE + 7, 2, 3)
    wide = init_network(spark, sizes, numbers=3, seed=5)
    assert wide.parameters.size == Network.zeros((3, 2, 3)).parameters.size
    assert (
        collect_parameters(spark, wide)
        == Network.random(sizes, seed=5).parameters.tolist()
    )


def test_join_scoring_exactly_matches_broadcast_scoring(
    spark, examples, as_if_huge, monkeypatch
):
    monkeypatch.setattr("landfall.model.wide.JOINED_BLOCK_ROWS", 2)
    features_expr = (
        "struct(numbers, filter(indicators, i -> weight > 3) AS indicators) AS features"
    )
    vectors_df = examples.selectExpr("id", features_expr)
    network = Network.random(LAYER_SIZES, seed=2)
    network.input_weights[3] = 0
    wide = load_network(
        build_weights_table(spark, network).where("weight != 0"), LAYER_SIZES, numbers=2
    )
    assert collect_parameters(spark, wide) == network.parameters.tolist()
    broadcast_scores, join_scores = (
        collect_sorted_tuples(with_probabilities(vectors_df, n, ["id"]))
        for n in (network, wide)
    )
    assert len(broadcast_scores) == 60 and join_scores == broadcast_scores
    assert with_probabilities(vectors_df.limit(0), wide, ["id"]).collect() == []


def test_wide_training_matches_local_training(spark, examples, as_if_huge, monkeypatch):
    monkeypatch.setattr("landfall.model.wide.JOINED_BLOCK_ROWS", 4)
    initial = Network.random(LAYER_SIZES, seed=2)
    narrow = Network.random((2, 4, 3), seed=2)
    in_memory_learner = Learner.start(initial)
    wide_learner = Learner.start(to_wide_network(spark, initial, 2))
    view_learner = Learner.start(to_wide_network(spark, narrow, 1), FIRST_AND_LAST_VIEW)
    with ExampleBlocks(examples) as blocks:
        train(blocks, [in_memory_learner, wide_learner], epochs=3, measure_every=2)
        train(blocks, [view_learner], epochs=2, measure_every=None)
    expected = train_locally(initial, 3), train_locally(
        narrow, 2, INPUTS[:, [0, 4]], np.ones(60)
    )
    for learner, network in zip((wide_learner, view_learner), expected):
        assert collect_parameters(spark, learner.network) == pytest.approx(
            network.parameters, abs=1e-10
        )
    assert wide_learner.history == [
        pytest.approx(measurement) for measurement in in_memory_learner.history
    ]


def test_wide_training_supports_resume_and_restart(
    spark, examples, as_if_huge, tmp_path, monkeypatch
):
    monkeypatch.setattr("landfall.model.training.PATIENCE", 2)
    collapsed_network = Network.zeros(LAYER_SIZES)
    collapsed_network.layers()[-1][0] = [-30, 0, 0]
    initial = to_wide_network(spark, collapsed_network, 2)

    def run_training() -> Learner:
        learner = Learner.start(initial, seed=7)
        store = Store(spark, str(tmp_path))
        return train_with_checkpoints(blocks, learner, 4, store, every=2)

    with ExampleBlocks(examples) as blocks:
        with stop_at_commit(lambda store: True, after=True):
            run_training()
        resumed = run_training()
    expected = train_locally(Network.random(LAYER_SIZES, seed=8), 4)
    assert collect_parameters(spark, resumed.network) == pytest.approx(
        expected.parameters
    )
    assert (resumed.restarts, Store(spark, str(tmp_path)).version) == (1, 2)
