"""Categorical features and labels have no cardinality limit."""

from functools import partial

import pytest

from landfall import limits
from landfall.concurrency import run_concurrently
from landfall.operators.encoding import FeatureLayout
from landfall.plans.destination_model import DestinationModel
from landfall.plans.destinations import (
    balanced_resample,
    class_weights,
    weighted_targets,
)
from landfall.plans.destinations_sql import WEIGHTED_TARGETS
from landfall.plans.matrix import (
    ModelInputs,
    build_feature_matrix,
    prepare_training_set,
)
from landfall.plans.matrix_sql import PREPARE_TRAINING_SET
from landfall.plans.prediction_run import raw_to_submission
from landfall.plans.training import train_resampled_network
from landfall.sources.store import Store
from tests.awkward_tables import write_tables
from tests.support import assert_same_table, run_sql

USER_COUNT = 20_100


def user(index: int) -> tuple:
    return (
        f"u{index}",
        None,
        None,
        None,
        30.0,
        None,
        0,
        "en",
        None,
        f"campaign {index:05}",
        None,
    )


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        train_users=[(*user(index), "AB"[index % 2]) for index in range(50)],
        test_users=[user(index) for index in range(50, USER_COUNT)],
    )


def test_supports_distinct_category_per_user(
    spark, awkward, data_dir, tmp_path, configure
):
    examples, rankings, _, _ = run_concurrently(
        spark,
        partial(prepare_training_set, spark, data_dir),
        partial(raw_to_submission, spark, data_dir, epochs=2),
        partial(build_feature_matrix, spark, data_dir, f"{tmp_path}/wide"),
        partial(build_feature_matrix, spark, awkward, f"{tmp_path}/narrow"),
    )
    vectors = dict(examples.select("id", "features").collect())
    # The vector starts with 23 numeric features and four no-event indicators; language is last.
    assert len(vectors) == 50
    assert vectors["u7"][23:] == [1] * 4 + [
        index == 7 for index in range(USER_COUNT)
    ] + [1]
    assert rankings.count() == 2 * (USER_COUNT - 50)

    wide, narrow = (
        Store(spark, f"{tmp_path}/{name}").read("vectors")
        for name in ("wide", "narrow")
    )
    assert wide.dtypes == narrow.dtypes
    assert wide.first().features["size"] > USER_COUNT > narrow.first().features["size"]

    configure(limits.BROADCAST_BYTES_SETTING, 2**22)
    assert_same_table(
        raw_to_submission(spark, data_dir, f"{tmp_path}/out", epochs=2), rankings
    )
    network = DestinationModel.load(
        Store(spark, f"{tmp_path}/out/raw_to_submission")
    ).network
    assert network.sizes[0] > USER_COUNT and network.parameters.size < 5000


@pytest.mark.parametrize(
    "broadcast_bytes", [2**26, 2**22], ids=["by MLlib", "in a table"]
)
def test_resampled_training_does_not_densify_vectors(
    spark, data_dir, configure, monkeypatch, broadcast_bytes
):
    configure(limits.BROADCAST_BYTES_SETTING, broadcast_bytes)
    monkeypatch.delattr(FeatureLayout, "to_dense")
    scores = train_resampled_network(spark, data_dir, iterations=2).toPandas()
    assert scores.groupby("id").probability.sum().tolist() == pytest.approx([1] * 50)


def test_only_models_require_labels_in_memory(
    spark, awkward, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr("landfall.operators.lookup.MAX_FETCH_BYTES", 0)
    assert_same_table(
        weighted_targets(spark, awkward), run_sql(WEIGHTED_TARGETS, awkward)
    )
    examples = prepare_training_set(spark, awkward, str(tmp_path))
    assert_same_table(examples, run_sql(PREPARE_TRAINING_SET, awkward))
    with pytest.raises(ValueError, match="the labels take"):
        ModelInputs.load(Store(spark, str(tmp_path))).dictionary.in_memory()


def test_supports_high_cardinality_labels(spark, tmp_path):
    train_users = [(*user(index), f"{index // 2:05}") for index in range(USER_COUNT)]
    data_dir = write_tables(tmp_path, train_users=train_users)
    last_class = class_weights(spark, data_dir).orderBy("label_index").tail(1)
    assert last_class == [("10049", 10_049, 2, USER_COUNT / 2, USER_COUNT)]
    assert balanced_resample(spark, data_dir).count() == USER_COUNT
