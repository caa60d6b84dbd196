"""Validate the training jobs using holdout metrics and local reference computations."""

from functools import cache, partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from landfall.concurrency import run_concurrently
from landfall.model.inputs import Inputs
from landfall.model.network import Network
from landfall.model.training import Learner
from landfall.operators.encoding import LayoutMismatchError
from landfall.operators.evaluation import explode_label_probabilities
from landfall.plans import experiments, matrix, prior_correction, training
from landfall.plans.destination_model import DestinationModel
from landfall.plans.matrix_sql import PREPARE_TRAINING_SET
from landfall.plans.prediction_run import raw_to_submission
from landfall.plans.scoring import score_new_users
from landfall.sources.store import Store
from landfall.sources.submission import read_submission
from landfall.sources.tables import table_path
from tests.support import (
    assert_same_table,
    compute_local_gradient,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module", autouse=True)
def inputs_prepared_once():
    cached_model_inputs = cache(matrix.model_inputs)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "model_inputs", cached_model_inputs)
        patch.setattr(experiments, "model_inputs", cached_model_inputs)
        patch.setattr(prior_correction, "model_inputs", cached_model_inputs)
        yield


@pytest.fixture(scope="module")
def runs(spark, sample, awkward, tmp_path_factory):
    """Run the training jobs concurrently and return their results and three of their stores."""
    run_concurrently(
        spark, *(partial(training.model_inputs, spark, d) for d in (sample, awkward))
    )
    model_dir, refit_dir, prior_dir = (
        str(tmp_path_factory.mktemp("model")) for _ in range(3)
    )
    jobs = {
        "weighted": partial(
            training.train_destination_network, spark, sample, model_dir
        ),
        "resampled": partial(training.train_resampled_network, spark, sample),
        "refit": partial(training.refit_on_all_users, spark, sample, refit_dir),
        "corrected": partial(
            prior_correction.prior_corrected_submission, spark, sample, prior_dir
        ),
        "new_users": partial(score_new_users, spark, sample),
        "whole_run": partial(raw_to_submission, spark, sample),
        "history": partial(training.training_history, spark, awkward),
        "resumed": partial(training.resume_training, spark, awkward),
        "weighting": partial(experiments.compare_class_weighting, spark, sample),
        "booking": partial(experiments.compare_booking_features, spark, sample),
        "widths": partial(experiments.compare_network_widths, spark, sample),
        "baselines": partial(experiments.compare_with_baselines, spark, sample),
    }
    results = dict(zip(jobs, run_concurrently(spark, *jobs.values())))
    stores = {"store": model_dir, "refit_store": refit_dir, "prior_store": prior_dir}
    return SimpleNamespace(
        **results, **{name: Store(spark, path) for name, path in stores.items()}
    )


def mean_recall(scores: pd.DataFrame) -> pd.Series:
    assert np.allclose(scores.groupby("id").probability.sum(), 1)
    top1 = scores.loc[scores.groupby("id").probability.idxmax()]
    is_correct = top1.country == top1.country_destination
    return (
        is_correct.groupby([top1.subset, top1.country_destination])
        .mean()
        .groupby("subset")
        .mean()
    )


def test_weighted_network_learns_rare_destinations(runs):
    scores, store = runs.weighted, runs.store
    recall = mean_recall(scores.toPandas())
    assert recall["fit"] >= 0.5 and recall["holdout"] >= 0.2

    fit_loss = [
        row[-1]
        for row in collect_sorted_tuples(store.read("history").where("subset = 'fit'"))
    ]
    assert len(fit_loss) == 5 and fit_loss == sorted(fit_loss, reverse=True)
    accuracy = store.read("metrics").where("subset = 'holdout'").first().top1_accuracy
    average = store.read("class_report").where("scope = 'average'").first()
    assert average.recall == pytest.approx(accuracy)


def test_reloaded_model_reproduces_scores(spark, sample, runs):
    scores, store = runs.weighted, runs.store
    model = DestinationModel.load(store)
    inputs = training.model_inputs(spark, sample)

    def score_vectors(vectors):
        return explode_label_probabilities(
            model.score(vectors, ["id"]), model.labels, ["id"]
        )

    assert collect_sorted_tuples(
        score_vectors(inputs.examples)
    ) == collect_sorted_tuples(scores.select("id", "country", "probability"))
    new_user_scores = score_new_users(spark, sample, model=store.location)
    assert_same_table(new_user_scores, score_vectors(inputs.new_users))
    assert_same_table(new_user_scores, runs.new_users)


def test_end_to_end_submission_matches_top_five_network_scores(runs):
    scores = runs.new_users.toPandas().sort_values(
        ["id", "probability"], ascending=[True, False]
    )
    expected = scores.groupby("id").head(5)
    actual = runs.whole_run.orderBy("id", "rank").toPandas()
    assert list(actual.country) == list(expected.country)
    assert list(actual.probability) == pytest.approx(list(expected.probability))
    assert actual[actual["rank"] == 1].country.nunique() > 5


def test_prior_corrected_submission_beats_constant_baseline(spark, sample, runs):
    labels = (
        pd.read_parquet(table_path(sample, "train_users"))
        .set_index("id")
        .country_destination
    )
    class_counts = labels.value_counts()
    rankings = runs.corrected.toPandas()
    network_probs = runs.weighted.toPandas().set_index(["id", "country"]).probability
    unnormalized = network_probs.mul(class_counts, level="country")
    labelled = rankings[rankings.subset != "test"].set_index(["id", "country"])
    assert labelled.network_probability.values == pytest.approx(
        network_probs[labelled.index].values
    )
    expected = (unnormalized / unnormalized.groupby("id").sum())[labelled.index]
    assert labelled.probability.values == pytest.approx(expected.values)

    holdout = rankings[rankings.subset == "holdout"]
    predictions = {
        "constant": class_counts.index[holdout["rank"] - 1],
        "corrected": holdout.country,
    }
    metrics = {}
    for model, predicted in predictions.items():
        hit_ranks = holdout["rank"][labels[holdout.id].values == predicted]
        user_count = holdout.id.nunique()
        metrics[model] = (
            user_count,
            (hit_ranks == 1).sum() / user_count,
            (1 / np.log2(hit_ranks + 1)).sum() / user_count,
        )
    assert (np.subtract(metrics["corrected"], metrics["constant"])[1:] > 0).all()
    for model, *reported in collect_sorted_tuples(runs.prior_store.read("metrics")):
        assert reported == pytest.approx(metrics[model])
    submission = read_submission(spark, f"{runs.prior_store.location}/submission")
    assert_same_table(
        submission, runs.corrected.where("subset = 'test'").select(*submission.columns)
    )


def test_model_rejects_mismatched_feature_layout(spark, awkward, runs):
    with pytest.raises(LayoutMismatchError):
        DestinationModel.load(runs.store).score(
            training.model_inputs(spark, awkward).examples, []
        )


def test_resampled_network_learns_rare_destinations(runs):
    recall = mean_recall(runs.resampled.toPandas())
    assert recall["fit"] >= 0.4 and recall["holdout"] >= 0.2


def test_refit_trains_on_all_labelled_users(sample, runs):
    rankings, store = runs.refit, runs.refit_store
    recall_sql = """
        SELECT avg((country = country_destination)::INT) AS recall
        FROM ranked JOIN train_users USING (id)
        WHERE split = 'train' AND rank = 1 GROUP BY country_destination
    """
    assert rankings.count() == 2500 * 5
    assert np.mean(run_sql(recall_sql, sample, ranked=rankings)["recall"]) >= 0.5
    assert (
        "submission" in store
        and store.read("history").where("subset != 'fit'").isEmpty()
    )


@pytest.fixture(scope="module")
def local_run(awkward):
    """Train locally and return the network after each of 51 updates, plus the example subsets."""
    examples = run_sql(PREPARE_TRAINING_SET, awkward).to_pandas()
    subsets = {
        name: (
            Inputs.dense(np.stack(rows.features)),
            rows.label_index.values,
            rows.weight.values,
        )
        for name, rows in examples.groupby("subset")
    }
    initial_network = Network.zeros(
        (len(examples.features[0]), 50, 66, examples.label_index.nunique())
    )
    weights = pd.read_parquet(table_path(awkward, "start_weights"))
    for layer_no, layer in enumerate(initial_network.layers(), 1):
        rows = weights[
            (weights.layer == layer_no) & weights.from_unit.between(0, len(layer) - 2)
        ]
        rows = rows[rows.to_unit < layer.shape[1]]
        layer[rows.from_unit + 1, rows.to_unit] = rows.weight
    learner = Learner.start(initial_network)
    networks = []
    for _ in range(51):
        learner.update(compute_local_gradient(learner.network, *subsets["fit"]), 0.05)
        networks.append(learner.network)
    return networks, subsets


def test_training_history_matches_local_run(runs, local_run):
    networks, subsets = local_run
    history = collect_sorted_tuples(runs.history)
    assert [row[:2] for row in history] == [
        (e, s) for e in range(0, 51, 10) for s in subsets
    ]
    for epoch, subset, *actual in history:
        user_count, top1_hits, top5_hits, loss = networks[epoch].tally(*subsets[subset])
        assert actual == pytest.approx(
            [top1_hits / user_count, top5_hits / user_count, loss], rel=1e-8
        )


def test_resumed_weights_match_uninterrupted_run(runs, local_run):
    weights = [row[-1] for row in collect_sorted_tuples(runs.resumed)]
    assert weights == pytest.approx(local_run[0][49].parameters, abs=1e-7)


def totals_by_variant(counts: pd.DataFrame) -> pd.DataFrame:
    assert len(counts) == 2 * 2 * 12
    assert (
        (counts.hits <= counts.top5_hits) & (counts.top5_hits <= counts.support)
    ).all()
    groups = counts.assign(recall=counts.hits / counts.support).groupby(
        ["variant", "subset"]
    )
    totals = groups.agg(
        {"support": "sum", "predicted": "sum", "hits": "sum", "recall": "mean"}
    )
    assert (totals.support == totals.predicted).all()
    return totals


def test_class_weights_trade_accuracy_for_recall(runs):
    totals = totals_by_variant(runs.weighting.toPandas())
    assert totals.recall["weighted", "fit"] > max(
        totals.recall["unweighted", "fit"], 0.5
    )
    assert totals.hits["unweighted", "holdout"] > totals.hits["weighted", "holdout"]


def test_booking_features_inflate_accuracy(runs):
    totals = totals_by_variant(runs.booking.toPandas())
    accuracy = totals.hits / totals.support
    assert accuracy["with_booking", "holdout"] > max(
        accuracy["without_booking", "holdout"], 0.7
    )
    default_accuracy = (
        runs.store.read("metrics").where("subset = 'holdout'").first().top1_accuracy
    )
    assert accuracy["without_booking", "holdout"] == pytest.approx(default_accuracy)


def test_selects_width_with_lowest_holdout_loss(runs):
    results = runs.widths.orderBy("first_layer").toPandas()
    default_metrics = runs.store.read("metrics").where("subset = 'fit'").first()
    assert list(results.second_layer) == [33, 66, 133]
    assert list(results.chosen) == list(
        results.holdout_loss == results.holdout_loss.min()
    )
    assert (results.fit_loss < default_metrics.total_weight * np.log(12)).all()
    assert (results.fit_users[1], results.fit_loss[1]) == pytest.approx(
        (default_metrics.users, default_metrics.loss)
    )


def test_prior_correction_improves_ndcg(runs):
    results = runs.baselines.toPandas()
    holdout = results[results.subset == "holdout"].set_index("model")
    assert len(holdout) == 4 and holdout.users.nunique() == 1
    assert holdout.ndcg["network_with_prior"] > max(
        holdout.ndcg[["network", "commonest"]]
    )
