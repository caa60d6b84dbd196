"""Runs initialized from stored weights must match single-machine training.

The exports are synthetic test data, including their malformed lines.
"""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from landfall.model.inputs import Inputs
from landfall.model.network import Network
from landfall.model.training import Learner
from landfall.plans.backtest import backtest_by_signup_year
from landfall.plans.destination_model import DestinationModel
from landfall.plans.export_run import csv_to_submission, score_exports_with_saved_model
from landfall.plans.matrix_sql import FEATURE_DICTIONARY, PREPARE_TRAINING_SET
from landfall.plans.summary import enrich_with_summary
from landfall.sources.schemas import SESSIONS
from landfall.sources.store import Store
from landfall.sources.submission import read_submission
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_table,
    compute_local_gradient,
    run_sql,
    collect_sorted_tuples,
)

EPOCHS = 4
STORED_NETWORK = Network.random((60, 50, 66, 8), seed=1)
WEIGHT_ROWS = [
    (layer_number, *units, weight)
    for layer_number, layer in enumerate(STORED_NETWORK.layers(), 1)
    for units, weight in np.ndenumerate(layer[1:])
]


def train_network(vectors: np.ndarray, examples, num_labels: int) -> Network:
    initial_network = Network.zeros((vectors.shape[1], 50, 66, num_labels))
    for layer, stored_layer in zip(initial_network.layers(), STORED_NETWORK.layers()):
        layer[:] = stored_layer[: layer.shape[0], : layer.shape[1]]
    learner = Learner.start(initial_network)
    batch = Inputs.dense(vectors), examples.label_index.values, examples.weight.values
    for _ in range(EPOCHS):
        learner.update(compute_local_gradient(learner.network, *batch), 0.05)
    return learner.network


def user(user_id: str, signup_date: date | None, age: float, label: str) -> tuple:
    return user_id, signup_date, None, None, age, *[None] * 6, label


def test_undeclared_columns_are_appended_to_base_features(spark, tmp_path):
    rng = random.Random(1)
    codes = ["10", "9", "x", "NaN"]
    users = [
        (f"u{n:02}", rng.randint(20, 60), n % 5, rng.choice(codes), "ABC"[n % 3])
        for n in range(30)
    ]
    train = ["country_destination,a.b`c,id,split,age,Age"]
    train += [
        f"{label},,{uid},{code},{age},{visits}"
        for uid, age, visits, code, label in users
    ]
    test = ["Age,id,age,split", "replaced,u00,30,y", "too,few"]
    test += [f"{visits},{uid},{age},{code}" for uid, age, visits, code, _ in users]
    events = [
        ",".join(SESSIONS.names),
        "u01,search,,,iPhone,5",
        "u01,search,,,iPhone,5 sec",
    ]
    for name, lines in {
        "users/train": train,
        "users/test": test,
        "events/log": events,
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    labelled_users = [user(uid, None, age, label) for uid, age, _, _, label in users]
    data_dir = write_tables(
        tmp_path / "in",
        sessions=[("u01", "search", None, None, "iPhone", 5.0)],
        train_users=labelled_users,
        test_users=[row[:-1] for row in labelled_users],
        start_weights=WEIGHT_ROWS,
    )

    examples = run_sql(PREPARE_TRAINING_SET, data_dir).sort_by("id").to_pandas()
    extra_features = [
        [u[2] / 4, 0, *(u[3] == level for level in ("10", "9", "x"))] for u in users
    ]
    vectors = np.hstack([np.stack(examples.features), extra_features])
    is_fit = examples.subset == "fit"
    probs = train_network(vectors[is_fit], examples[is_fit], 3).probabilities(
        Inputs.dense(vectors)
    )
    expected = [
        (uid, rank, "ABC"[label], pytest.approx(user_probs[label]))
        for uid, user_probs in zip(examples.id, probs)
        for rank, label in enumerate(np.argsort(-user_probs), 1)
    ]
    export_dirs = f"{tmp_path}/events", f"{tmp_path}/users"
    ranked_df = csv_to_submission(
        spark, data_dir, f"{tmp_path}/out", EPOCHS, *export_dirs
    )
    assert collect_sorted_tuples(ranked_df) == expected

    store = Store(spark, f"{tmp_path}/out")
    submission_df = read_submission(spark, *store.paths("submission"))
    assert_same_table(submission_df, ranked_df.drop("probability"))
    assert [row.line_text for row in store.read("user_quarantine").collect()] == [
        "too,few"
    ]
    assert store.read("event_quarantine").first().reason == "no valid secs_elapsed"
    column_types = [column[1:] for column in store.facts["further_columns"]]
    assert column_types == [["Age", "double"], ["a.b`c", "double"], ["split", "string"]]
    test_users_df = enrich_with_summary(
        store.read("users").where("split = 'test'"), store.read("summary")
    )
    rescored_df = DestinationModel.load(store).score_enriched(test_users_df, ["id"])
    assert np.array(
        [row[1] for row in collect_sorted_tuples(rescored_df)]
    ) == pytest.approx(probs)


def test_later_exports_are_scored_with_saved_model_schema(spark, tmp_path):
    users = [
        (f"u{n:02}", 20.0 + n, n % 5, "xy"[n % 2], "ABC"[n % 3]) for n in range(30)
    ]
    train = [
        "id,age,visits,wallet,country_destination",
        *(",".join(map(str, u)) for u in users),
    ]
    test = ["it's,visits,id,age", "1,8,u00,20", "a,many,u01,21", ",,u02,22", "too,few"]
    for name, lines in {
        "first/train": train,
        "later/test": test,
        "later/train": train,
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    labelled_users = [user(uid, None, age, label) for uid, age, _, _, label in users]
    data_dir = write_tables(
        tmp_path / "in", train_users=labelled_users, start_weights=WEIGHT_ROWS
    )

    examples = run_sql(PREPARE_TRAINING_SET, data_dir).sort_by("id").to_pandas()
    base_features = np.stack(examples.features)
    is_fit = examples.subset == "fit"
    vectors = np.hstack(
        [base_features, [[u[2] / 4, u[3] == "x", u[3] == "y"] for u in users]]
    )
    # visits = 8 is outside the fitted range. Non-numeric, blank and absent values all encode as 0.
    test_inputs = Inputs.dense(
        np.hstack([base_features[:3], [[2, 0, 0], [0, 0, 0], [0, 0, 0]]])
    )
    probs = train_network(vectors[is_fit], examples[is_fit], 3).probabilities(
        test_inputs
    )

    model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/out"
    csv_to_submission(
        spark, data_dir, model_dir, EPOCHS, users_folder=f"{tmp_path}/first"
    )
    ranked_df = score_exports_with_saved_model(
        spark, data_dir, output_dir, model_dir, users_folder=f"{tmp_path}/later"
    )
    assert collect_sorted_tuples(ranked_df) == [
        (uid, rank, "ABC"[label], pytest.approx(user_probs[label]))
        for uid, user_probs in zip(examples.id, probs)
        for rank, label in enumerate(np.argsort(-user_probs), 1)
    ]
    store = Store(spark, output_dir)
    assert collect_sorted_tuples(store.read("column_changes")) == [
        ("it's", None, "new", 2, 2),
        ("visits", "double", "no longer numeric", 2, 1),
        ("wallet", "string", "absent", 0, 0),
    ]
    assert_same_table(
        read_submission(spark, f"{output_dir}/submission"),
        ranked_df.drop("probability"),
    )
    assert (
        store.read("user_quarantine").count() == 1
        and Store(spark, model_dir).version == 1
    )


def test_backtest_scores_each_year_with_model_trained_on_prior_years(spark, tmp_path):
    # These dates share every feature except the year, so later users differ only by year.
    signup_dates = [date(2015, 3, 3), date(2020, 3, 3), date(2026, 3, 3)]
    rng = random.Random(2)
    users = [
        user(f"{day.year} {age}", day, age, rng.choice("AAABBCDEFGH"[: 9 + index]))
        for index, day in enumerate(signup_dates)
        for age in range(20, 60)
    ]
    undated = user("undated", None, 5, "Z")
    data_dir = write_tables(
        tmp_path,
        train_users=[*users, undated],
        test_users=[undated[:-1]],
        start_weights=WEIGHT_ROWS,
    )

    expected = []
    for day in signup_dates[1:]:
        train, test = [u for u in users if u[1] < day], [
            u for u in users if u[1] == day
        ]
        train_dir = write_tables(tmp_path / str(day), train_users=train)
        examples = run_sql(PREPARE_TRAINING_SET, train_dir).sort_by("id").to_pandas()
        labels, counts = zip(*sorted(Counter(u[-1] for u in train).items()))
        feature_metadata = (
            run_sql(FEATURE_DICTIONARY, train_dir).sort_by("position").to_pandas()
        )
        is_year = (
            feature_metadata[feature_metadata.in_model]
            .feature.str.contains("year")
            .values
        )
        vectors = np.stack(examples.features)
        test_inputs = Inputs.dense(vectors[: len(test)] * ~is_year)
        probs = train_network(vectors, examples, len(labels)).probabilities(test_inputs)
        priors = np.tile(counts, (40, 1))
        scores_by_method = {
            "constant": priors,
            "network": probs,
            "prior_corrected": probs * priors,
        }
        for method, scores in scores_by_method.items():
            top_labels = [
                [labels[i] for i in np.argsort(-row, kind="stable")[:5]]
                for row in scores
            ]
            ranks = [
                top5.index(u[-1]) + 1
                for u, top5 in zip(test, top_labels)
                if u[-1] in top5
            ]
            sums = (
                ranks.count(1),
                len(ranks),
                sum(1 / math.log2(rank + 1) for rank in ranks),
            )
            expected.append(
                (day.year, method, len(train), 40, *(total / 40 for total in sums))
            )
    actual_df = backtest_by_signup_year(spark, data_dir, EPOCHS)
    assert collect_sorted_tuples(actual_df) == [pytest.approx(row) for row in expected]


def test_backtest_is_empty_for_single_signup_year(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, train_users=[user("u", date(2020, 1, 1), 30, "A")]
    )
    assert backtest_by_signup_year(spark, data_dir).collect() == []
