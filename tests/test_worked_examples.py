"""Check jobs against hand-computed results to catch errors shared with their reference SQL.

All rows are synthetic, including the malformed CSV lines.
"""

from datetime import date
from functools import partial
from math import nan

import pytest

from landfall.cli import find_jobs
from landfall.plans.features import apply_saved_statistics, fit_and_apply_features
from landfall.plans.inferred_features import csv_to_inferred_features
from landfall.plans.summary import enrich_users
from landfall.sources.schemas import TEST_USERS
from landfall.sources.store import Store
from tests.awkward_tables import write_tables
from tests.support import collect_sorted_tuples

DAY = date(2020, 2, 29)
EVENTS = [
    (None, "show", "view", "view", "iPhone", 1.0),
    ("a", "show", "view", "map", "iPhone", 10.0),
    ("a", "show", "view", "map", "iPhone", 20.0),
    ("a", "show", "click", None, None, nan),
    ("a", "show", None, None, "iPhone", 30.0),
    ("b", "show", None, None, "iPhone", 40.0),
    ("b", None, "message_post", "text", "iPhone", 5.0),
    ("c", "lookup", None, None, "Tablet", 100.0),
    ("stranger", None, None, None, "Tablet", 7.0),
    ("stranger", "ping", None, None, "Tablet", None),
]
SESSION_LINES = [
    "n,gappy,decimal,text,nothing,secs",
    "1,2,3,4,,5",
    '-7,,3.5,"4,5",NaN,',
    "",
    "cut,off",
    'x,"open,x,x,x,x',
    "8,9,1,1,,41 sec",
]
USER_LINES = [
    ",".join(TEST_USERS.names),
    'u,2020-02-29,," F ",NaN,"",007,en,,,"""B"""',
    "u,2021-02-29,,,,,,,,,",
    "u,,,,25-34,,,,,,",
    ",,,,,,,,,,",
    "u,,,,,,,,,,,XA",
]


def user(
    user_id: str, gender: str | None, age: float | None, language: str = "en"
) -> tuple:
    return (
        user_id,
        DAY,
        None,
        gender,
        age,
        "email",
        0,
        language,
        "direct",
        None,
        "Browser",
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        sessions=EVENTS,
        train_users=[
            (*user("a", "F", 20.0), "XA"),
            (*user("b", "F", 30.0, "fr"), "XA"),
            (*user("c", "M", 2014.0), "NDF"),
            (*user("d", None, nan, "fr"), "NDF"),
        ],
        test_users=[user("d", "M", 80.0)],
        session_lines=[
            (n, "s.csv", n, text) for n, text in enumerate(SESSION_LINES, 1)
        ],
        user_lines=[(n, "test.csv", n, text) for n, text in enumerate(USER_LINES, 1)],
    )


# Maps each job name to a filter predicate on its output and the expected matching rows.
EXPECTED_RESULTS = {
    "imputation_audit": (
        "true",
        [
            (0, "raw", 10, 1, 2, 5, 6, 1, 2),
            (1, "has_user", 9, 0, 2, 5, 6, 1, 2),
            (2, "action_default", 9, 0, 0, 5, 6, 1, 2),
            (3, "user_mode", 9, 0, 0, 4, 4, 1, 2),
            (4, "action_mode", 9, 0, 0, 2, 2, 1, 2),
            (5, "overrides", 9, 0, 0, 1, 1, 1, 2),
            (6, "missing_default", 9, 0, 0, 0, 0, 1, 2),
            (7, "median", 9, 0, 0, 0, 0, 1, 1),
        ],
    ),
    # With one "view" masked, the other loses the tie-break to "click". Both "map"s are recovered.
    "imputation_backtest": (
        "stage = 'user_mode'",
        [
            ("user_mode", "action_detail", 3, 2, 2, 1.0),
            ("user_mode", "action_type", 4, 3, 0, 0.0),
        ],
    ),
    "unrepairable_actions": (
        "true",
        [
            ("lookup", "action_detail", 1, True),
            ("lookup", "action_type", 1, True),
            ("ping", "action_detail", 1, False),
            ("ping", "action_type", 1, False),
            ("ping", "secs_elapsed", 1, False),
        ],
    ),
    "user_action_top_values": (
        "true",
        [
            ("a", "show", "action_detail", "map", 2, 1, True),
            ("a", "show", "action_type", "view", 2, 1, True),
            ("b", "message", "action_detail", "text", 1, 1, True),
            ("b", "message", "action_type", "message_post", 1, 1, True),
        ],
    ),
    "validate_inputs": (
        "true",
        [
            ("age_over_80", 5, 1),
            ("id_in_both", 5, 2),
            ("no_device", 10, 1),
            ("no_user", 10, 1),
            ("null_action_not_message", 10, 1),
            ("type_detail_apart", 10, 1),
            ("unknown_user", 10, 2),
            ("unrepaired_null", 5, 1),
        ],
    ),
    # Gender fully determines the label (1 bit of mutual information). Language gives 0 bits.
    "feature_information": (
        "feature IN ('gender', 'language')",
        [("gender", 3, pytest.approx(1)), ("language", 2, pytest.approx(0))],
    ),
    "infer_csv_schema": (
        "file_name = 's.csv'",
        [
            ("session_lines", "s.csv", 1, "n", "bigint", 0),
            ("session_lines", "s.csv", 2, "gappy", "double", 1),
            ("session_lines", "s.csv", 3, "decimal", "double", 0),
            ("session_lines", "s.csv", 4, "text", "string", 0),
            ("session_lines", "s.csv", 5, "nothing", "double", 3),
            ("session_lines", "s.csv", 6, "secs", "string", 1),
        ],
    ),
    "csv_load_report": (
        "true",
        [
            ("session_lines", "s.csv", 7, 2, 2, 1, 2),
            ("user_lines", "test.csv", 6, 1, 1, 3, 1),
        ],
    ),
    "ingest_users_csv": (
        "true",
        [
            (
                "test.csv",
                "test",
                "u",
                DAY,
                None,
                " F ",
                None,
                None,
                7,
                "en",
                None,
                None,
                '"B"',
                None,
            )
        ],
    ),
}


def _assert_job_output(spark, data_dir: str, name: str) -> None:
    predicate, expected = EXPECTED_RESULTS[name]
    assert (
        collect_sorted_tuples(find_jobs()[name](spark, data_dir).where(predicate))
        == expected
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(spark, folder, with_siblings, name):
    with_siblings(partial(_assert_job_output, spark, folder))


def test_fitted_bin_edges_and_imputed_age_are_saved_and_applied(
    spark, folder, tmp_path
):
    features_df = fit_and_apply_features(spark, folder, str(tmp_path))
    # Counts are 4, 2, 1, 0, 0, durations 85, 45, 100, 0, 0, and capped ages 20, 30, 80, 80.
    stats = Store(spark, f"{tmp_path}/statistics").facts["statistics"]
    assert stats["edges"] == {
        "action_count": [1.5, 2, 3],
        "duration": [85],
        "avg_duration": [22.5],
    }
    columns = "id", "age", "age_group", "action_count_quartile", "duration_group"
    assert collect_sorted_tuples(
        features_df.where("split = 'train'").select(*columns)
    ) == [
        ("a", 20, 2, 4, 1),
        ("b", 30, 2, 2, 1),
        ("c", 80, 4, 1, 2),
        ("d", 55, 0, 0, 0),
    ]
    subset_df = enrich_users(spark, folder).where("id IN ('b', 'd')")
    actual_df = apply_saved_statistics(subset_df, f"{tmp_path}/statistics")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        features_df.where("id IN ('b', 'd')")
    )


def test_undeclared_csv_columns_become_features_with_inferred_types(spark, tmp_path):
    files = {
        "train_1.csv": "country_destination,id,visits,App\nXA,a,9,x\nXA,a,2,7\nXA,b,4,ios\n,c,1,x",
        "test_1.csv": 'id,app,visits,"it\'s, `odd`",age\nd,NaN,3,5,\ne,web,,5,\nf,,,,\ng,,,,old',
        "test_2.csv": "id,twice,twice\nh,1,2",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    features_df = csv_to_inferred_features(
        spark, "", f"{tmp_path}/out", f"{tmp_path}/in"
    )
    assert collect_sorted_tuples(features_df) == [
        ("test", "d", "it's, `odd`", None, 0),
        ("test", "d", "visits", None, 0.5),
        ("test", "e", "app", "web", 1),
        ("test", "e", "it's, `odd`", None, 0),
        ("train", "a", "App", "7", 1),
        ("train", "a", "visits", None, 0),
        ("train", "b", "App", "ios", 1),
        ("train", "b", "visits", None, 1),
    ]
    store = Store(spark, f"{tmp_path}/out")
    assert collect_sorted_tuples(store.read("quarantine").select("reason")) == [
        ("no usable header",),
        ("no valid age",),
        ("no valid country_destination",),
    ]
    assert store.read("users").dtypes[5:] == [
        ("App", "string"),
        ("app_2", "string"),
        ("it's, `odd`", "double"),
        ("visits", "double"),
    ]
    vectors = dict(store.read("vectors").select("id", "features").collect())
    assert (vectors["b"], vectors["f"]) == ((5, [1, 3], [1, 1]), (5, [], []))
