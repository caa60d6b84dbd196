import os

import pandas as pd
import pytest

from landfall import cli, limits
from landfall.plans import prediction_run
from landfall.plans.matrix import ModelInputs
from landfall.plans.prediction_run import (
    InputPaths,
    raw_to_submission,
    resume_prediction_run,
    run_prediction,
)
from landfall.sources.schemas import INPUT_TABLES, SESSIONS
from landfall.sources.store import Store
from landfall.sources.submission import read_submission
from landfall.sources.tables import read_checked, table_path
from tests.awkward_tables import IDENTICAL_USER_IDS
from tests.support import (
    assert_same_table,
    sample_folder,
    stop_at_commit,
    collect_sorted_tuples,
)


def test_interrupted_run_resumes_with_complete_results(spark, awkward, tmp_path):
    output = str(tmp_path)
    with stop_at_commit(lambda store: store.location.endswith("enrich_users")):
        raw_to_submission(spark, awkward, output, epochs=3)
    assert list(tmp_path.glob("enrich_users/users/*/*.parquet"))

    session_user_ids = pd.read_parquet(table_path(awkward, "sessions")).user_id
    assert collect_sorted_tuples(
        resume_prediction_run(spark, awkward, output, epochs=3)
    ) == [
        (1, "clean_sessions", session_user_ids.count(), True),
        (2, "summarize_sessions", session_user_ids.nunique(), True),
        (3, "enrich_users", 400, False),
        (4, "engineer_features", 400, False),
        (5, "prepare_training_set", 300, False),
        (6, "raw_to_submission", 500, False),
    ]

    ranked_df = raw_to_submission(spark, awkward, output, epochs=3)
    submission_df = read_submission(spark, f"{output}/raw_to_submission/submission")
    assert_same_table(submission_df, ranked_df.drop("probability"))
    by_user = ranked_df.orderBy("rank").toPandas().groupby("id")
    assert (
        by_user.probability.is_monotonic_decreasing.all()
        and (by_user.probability.sum() < 1).all()
    )
    assert (by_user.country.nunique() == 5).all()
    first, second = (
        by_user.get_group(user_id).drop(columns="id").values
        for user_id in IDENTICAL_USER_IDS
    )
    assert (first == second).all()

    def run_and_list_rebuilt_stages(epochs: int) -> list[str]:
        outcomes = run_prediction(spark, InputPaths.in_folder(awkward), output, epochs)
        return [name for name, outcome in outcomes.items() if not outcome.reused]

    assert run_and_list_rebuilt_stages(epochs=2) == ["raw_to_submission"]
    os.utime(table_path(awkward, "test_users"), (0, 0))
    assert run_and_list_rebuilt_stages(epochs=2)[0] == "enrich_users"


@pytest.mark.parametrize("broadcast_bytes, scans", [(2**26, 4), (0, 5)])
def test_session_scans_are_bounded_and_cleaned_sessions_are_not_reread(
    spark, awkward, tmp_path, configure, monkeypatch, broadcast_bytes, scans
):
    configure(limits.BROADCAST_BYTES_SETTING, broadcast_bytes)
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Store.read

    def track_session_reads(df):
        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return (
            df.mapInArrow(count_rows, df.schema) if df.columns == SESSIONS.names else df
        )

    monkeypatch.setattr(
        prediction_run,
        "read_checked",
        lambda *args: track_session_reads(read_checked(*args)),
    )
    monkeypatch.setattr(
        Store, "read", lambda *args: track_session_reads(original_read(*args))
    )
    run_prediction(
        spark, InputPaths.in_folder(awkward), str(tmp_path), stop_after="enrich_users"
    )
    assert rows_read.value == scans * len(
        pd.read_parquet(table_path(awkward, "sessions"))
    )


def test_csv_inputs_without_booking_dates_match_parquet_rankings(
    spark, tmp_path, capsys
):
    data_dir, cli_args = sample_folder("sf0.001"), []
    for name in INPUT_TABLES:
        pdf = pd.read_parquet(table_path(data_dir, name), dtype_backend="pyarrow")
        if "date_first_booking" in pdf:
            pdf["date_first_booking"] = None
        pdf.to_csv(tmp_path / f"{name}.csv", index=False)
        cli_args += [f"--{name.replace('_', '-')}", str(tmp_path / f"{name}.csv")]

    cli.main(["predict", *cli_args, "--output", str(tmp_path / "out"), "--epochs", "3"])
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("top5_accuracy", "f1", "train_count", "submission:")
    )
    csv_rankings_df = Store(spark, str(tmp_path / "out/raw_to_submission")).read(
        "rankings"
    )
    assert_same_table(csv_rankings_df, raw_to_submission(spark, data_dir, epochs=3))


def test_extra_user_columns_become_features(spark, awkward, tmp_path):
    paths = InputPaths.in_folder(str(tmp_path))._replace(
        sessions=table_path(awkward, "sessions")
    )
    for name in ("train_users", "test_users"):
        users_pdf = pd.read_parquet(table_path(awkward, name), dtype_backend="pyarrow")
        extended_pdf = users_pdf.assign(
            app=name, visits=range(len(users_pdf)), undeclared="x"
        )
        extended_pdf.to_parquet(getattr(paths, name))

    last_stage = "prepare_training_set"
    extra_columns = "app string, visits long"
    stages = run_prediction(
        spark,
        paths,
        str(tmp_path),
        stop_after=last_stage,
        extra_user_columns=extra_columns,
    )
    layout = ModelInputs.load(stages[last_stage].store).layout
    assert layout.inline["app"] == ["test_users", "train_users"]
    assert layout.bounds["visits"] == (0, 299) and "undeclared" not in layout.spans


def test_cli_lists_and_runs_jobs(spark, awkward, capsys):
    cli.main(["list"])
    assert "most_active_users" in capsys.readouterr().out
    cli.main(["run", "most_active_users", awkward, "places=1"])
    assert "robot" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="places"):
        cli.main(["run", "most_active_users", awkward, "output=somewhere"])
