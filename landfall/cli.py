"""Command-line interface: `predict` runs the full pipeline, `run` runs one job, `list` lists jobs."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from landfall import plans, streaming
from landfall.plans.ingestion import load_event_files
from landfall.plans.prediction_run import (
    STAGES,
    InputPaths,
    run_prediction,
    build_stage_report,
)
from landfall.presets import FULL_EPOCHS, SEED
from landfall.session import build_session
from landfall.sources.store import Store


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public `(spark, data_dir) -> DataFrame` function."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_job(function):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list(arguments: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = find_jobs().get(arguments.job)
    settings = dict(arguments.settings)
    if job is None:
        raise SystemExit(f"no job is called {arguments.job}; `list` shows them all")
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := set(settings) - set(accepted_params):
        raise SystemExit(
            f"{arguments.job} takes {accepted_params}, not {sorted(unknown_params)}"
        )
    job(build_session(), arguments.data_dir, **settings).show(
        arguments.rows, truncate=40
    )


def _predict(arguments: argparse.Namespace) -> None:
    paths = InputPaths(arguments.sessions, arguments.train_users, arguments.test_users)
    settings = (
        arguments.epochs,
        arguments.seed,
        arguments.stop_after,
        arguments.extra_user_columns,
    )
    stage_results = run_prediction(build_session(), paths, arguments.output, *settings)
    build_stage_report(stage_results).show(truncate=False)
    if final_result := stage_results.get("raw_to_submission"):
        for report in ("metrics", "class_report", "country_counts"):
            final_result.store.read(report).orderBy(1, 2).show()
        print("submission:", *final_result.store.paths("submission"))


def _load_events(arguments: argparse.Namespace) -> None:
    spark = build_session()
    accepted_df = load_event_files(spark, arguments.folder, arguments.output)
    rejected_df = Store(spark, arguments.output).read("quarantine")
    print(
        f"{accepted_df.count()} events accepted, {rejected_df.count()} lines in quarantine"
    )


def _restore(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.output)
    version = store.version - 1 if arguments.version is None else arguments.version
    store.restore(version)
    store.commit()
    print(
        f"version {store.version} of {store.location} now holds what version {version} did"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("landfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    predict = subparsers.add_parser(
        "predict", help="go from raw inputs to a submission"
    )
    for name in InputPaths._fields:
        predict.add_argument(
            f"--{name.replace('_', '-')}", required=True, help="Parquet or CSV"
        )
    predict.add_argument(
        "--output", required=True, help="complete stages found here are reused"
    )
    predict.add_argument("--epochs", type=int, default=FULL_EPOCHS)
    predict.add_argument("--seed", type=int, default=SEED)
    predict.add_argument("--stop-after", choices=STAGES)
    predict.add_argument(
        "--extra-user-columns", help='such as "signup_app string, visits int"'
    )
    predict.set_defaults(command=_predict)

    run = subparsers.add_parser(
        "run", help="run one job on a data folder and show its first rows"
    )
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument(
        "settings", nargs="*", type=_setting, help="such as output=DIR or epochs=200"
    )
    run.add_argument("--rows", type=int, default=25)
    run.set_defaults(command=_run)

    load = subparsers.add_parser(
        "load-events", help="load faulty CSV files with quoted line breaks"
    )
    load.add_argument("folder")
    load.add_argument("--output", required=True)
    load.set_defaults(command=_load_events)

    restore = subparsers.add_parser(
        "restore", help="bring back earlier tables and their submission"
    )
    restore.add_argument("output")
    restore.add_argument(
        "--version", type=int, help="by default the one before the last"
    )
    restore.set_defaults(command=_restore)

    subparsers.add_parser("list", help="show all jobs").set_defaults(command=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
