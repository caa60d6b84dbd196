"""End-to-end prediction pipeline, from raw inputs to a submission, in resumable stages.

Each stage commits to its own store under the output path and records its lineage. A later run
reuses a stage only if it was committed and its inputs, settings and upstream build are unchanged.
"""

import logging
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.plans.cleaning import TallyProfile, write_clean_events
from landfall.plans.features import FeatureStatistics, write_features
from landfall.plans.matrix import ModelInputs, store_model_inputs
from landfall.plans.summary import (
    TIME_AGGREGATIONS,
    enrich_with_summary,
    store_summary,
    summarize_packed,
)
from landfall.plans.training import store_evaluation, store_submission, train_model
from landfall.presets import FULL_EPOCHS, SEED, SHORT_EPOCHS
from landfall.sources.schemas import INPUT_TABLES, TABLES
from landfall.sources.scratch import new_scratch_path
from landfall.sources.store import Store
from landfall.sources.tables import (
    fingerprint,
    open_with_schema_check,
    read_checked,
    union_users,
    table_path,
)

log = logging.getLogger(__name__)


class InputPaths(NamedTuple):
    """Paths to the three input tables, each stored as Parquet or CSV with a header."""

    sessions: str
    train_users: str
    test_users: str

    @classmethod
    def in_folder(cls, data_dir: str) -> Self:
        """Return the paths of the input tables in `data_dir`."""
        return cls(*(table_path(data_dir, name) for name in INPUT_TABLES))


class _RunContext(NamedTuple):
    spark: SparkSession
    paths: InputPaths
    epochs: int
    seed: int
    extra_user_columns: str | None

    def source(self, table: str) -> tuple[SparkSession, str, StructType]:
        """Return the reader arguments for an input table. Reused stages never read their inputs."""
        extra = self.extra_user_columns if table != "sessions" else None
        schema = StructType(
            [*TABLES[table], *(StructType.fromDDL(extra) if extra else [])]
        )
        return self.spark, getattr(self.paths, table), schema


def _clean(run: _RunContext, before: None, store: Store) -> None:
    write_clean_events(read_checked(*run.source("sessions")), store)


def _summarize(run: _RunContext, before: Store, store: Store) -> None:
    counts = before.read("tallies")
    store_summary(
        summarize_packed(TallyProfile.of(counts).pack(counts, TIME_AGGREGATIONS)), store
    )


def _enrich(run: _RunContext, before: Store, store: Store) -> None:
    train, test = (
        read_checked(*run.source(table)) for table in ("train_users", "test_users")
    )
    store.write(
        "users", enrich_with_summary(union_users(train, test), before.read("summary"))
    )


def _engineer(run: _RunContext, before: Store, store: Store) -> None:
    write_features(before.read("users"), store)


def _prepare(run: _RunContext, before: Store, store: Store) -> None:
    statistics = FeatureStatistics.from_json(before.facts["statistics"])
    store_model_inputs(before.read("features"), statistics, store).check()


def _submit(run: _RunContext, before: Store, store: Store) -> None:
    inputs = ModelInputs.load(before)
    model = train_model(inputs, store, run.epochs, run.seed)
    store_evaluation(model, inputs.examples, store)
    store_submission(model, inputs.new_users, store)


class Stage(NamedTuple):
    """A pipeline stage, its output tables and its dependencies other than the previous stage."""

    build: Callable[[_RunContext, Store, Store], None]
    results: tuple[str, ...]
    inputs: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


STAGES = {
    "clean_sessions": Stage(_clean, ("events",), inputs=("sessions",)),
    "summarize_sessions": Stage(_summarize, ("summary",)),
    "enrich_users": Stage(
        _enrich,
        ("users",),
        inputs=("train_users", "test_users"),
        settings=("extra_user_columns",),
    ),
    "engineer_features": Stage(_engineer, ("features",)),
    "prepare_training_set": Stage(_prepare, ("fit", "holdout")),
    "raw_to_submission": Stage(_submit, ("rankings",), settings=("epochs", "seed")),
}


class StageOutcome(NamedTuple):
    """A completed stage's store and whether it was reused from an earlier run."""

    store: Store
    reused: bool


def run_prediction(
    spark: SparkSession,
    paths: InputPaths,
    output: str,
    epochs: int = FULL_EPOCHS,
    seed: int = SEED,
    stop_after: str | None = None,
    extra_user_columns: str | None = None,
) -> dict[str, StageOutcome]:
    """Run or resume all stages through `stop_after` and return their outcomes by stage name.

    The last stage's store holds the model, its reports, the rankings and the submission.
    `extra_user_columns` is a DDL string of additional features in both user tables, such as
    "signup_app string, visits int". Strings are one-hot encoded and numbers are scaled.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"no stage is called {stop_after}; there are {', '.join(STAGES)}"
        )
    run = _RunContext(spark, paths, epochs, seed, extra_user_columns)
    for table in INPUT_TABLES:
        open_with_schema_check(*run.source(table))

    outcomes, previous_store = {}, None
    for name, stage in STAGES.items():
        store = Store(spark, f"{output}/{name}")
        lineage = {
            "previous_build": previous_store.facts["build"] if previous_store else None,
            **{
                table: fingerprint(spark, getattr(paths, table))
                for table in stage.inputs
            },
            **{setting: getattr(run, setting) for setting in stage.settings},
        }
        reused = store.facts.get("built_from") == lineage
        log.info("%s stage %s", "reusing" if reused else "building", name)
        if not reused:
            stage.build(run, previous_store, store)
            store.facts.update(built_from=lineage, build=uuid.uuid4().hex)
            store.commit()
        outcomes[name], previous_store = StageOutcome(store, reused), store
        if name == stop_after:
            break
    return outcomes


def build_stage_report(outcomes: dict[str, StageOutcome]) -> DataFrame:
    """Report each stage's output row count and whether the stage was reused."""
    reports = []
    for stage_no, (name, (store, reused)) in enumerate(outcomes.items(), start=1):
        result = reduce(DataFrame.unionByName, map(store.read, STAGES[name].results))
        reports.append(
            result.selectExpr(
                f"{stage_no} AS stage_no",
                f"'{name}' AS stage",
                "count(*) AS row_count",
                f"{reused} AS reused",
            )
        )
    return reduce(DataFrame.unionByName, reports)


def raw_to_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = SHORT_EPOCHS,
) -> DataFrame:
    """Run the full pipeline on `data_dir` and return each new user's top five destinations."""
    paths = InputPaths.in_folder(data_dir)
    outcomes = run_prediction(spark, paths, output or new_scratch_path(spark), epochs)
    return outcomes["raw_to_submission"].store.read("rankings")


def resume_prediction_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = SHORT_EPOCHS,
    pause_after: str = "summarize_sessions",
) -> DataFrame:
    """Run the pipeline through `pause_after`, resume it and report which stages were reused."""
    paths = InputPaths.in_folder(data_dir)
    output = output or new_scratch_path(spark)
    run_prediction(spark, paths, output, epochs, stop_after=pause_after)
    return build_stage_report(run_prediction(spark, paths, output, epochs))
