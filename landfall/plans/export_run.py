"""End-to-end pipeline for malformed CSV exports, using undeclared user columns as extra features.

An extra column can have any name, so the pipeline aliases it to `~` plus its index among the sorted
names. Aliases sort after all declared columns and preserve the order of the original names.
The saved model stores these names and types, so it can score later exports despite schema drift.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr

from landfall.concurrency import run_concurrently
from landfall.functions.csv_fields import TYPE_PATTERNS, matches_sql, strict_cast_sql
from landfall.functions.literals import text_sql
from landfall.operators.encoding import FeatureLayout, validate_vectors
from landfall.operators.lookup import Lookup
from landfall.operators.records import parse_file_headers, read_lines
from landfall.plans.destination_model import DestinationModel
from landfall.plans.features import transform_features, fit_transform_features
from landfall.plans.inferred_features import validate_user_lines, get_latest_users
from landfall.plans.ingestion import (
    QUARANTINE_COLUMNS,
    USER_COLUMNS,
    parse_session_lines,
    classify_lines,
)
from landfall.plans.matrix import ModelInputs, store_model_inputs
from landfall.plans.summary import enrich_with_summary, summarize_raw
from landfall.plans.training import (
    build_initial_network,
    store_evaluation,
    store_submission,
    train_model,
)
from landfall.presets import SHORT_EPOCHS
from landfall.sources.schemas import SESSIONS, TRAIN_USERS
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.tables import read_table, create_local_dataframe

_EXTRA_COLUMN_PREFIX = "~"


class ExtraColumn(NamedTuple):
    """An undeclared column: its alias in the layout (`feature`), source `name` and data type."""

    feature: str
    name: str
    kind: str


def _profile_undeclared_columns(users: DataFrame, headers: Lookup) -> DataFrame:
    """Count the non-null and non-numeric values of each undeclared column in a valid header."""
    header_columns = headers.table.selectExpr(
        "explode(names) AS name", "string(NULL) AS text"
    )
    undeclared = header_columns.where(~col("name").isin(TRAIN_USERS.names))
    column_values = undeclared.union(users.select(explode("known")))
    non_numeric_count_sql = (
        f"count_if(NOT {matches_sql('text', TYPE_PATTERNS['double'])}) AS non_numbers"
    )
    return column_values.groupBy("name").agg(
        count("text").alias("users"), expr(non_numeric_count_sql)
    )


def infer_extra_columns(users: DataFrame, headers: Lookup) -> list[ExtraColumn]:
    """Infer undeclared columns from valid headers, typed double unless any value is non-numeric."""
    profile = _profile_undeclared_columns(users, headers)
    column_types = profile.selectExpr(
        "name", "if(non_numbers = 0, 'double', 'string') AS kind"
    )
    sorted_columns = sorted(Lookup.build(column_types, ["name"]).fetch("column names"))
    return [
        ExtraColumn(f"{_EXTRA_COLUMN_PREFIX}{index:07d}", *row)
        for index, row in enumerate(sorted_columns)
    ]


def _detect_schema_drift(
    profile: DataFrame, trained_columns: Sequence[ExtraColumn]
) -> DataFrame:
    expected = create_local_dataframe(
        profile.sparkSession,
        trained_columns,
        "feature string, name string, kind string",
    )
    return profile.join(expected, "name", "full").selectExpr(
        "name",
        "kind AS trained_as",
        """CASE WHEN kind IS NULL THEN 'new' WHEN users IS NULL THEN 'absent'
                WHEN kind = 'double' AND non_numbers > 0 THEN 'no longer numeric'
                ELSE 'unchanged' END AS change""",
        "nvl(users, 0) AS users",
        "nvl(CASE WHEN kind IS NULL THEN users WHEN kind = 'double' THEN non_numbers END, 0)"
        " AS ignored",
    )


def write_exported_users(
    lines: DataFrame, store: Store, trained_columns: Sequence[ExtraColumn] | None = None
) -> DataFrame:
    """Write the typed `users` table, `user_quarantine` and the `further_columns` metadata.

    Extra columns are inferred unless `trained_columns` is given. In that case only those are kept,
    with null for values that are missing or no longer numeric, and `column_changes` reports each
    column's schema drift, how many `users` have a value, and how many of those are `ignored`.
    """
    headers = parse_file_headers(lines)
    validated = validate_user_lines(lines, headers)
    users = get_latest_users(validated, TRAIN_USERS.names)
    if trained_columns is not None:
        store.write(
            "column_changes",
            _detect_schema_drift(
                _profile_undeclared_columns(users, headers), trained_columns
            ),
        )
    extra_columns = (
        infer_extra_columns(users, headers)
        if trained_columns is None
        else trained_columns
    )
    store.facts["further_columns"] = extra_columns
    extra_exprs = (
        expr(strict_cast_sql(f"known[{text_sql(name)}]", data_type)).alias(feature)
        for feature, name, data_type in extra_columns
    )
    rejected = validated.where("outcome = 'quarantine'").select(*QUARANTINE_COLUMNS)
    store.write("user_quarantine", rejected)
    return store.write("users", users.select(*USER_COLUMNS, *extra_exprs))


def _summarize_exported_events(lines: DataFrame, store: Store) -> DataFrame:
    target_table = expr("if(outcome = 'accepted', 'events', 'event_quarantine')")
    columns_by_table = {
        "events": SESSIONS.names,
        "event_quarantine": QUARANTINE_COLUMNS,
    }
    store.route(
        classify_lines(lines, parse_session_lines), target_table, columns_by_table
    )
    return store.write("summary", summarize_raw(store.read("events")))


def _load_exports(
    user_lines: DataFrame,
    session_lines: DataFrame,
    store: Store,
    trained_columns: Sequence[ExtraColumn] | None = None,
) -> DataFrame:
    """Write the exported users and events, and return the users with their summaries."""
    users, summary = run_concurrently(
        store.spark,
        lambda: write_exported_users(user_lines, store, trained_columns),
        lambda: _summarize_exported_events(session_lines, store),
    )
    return enrich_with_summary(users, summary)


def _read_export_lines(
    spark: SparkSession, data_dir: str, table_name: str, folder: str | None
) -> DataFrame:
    return (
        read_lines(spark, folder) if folder else read_table(spark, data_dir, table_name)
    )


def _reindex_weights_to_layout(weights: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Reindex stored input weights to match the layout, which puts all numeric features first.

    Stored weights put extra inputs after all standard ones, so their indices stay valid regardless
    of which columns an export adds.
    """
    num_extra_numeric = sum(
        feature.startswith(_EXTRA_COLUMN_PREFIX) for feature in layout.bounds
    )
    num_numeric = len(layout.bounds) - num_extra_numeric
    num_levels = sum(
        n
        for name, n in layout.level_counts.items()
        if not name.startswith(_EXTRA_COLUMN_PREFIX)
    )
    index_sql = f"""CASE
        WHEN layer != 1 OR from_unit < {num_numeric} THEN from_unit
        WHEN from_unit < {num_numeric + num_levels} THEN from_unit + {num_extra_numeric}
        WHEN from_unit < {num_numeric + num_levels + num_extra_numeric} THEN from_unit - {num_levels}
        ELSE from_unit END"""
    return weights.withColumn("from_unit", expr(index_sql))


def _train_and_save_model(
    enriched: DataFrame, data_dir: str, store: Store, epochs: int
) -> tuple[DestinationModel, ModelInputs]:
    """Train and save a model on enriched users, starting from the weights stored in `data_dir`."""
    inputs = store_model_inputs(*fit_transform_features(enriched), Store(store.spark))
    inputs.check()
    weights = _reindex_weights_to_layout(
        read_table(store.spark, data_dir, "start_weights"), inputs.layout
    )
    return (
        train_model(
            inputs, store, epochs, start=build_initial_network(weights, inputs)
        ),
        inputs,
    )


def csv_to_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = SHORT_EPOCHS,
    sessions_folder: str | None = None,
    users_folder: str | None = None,
) -> DataFrame:
    """Build a submission from CSV exports and return each new user's top five destinations.

    Exports are read from `sessions_folder` and `users_folder` if given, otherwise from the raw line
    tables in `data_dir`. Training starts from the weights stored in `data_dir`. Both quarantine
    tables, the model, its reports and the submission are committed together.
    """
    user_lines = _read_export_lines(spark, data_dir, "user_lines", users_folder)
    session_lines = _read_export_lines(
        spark, data_dir, "session_lines", sessions_folder
    )
    store = Store(spark, output)
    model, inputs = _train_and_save_model(
        _load_exports(user_lines, session_lines, store), data_dir, store, epochs
    )
    _, ranked = run_concurrently(
        spark,
        lambda: store_evaluation(model, inputs.examples, store),
        lambda: store_submission(model, inputs.new_users, store),
    )
    store.commit()
    return ranked


def score_exports_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    sessions_folder: str | None = None,
    users_folder: str | None = None,
) -> DataFrame:
    """Score new users in later exports with the `model` committed by `csv_to_submission`.

    Nothing is fitted on these users. Extra columns unknown to the model are ignored. Missing
    columns, unseen categories and non-numeric values in numeric columns are treated as unknown.
    The `column_changes` table is committed with the submission to show when retraining is needed.
    If no `model` is given, one is first trained on the exports of labelled users only.
    """
    user_lines = _read_export_lines(spark, data_dir, "user_lines", users_folder)
    session_lines = _read_export_lines(
        spark, data_dir, "session_lines", sessions_folder
    )
    is_labelled = col("file_name").startswith("train")
    model_store = Store(spark, model)
    store = Store(spark, output)
    if model is None:
        enriched = _load_exports(
            user_lines.where(is_labelled), session_lines, model_store
        )
        _train_and_save_model(enriched, data_dir, model_store, SHORT_EPOCHS)
        model_store.commit()
    loaded_model = DestinationModel.load(model_store)
    trained_columns = model_store.facts.get("further_columns", [])
    users = _load_exports(
        user_lines.where(~is_labelled), session_lines, store, trained_columns
    )
    vectors = materialize(
        loaded_model.layout.encode(
            transform_features(users, loaded_model.statistics), ["id"]
        )
    )
    validate_vectors(vectors)
    ranked = store_submission(loaded_model, vectors, store)
    store.commit()
    return ranked
