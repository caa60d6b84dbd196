"""Every job with a reference SQL statement must return the same result as that statement."""

import importlib
import importlib.util
from functools import partial

import pytest

from landfall.cli import find_jobs
from tests.support import assert_same_table, run_sql

JOBS = find_jobs()


def get_sql_statement(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_sql_statement(name)]

# Jobs with a step that depends on input size. Jobs that only build on these are excluded.
SIZE_DEPENDENT_JOBS = [
    "clean_sessions",
    "summarize_sessions",
    "refresh_session_summary",
    "refresh_many_deliveries",
    "upsert_users",
    "score_with_stored_weights",
    "user_action_top_values",
    "session_value_counts",
    "describe_user_numbers",
    "one_hot_users",
    "csv_to_inferred_features",
    "prior_baseline",
    "top_five_destinations",
    "stream_clean_sessions",
]


def _assert_job_matches_sql(spark, data_dir: str, name: str) -> None:
    assert_same_table(
        JOBS[name](spark, data_dir), run_sql(get_sql_statement(name), data_dir)
    )


def test_sql_statements_are_discovered():
    assert len(JOBS_WITH_SQL) >= 70


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward, with_siblings, name):
    with_siblings(partial(_assert_job_matches_sql, spark, awkward))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_matches_sql_with_large_table_plans(
    spark, awkward, as_if_huge, with_siblings, name
):
    with_siblings(partial(_assert_job_matches_sql, spark, awkward))


@pytest.mark.parametrize("name", ["build_feature_matrix", "feature_dictionary"])
def test_matches_sql_with_high_cardinality(
    spark, awkward, as_if_huge, monkeypatch, with_siblings, name
):
    monkeypatch.setattr("landfall.operators.encoding.INLINE_LEVELS", 20)
    with_siblings(partial(_assert_job_matches_sql, spark, awkward))


@pytest.mark.parametrize(
    "name",
    [
        "clean_sessions",
        "prepare_training_set",
        "csv_load_report",
        "upsert_users",
        "withdraw_automated_accounts",
        "withdraw_delivery",
        "session_summary_changes",
        "action_median_history",
    ],
)
def test_matches_sql_on_sample_tables(spark, sample, with_siblings, name):
    with_siblings(partial(_assert_job_matches_sql, spark, sample))


@pytest.mark.parametrize(
    "name",
    [
        "validate_inputs",
        "imputation_audit",
        "describe_user_numbers",
        "user_histograms",
        "holiday_calendar",
        "feature_dictionary",
        "class_report",
        "ingest_users_csv",
        "csv_to_inferred_features",
        "class_weights",
        "weighted_targets",
        "refresh_session_summary",
        "withdraw_automated_accounts",
        "withdraw_delivery",
        "session_summary_changes",
        "action_median_history",
        "upsert_users",
        "stream_user_summary",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty, with_siblings, name):
    with_siblings(partial(_assert_job_matches_sql, spark, empty))
