import pytest

from landfall import limits
from landfall.operators.profiling import null_counts
from landfall.plans.cleaning import clean_sessions
from landfall.plans.summary import summarize_clean, summarize_raw
from landfall.plans.summary_sql import SUMMARIZE_SESSIONS
from landfall.sources.store import Store
from landfall.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_table,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
)

# (user, action, raw type, raw seconds, expected cleaned type, expected cleaned seconds)
WORKED_EXAMPLE = [
    ("u1", "search", "click", 10.0, "click", 10.0),
    ("u1", "search", "click", None, "click", 35.0),
    ("u1", "search", None, 30.0, "click", 30.0),
    ("u2", "search", "view", 20.0, "view", 20.0),
    ("u2", "search", None, 40.0, "view", 40.0),
    ("u2", "search", None, 50.0, "view", 50.0),
    ("u2", "search", None, 60.0, "view", 60.0),
    # The mode for this action is "click" in the raw data, but "view" after imputing u2's rows.
    ("u3", "search", None, None, "view", 35.0),
    ("u3", "show", "a", 1.0, "a", 1.0),
    ("u3", "show", "b", 2.0, "b", 2.0),
    ("u3", "show", None, 3.0, "a", 3.0),
    ("u3", "lookup", "view", 5.0, "lookup", 5.0),
    ("u4", "ping", None, None, "missing", None),
    ("u4", None, "message_post", 8.0, "message_post", 8.0),
]


def test_cleans_and_summarizes_worked_example(spark, tmp_path):
    # Use device_type as a row index, since cleaning does not modify it.
    raw_rows = [
        (u, a, t, t, f"{n:02}", s)
        for n, (u, a, t, s, _, _) in enumerate(WORKED_EXAMPLE)
    ]
    null_user_row = (None, "search", "click", "click", "99", 999.0)
    data_dir = write_tables(tmp_path / "in", sessions=[*raw_rows, null_user_row])

    clean_df = clean_sessions(spark, data_dir, str(tmp_path / "out"))
    actual = (
        clean_df.orderBy("device_type").select("action_type", "secs_elapsed").collect()
    )
    assert actual == [row[-2:] for row in WORKED_EXAMPLE]

    report_df = Store(spark, str(tmp_path / "out")).read("null_report")
    assert_same_table(
        report_df.where("moment = 'after'").drop("moment"), null_counts(clean_df)
    )
    assert ("before", "action_type", 15, 7) in collect_sorted_tuples(report_df)

    summary_df = summarize_raw(read_table(spark, data_dir, "sessions"))
    assert_same_table(summary_df, summarize_clean(clean_df))
    assert [row[:7] for row in collect_sorted_tuples(summary_df)] == [
        ("u1", 3, 75, 35, 10, 25, "search"),
        ("u2", 4, 170, 60, 20, 42.5, "search"),
        ("u3", 5, 46, 35, 1, 9.2, "show"),
        ("u4", 2, 8, 8, 8, 4, "message"),
    ]


@pytest.mark.parametrize(
    "heavy", [False, True], ids=["ordinary users", "heavy users too"]
)
def test_summary_joins_user_lookup_only_for_skewed_users(
    spark, awkward, configure, monkeypatch, heavy
):
    monkeypatch.setattr("landfall.operators.packed.MAX_CODES", 3)
    if heavy:
        configure(limits.KEY_ROWS_SETTING, 8)
    summary_df = summarize_raw(read_table(spark, awkward, "sessions"))
    assert ("_lookup_user_id" in physical_plan(summary_df)) == heavy
    assert_same_table(summary_df, run_sql(SUMMARIZE_SESSIONS, awkward))
