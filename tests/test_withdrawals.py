"""A store must detect duplicate entries of any age and fully retract withdrawn data."""

import random
import statistics

import pytest

from landfall import limits
from landfall.operators.running_medians import IncrementalMedians
from landfall.plans.median_history import action_median_history
from landfall.plans.refresh import apply_delivery, open_summary_store, withdraw_users
from landfall.plans.refresh_sql import REFRESH_MANY_DELIVERIES
from landfall.sources.ledger import Ledger
from landfall.sources.schemas import SESSIONS
from landfall.sources.store import Store
from landfall.sources.tables import read_table, create_local_dataframe
from tests.awkward_tables import EDGE_CASE_TEXTS, write_tables
from tests.support import (
    assert_same_table,
    folders_read,
    run_sql,
    stop_at_commit,
    collect_sorted_tuples,
)


def make_event(
    user_id: str, action: str, action_type: str | None, seconds: float | None
) -> tuple:
    return user_id, action, action_type, "list", "iPhone", seconds


def test_ledger_detects_duplicates_of_archived_entries(spark, configure, monkeypatch):
    monkeypatch.setattr("landfall.sources.ledger.RECENT_ENTRIES", 2)
    configure(limits.BUCKET_ROWS_SETTING, 2)
    store, ledger, names = Store(spark), Ledger("names"), EDGE_CASE_TEXTS[:11]
    assert [ledger.enter(store, name) for name in names] == list(range(1, 12))
    store.commit()
    assert ledger.enter(store, "never committed") == 12

    store = Store(spark, store.location)
    assert store.facts["names"] == names[10:]
    assert collect_sorted_tuples(store.read("names")) == list(enumerate(names[:10], 1))
    with folders_read() as scanned_paths:
        assert ledger.enter(store, names[0]) is None
    assert len({path.rpartition("=")[2] for path in scanned_paths["names"]}) == 1
    assert scanned_paths["names"] < set(store.paths("names"))
    assert ledger.enter(store, names[10]) is None and not store.has_changes
    assert ledger.enter(store, "never committed") == 12


def test_medians_stay_exact_when_values_are_removed(spark, either_plan):
    rng = random.Random(2)
    store = Store(spark)
    medians = IncrementalMedians("values", ["key"], "x")
    retained = [(key, rng.gauss(1000, 2)) for key in rng.choices(["a", None], k=60)]
    removed = [
        (key, rng.gauss(1001, 2)) for key in rng.choices(["a", None, "emptied"], k=90)
    ]
    removed += retained[:10]
    medians.add(
        store,
        create_local_dataframe(
            spark, [*retained, *removed, ("other", 1.0)], "key string, x double"
        ),
    )
    actual_df = medians.remove(
        store, create_local_dataframe(spark, removed, "key string, x double")
    )
    expected = {
        key: statistics.median(x for k, x in retained if k == key)
        for key in ("a", None)
    }
    assert dict(actual_df.collect()) == pytest.approx(
        expected | {"emptied": None}, abs=1e-9
    )


def test_withdrawn_user_events_do_not_affect_later_deliveries(spark, tmp_path):
    bot_events = [
        make_event("robot", action, "auto", 900.0)
        for action in ("search", "show", "own")
    ] * 5
    sessions = [
        make_event("regular", "search", "click", 10.0),
        make_event("needs seconds", "search", "click", None),
        make_event("loses seconds", "show", "view", None),
    ]
    events_before = [make_event("needs type", "search", None, 30.0)]
    events_after = [
        make_event("newcomer", "own", None, None),
        make_event("robot", "show", None, None),
    ]

    def create_events_df(rows: list[tuple]):
        return create_local_dataframe(spark, rows, SESSIONS.toDDL())

    def assert_matches_rebuild(**deliveries: list[tuple]) -> None:
        rows = [
            (0, n, name, *e)
            for n, name in enumerate(deliveries)
            for e in deliveries[name]
        ]
        data_dir = write_tables(
            tmp_path / str(len(rows)), sessions=sessions, session_deliveries=rows
        )
        assert_same_table(
            store.read("summary"), run_sql(REFRESH_MANY_DELIVERIES, data_dir)
        )

    store = open_summary_store(
        spark, write_tables(tmp_path / "in", sessions=sessions + bot_events[1:]), None
    )
    apply_delivery(store, "before", create_events_df(events_before + bot_events[:1]))
    with pytest.raises(ValueError, match="'robot' are not those in the summary"):
        withdraw_users(store, create_events_df(bot_events[1:]))
    assert not store.has_changes

    changed_df = withdraw_users(
        store,
        create_events_df([*bot_events, make_event("unknown", "search", "click", 10.0)]),
    )
    assert collect_sorted_tuples(changed_df) == [
        ("loses seconds",),
        ("needs seconds",),
        ("needs type",),
        ("robot",),
    ]
    store.commit()
    assert_matches_rebuild(before=events_before)
    for name in ("tallies", "gaps", "reliers"):
        assert store.read(name).where("user_id = 'robot'").isEmpty()
    assert (
        withdraw_users(store, create_events_df(bot_events)) is None
        and not store.has_changes
    )

    apply_delivery(store, "after", create_events_df(events_after))
    assert_matches_rebuild(before=events_before, after=events_after)


def test_withdrawal_from_bucketed_store_matches_rebuild(
    spark, awkward, tmp_path, as_if_huge
):
    store = open_summary_store(spark, awkward, None)
    sessions_df = read_table(spark, awkward, "sessions")
    withdraw_users(store, sessions_df.where("user_id IN ('robot', 'stranger')"))
    retained = [
        row for row in sessions_df.collect() if row.user_id not in ("robot", "stranger")
    ]
    expected = run_sql(
        REFRESH_MANY_DELIVERIES, write_tables(tmp_path, sessions=retained)
    )
    assert len(store.paths("tallies")) > 1
    assert_same_table(store.read("summary"), expected)


def test_median_history_resumes_after_crash(spark, tmp_path):
    deliveries = [
        (1, "z", "search", 30.0),
        (2, "z", "search", 999.0),
        (3, "a", "search", 70.0),
    ]
    deliveries += [(3, "a", "new", 5.0), (3, "a", "show", None)]
    data_dir = write_tables(
        tmp_path / "in",
        sessions=[
            make_event("u", "search", None, 10.0),
            make_event("u", "show", None, 1.0),
        ],
        session_deliveries=[
            (row_id, sequence_number, name, *make_event("u", action, None, seconds))
            for row_id, (sequence_number, name, action, seconds) in enumerate(
                deliveries
            )
        ],
    )
    with stop_at_commit(lambda store: store.version == 2):
        action_median_history(spark, data_dir, f"{tmp_path}/out")
    for _ in range(2):
        assert collect_sorted_tuples(
            action_median_history(spark, data_dir, f"{tmp_path}/out")
        ) == [
            ("new", 2, "a", 5, None),
            ("search", 0, None, 10, None),
            ("search", 1, "z", 20, 10),
            ("search", 2, "a", 30, 20),
            ("show", 0, None, 1, None),
        ]
