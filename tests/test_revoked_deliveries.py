"""Tests that revoking a delivery fully rolls back its effect on the stored data."""

import pytest

from landfall.plans.refresh import (
    apply_delivery,
    set_revocable_deliveries,
    open_summary_store,
    revoke_delivery,
    withdraw_delivery,
    withdraw_users,
)
from landfall.plans.refresh_sql import REFRESH_MANY_DELIVERIES
from landfall.sources.schemas import SESSIONS
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_table,
    folders_read,
    run_sql,
    stop_at_commit,
    collect_sorted_tuples,
)
from tests.test_withdrawals import make_event

BASE_EVENTS = [
    make_event("regular", "search", "click", 10.0),
    make_event("needs seconds", "search", "click", None),
    make_event("needs type", "search", None, 20.0),
    make_event("loses seconds", "show", "view", None),
]
EARLY_DELIVERY = [make_event("regular", "search", "click", 30.0)]
FAULTY_DELIVERY = [
    make_event("regular", "search", "click", 9000.0),
    make_event("regular", "search", None, None),
    *[
        make_event("ghost", action, "auto", 8000.0)
        for action in ("search", "show", "own")
    ]
    * 6,
]


def events(spark, rows: list[tuple]):
    return create_local_dataframe(spark, rows, SESSIONS.toDDL())


def write_input_tables(path, sessions: list[tuple], **deliveries: list[tuple]) -> str:
    delivery_rows = [
        (0, n, name, *row)
        for n, name in enumerate(deliveries)
        for row in deliveries[name]
    ]
    return write_tables(path, sessions=sessions, session_deliveries=delivery_rows)


def build_revocable_summary(spark, data_dir: str) -> Store:
    store = open_summary_store(spark, data_dir, None)
    set_revocable_deliveries(store, 2)
    return store


def assert_matches_full_rebuild(store: Store, data_dir: str) -> None:
    assert_same_table(store.read("summary"), run_sql(REFRESH_MANY_DELIVERIES, data_dir))


def test_revoked_delivery_is_rolled_back_after_full_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("landfall.sources.buckets.first_to_fold", lambda *_: 0)
    monkeypatch.setattr("landfall.sources.ledger.RECENT_ENTRIES", 2)
    later_delivery = [make_event("newcomer", "own", None, None)]
    last_delivery = [make_event("ghost", "search", None, 1.0)]
    store = build_revocable_summary(
        spark, write_input_tables(tmp_path / "log", BASE_EVENTS)
    )
    for name, rows in {
        "early": EARLY_DELIVERY,
        "faulty": FAULTY_DELIVERY,
        "later": later_delivery,
    }.items():
        apply_delivery(store, name, events(spark, rows))

    with pytest.raises(ValueError, match="not among the revocable"):
        revoke_delivery(store, "early", events(spark, EARLY_DELIVERY))
    with pytest.raises(ValueError, match="not the events that were merged"):
        revoke_delivery(store, "faulty", events(spark, FAULTY_DELIVERY[:-1]))
    assert not store.has_changes

    changed_users_df = revoke_delivery(
        store, "faulty", events(spark, FAULTY_DELIVERY[::-1])
    )
    assert {user for (user,) in collect_sorted_tuples(changed_users_df)} == {
        row[0] for row in BASE_EVENTS + FAULTY_DELIVERY + later_delivery
    }
    store.commit()
    assert_matches_full_rebuild(
        store,
        write_input_tables(
            tmp_path / "sound", BASE_EVENTS, early=EARLY_DELIVERY, later=later_delivery
        ),
    )
    assert revoke_delivery(store, "faulty", events(spark, FAULTY_DELIVERY)) is None
    assert not apply_delivery(store, "faulty", events(spark, FAULTY_DELIVERY))

    apply_delivery(store, "last", events(spark, last_delivery))
    assert_matches_full_rebuild(
        store,
        write_input_tables(
            tmp_path / "all",
            BASE_EVENTS,
            early=EARLY_DELIVERY,
            later=later_delivery,
            last=last_delivery,
        ),
    )


def test_withdrawn_user_is_not_subtracted_twice(spark, tmp_path):
    store = build_revocable_summary(
        spark, write_input_tables(tmp_path / "log", BASE_EVENTS)
    )
    apply_delivery(store, "faulty", events(spark, FAULTY_DELIVERY))
    withdraw_users(store, events(spark, FAULTY_DELIVERY[2:]))
    revoke_delivery(store, "faulty", events(spark, FAULTY_DELIVERY))
    assert_matches_full_rebuild(store, str(tmp_path / "log"))


def test_revoking_single_user_delivery_touches_one_bucket(spark, tmp_path, as_if_huge):
    sessions = [make_event(f"user {n}", "search", "click", 10.0) for n in range(400)]
    late_delivery = [make_event("user 7", "search", "view", 99.0)] * 20
    store = build_revocable_summary(spark, write_input_tables(tmp_path, sessions))
    apply_delivery(store, "late", events(spark, late_delivery))
    paths_before = {
        name: set(store.paths(name)) for name in ("tallies", "gaps", "summary")
    }
    with folders_read() as read_paths:
        revoke_delivery(store, "late", events(spark, late_delivery))
    for name, paths in paths_before.items():
        touched_paths = read_paths[name] | paths.symmetric_difference(store.paths(name))
        assert (
            len(paths) >= 5
            and len({path.rpartition("=")[2] for path in touched_paths}) == 1
        )
    assert_matches_full_rebuild(store, str(tmp_path))


def test_interrupted_withdrawal_can_be_retried_idempotently(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "in", BASE_EVENTS, faulty=FAULTY_DELIVERY)
    output = f"{tmp_path}/out"
    with stop_at_commit(lambda store: store.version == 3):
        withdraw_delivery(spark, data_dir, output, "faulty")
    assert_matches_full_rebuild(Store(spark, output), data_dir)
    for _ in range(2):
        withdraw_delivery(spark, data_dir, output, "faulty")
    assert Store(spark, output).version == 4
    assert_matches_full_rebuild(
        Store(spark, output), write_input_tables(tmp_path / "log", BASE_EVENTS)
    )
    with pytest.raises(ValueError, match="no delivery called 'unknown'"):
        withdraw_delivery(spark, data_dir, output, "unknown")
