"""Tests for time travel, change feeds and restoring earlier commits."""

import csv
import math
from collections import Counter
from pathlib import Path

import pytest

from landfall import cli, limits
from landfall.operators.changes import diff_rows
from landfall.plans.change_feeds import submission_changes, get_summary_changes_since
from landfall.plans.refresh import apply_delivery, open_summary_store, withdraw_users
from landfall.sources import files
from landfall.sources.schemas import SESSIONS
from landfall.sources.store import Store
from landfall.sources.submission import write_submission
from landfall.sources.tables import create_local_dataframe
from tests.awkward_tables import write_tables
from tests.support import SimulatedCrash, folders_read, collect_sorted_tuples
from tests.test_withdrawals import make_event


def read_submission_csv(directory: str) -> dict[tuple[str, int], str]:
    """Map each (user, rank) to its country, using the standard library CSV reader."""
    countries, rank_by_user = {}, Counter()
    for path in Path(directory.removeprefix("file:")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                rank_by_user[row["id"]] += 1
                countries[row["id"], rank_by_user[row["id"]]] = row["country"]
    return countries


def create_store_with_commits(spark, location: Path, *countries: str) -> Store:
    """Create a store with one commit per country, written to its table, facts and submission."""
    store = Store(spark, str(location))
    for country in countries:
        choices_df = create_local_dataframe(
            spark, [("u", [country])], "id string, countries array<string>"
        )
        write_submission(store.write("choices", choices_df), store)
        store.facts["country"] = country
        store.commit()
    return store


def assert_store_has_country(store: Store, country: str) -> None:
    assert store.facts == {"country": country}
    assert collect_sorted_tuples(store.read("choices")) == [("u", [country])]
    assert read_submission_csv(*store.paths("submission")) == {("u", 1): country}


def test_restore_recovers_full_snapshot_and_is_reversible(spark, tmp_path, monkeypatch):
    store = create_store_with_commits(spark, tmp_path, "A", "B", "C")
    store.restore(1)
    assert_store_has_country(Store(spark, store.location), "C")
    store.commit()
    assert read_submission_csv(f"{tmp_path}/submission") == {("u", 1): "A"}

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["restore", store.location])
    store.reload()
    assert read_submission_csv(f"{tmp_path}/submission") == {("u", 1): "C"}
    for version, country in enumerate("ABCAC", 1):
        assert_store_has_country(store.as_of(version), country)
    with pytest.raises(FileExistsError):
        store.as_of(2).commit()


@pytest.mark.parametrize("moves, country", [(0, "B"), (1, "A"), (2, "A")])
def test_restore_is_atomic_when_any_file_move_fails(spark, tmp_path, moves, country):
    store = create_store_with_commits(spark, tmp_path, "A", "B")
    original_move = files.move
    allowed_moves = iter(range(moves))

    def failing_move(*args: object) -> None:
        if next(allowed_moves, None) is None:
            raise SimulatedCrash
        original_move(*args)

    store.restore(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", failing_move)
        store.commit()
    assert_store_has_country(Store(spark, store.location), country)


def test_restore_rejects_incomplete_or_missing_versions(spark, tmp_path):
    Store(spark, str(tmp_path)).commit()
    store = create_store_with_commits(spark, tmp_path, "A", "B")
    store.expire()
    for version, error_pattern in [
        (1, "'submission'"),
        (2, "'choices'"),
        (9, "no version 9"),
    ]:
        with pytest.raises(FileNotFoundError, match=error_pattern):
            store.restore(version)
    assert not store.has_changes


def test_diff_rows_handles_nulls_rounding_and_non_finite_values(spark):
    before = [
        (None, 1.0, "a"),
        (1, 0.1 + 0.2, None),
        (2, math.nan, "a"),
        (3, math.inf, "a"),
    ]
    after = [(None, 1.0, "b"), (1, 0.3, None), (2, math.nan, "a"), (3, -math.inf, None)]
    before += [(4, None, "a"), (5, None, None)]
    after += [(4, 0.0, "a"), (6, None, None)]
    schema = "k int, x double, change string"
    snapshots = (
        create_local_dataframe(spark, rows, schema) for rows in (before, after)
    )
    assert collect_sorted_tuples(
        diff_rows(*snapshots, ["k"]).drop("earlier", "present")
    ) == [
        (None, "changed", "change"),
        (3, "changed", "x,change"),
        (4, "changed", "x"),
        (5, "removed", None),
        (6, "added", None),
    ]


def test_summary_change_feed_reads_only_rewritten_buckets(spark, tmp_path, configure):
    configure(limits.BUCKET_ROWS_SETTING, 40)
    events = [
        make_event(f"user {index}", "search", "click", 10.0) for index in range(400)
    ]
    late_events = [
        make_event(user, "search", "click", 10.0) for user in ("user 1", "new")
    ]
    store = open_summary_store(spark, write_tables(tmp_path, sessions=events), None)
    apply_delivery(
        store, "late", create_local_dataframe(spark, late_events, SESSIONS.toDDL())
    )
    withdraw_users(store, create_local_dataframe(spark, events[:1], SESSIONS.toDDL()))
    store.commit()
    with folders_read() as paths_by_table:
        changes_df = get_summary_changes_since(store, 1)
    assert [row[:4] for row in collect_sorted_tuples(changes_df)] == [
        ("new", "added", None, 1),
        ("user 0", "removed", None, None),
        ("user 1", "changed", "action_count,duration", 2),
    ]
    assert len(store.paths("summary")) == 10
    assert len({path.rpartition("=")[2] for path in paths_by_table["summary"]}) <= 3
    assert get_summary_changes_since(store, store.version).isEmpty()


def test_submission_change_feed_matches_csv_diff(spark, awkward, tmp_path):
    changes = submission_changes(spark, awkward, str(tmp_path)).collect()
    store = Store(spark, str(tmp_path))
    old, new = (
        read_submission_csv(*snapshot.paths("submission"))
        for snapshot in (store.as_of(1), store)
    )
    expected = {
        k: (old.get(k), new.get(k)) for k in old | new if old.get(k) != new.get(k)
    }
    assert 0 < len(changes) == len(expected) < len(new)
    assert {(r.id, r.rank): (r.earlier_country, r.country) for r in changes} == expected

    store.restore(1)
    store.commit()
    assert read_submission_csv(f"{tmp_path}/submission") == old
    assert {(r.id, r.rank): r.country for r in store.read("rankings").collect()} == old
