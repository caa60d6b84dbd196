"""Loads and merges must be idempotent and recover from interruptions."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from landfall import limits
from landfall.operators.lookup import Lookup
from landfall.operators.running_medians import IncrementalMedians
from landfall.plans import ingestion_sql
from landfall.plans.ingestion import (
    ingest_sessions_csv,
    load_exports,
    upsert_user_lines,
    parse_session_lines,
    upsert_users,
)
from landfall.plans.refresh import (
    apply_delivery,
    compute_content_hash,
    open_summary_store,
    refresh_many_deliveries,
    refresh_session_summary,
)
from landfall.plans.refresh_sql import REFRESH_SESSION_SUMMARY
from landfall.plans.reranking import refresh_predictions
from landfall.plans.summary_sql import SUMMARIZE_SESSIONS
from landfall.sources.buckets import BucketedTable
from landfall.sources.schemas import SESSIONS, TEST_USERS
from landfall.sources.store import Store
from landfall.sources.submission import read_submission
from landfall.sources.tables import read_table, create_local_dataframe
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_table,
    folders_read,
    physical_plan,
    count_parquet_rows,
    run_sql,
    stop_at_commit,
    collect_sorted_tuples,
)


def test_each_line_is_loaded_exactly_once(spark, awkward, tmp_path, either_plan):
    output = str(tmp_path)
    lines = read_table(spark, awkward, "session_lines")
    for predicate in ("line_no > 20", "line_no % 3 = 0"):
        load_exports(
            Store(spark, output),
            lines.where(predicate),
            parse_session_lines,
            SESSIONS.names,
        )
    with stop_at_commit(lambda store: True):
        ingest_sessions_csv(spark, awkward, output)

    expected = run_sql(ingestion_sql.INGEST_SESSIONS_CSV, awkward)
    for _ in range(2):
        assert_same_table(ingest_sessions_csv(spark, awkward, output), expected)

    quarantine = Store(spark, output).read("quarantine")
    records = lines.where("line_no > 1 AND line_text != ''")
    assert quarantine.count() + len(expected) == records.count()
    reasons = dict(quarantine.select("line_text", "reason").collect())
    assert reasons['u,"a,t,d,phone,1'] == "broken quoting"
    assert reasons["u,a,t,d,phone"] == "5 fields instead of 6"
    assert reasons["u,NaN,t,d,phone,41 sec"] == "no valid secs_elapsed"


def test_long_files_can_be_loaded_in_reverse_order(spark, sample):
    store = Store(spark)
    lines = read_table(spark, sample, "session_lines")
    for start in (130, 64, 1):
        load_exports(
            store,
            lines.where(f"line_no >= {start}"),
            parse_session_lines,
            SESSIONS.names,
        )
    assert_same_table(
        store.read("accepted"), run_sql(ingestion_sql.INGEST_SESSIONS_CSV, sample)
    )


def test_user_upsert_handles_replayed_and_out_of_order_lines(spark, awkward, tmp_path):
    output = str(tmp_path)
    lines = read_table(spark, awkward, "user_lines")
    with stop_at_commit(lambda store: store.version == 1):
        upsert_users(spark, awkward, output)
    assert Store(spark, output).read("users").where("line_id IS NULL").count() == 400

    merged = upsert_users(spark, awkward, output)
    store = Store(spark, output)
    rejected = collect_sorted_tuples(store.read("quarantine"))
    upsert_user_lines(store, lines.where("line_id <= 9"))
    assert_same_table(store.read("users"), merged)
    assert rejected and collect_sorted_tuples(store.read("quarantine")) == rejected


def test_delivery_updates_indirectly_affected_users_and_is_idempotent(spark, tmp_path):
    late_event = ("newcomer", "search", "view", "map", "Tablet", 99.0)
    data_dir = write_tables(
        tmp_path / "in",
        sessions=[
            ("regular", "search", "click", "list", "iPhone", 10.0),
            ("needs type", "search", None, "list", "iPhone", 10.0),
            ("needs detail", "search", "click", None, "iPhone", 10.0),
            ("needs seconds", "search", "click", "list", None, None),
            ("unaffected", "show", None, None, None, None),
        ],
        late_sessions=[late_event] * 5,
    )
    output = str(tmp_path / "out")
    with stop_at_commit(lambda store: store.version == 1):
        refresh_session_summary(spark, data_dir, output)
    before = Store(spark, output).read("summary").drop("last_delivery")
    assert_same_table(
        before.drop("late_events", "is_new"), run_sql(SUMMARIZE_SESSIONS, data_dir)
    )

    after = refresh_session_summary(spark, data_dir, output)
    assert_same_table(after, run_sql(REFRESH_SESSION_SUMMARY, data_dir))
    assert {
        row[0]
        for row in set(collect_sorted_tuples(after))
        & set(collect_sorted_tuples(before))
    } == {"regular", "unaffected"}
    assert Store(spark, output).facts["bystanders"] == {"relabelled": 2, "retimed": 1}

    assert_same_table(refresh_session_summary(spark, data_dir, output), after)
    next_day_dir = write_tables(tmp_path / "next", late_sessions=[late_event] * 2)
    new_user = refresh_session_summary(spark, next_day_dir, output).where("is_new")
    assert collect_sorted_tuples(new_user.select("action_count", "late_events")) == [
        (7, 7)
    ]
    new_user = refresh_session_summary(
        spark, next_day_dir, output, "equal rows again"
    ).where("is_new")
    assert collect_sorted_tuples(new_user.select("action_count", "late_events")) == [
        (9, 9)
    ]
    assert len(Store(spark, output).paths("tallies")) == 1
    assert Store(spark, output).read("tallies").count() == 6


def test_delivery_looks_up_affected_votes_once(spark, tmp_path, monkeypatch):
    events = [
        ("ann", "search", action_type, "list", "iPhone", 1.0)
        for action_type in ("click", None)
    ]
    data_dir = write_tables(tmp_path / "in", sessions=events, late_sessions=events)
    plans, original_append = {}, BucketedTable.append

    def spy_append(table, store, rows, *args):
        plans[table.name] = physical_plan(rows)
        return original_append(table, store, rows, *args)

    monkeypatch.setattr(BucketedTable, "append", spy_append)
    actual = refresh_session_summary(spark, data_dir)
    assert_same_table(actual, run_sql(REFRESH_SESSION_SUMMARY, data_dir))
    assert "Join" not in plans["votes"]
    assert "SortAggregate" not in plans["votes"]


def test_initial_summary_skips_per_user_lookup_join_for_regular_users(
    spark, awkward, monkeypatch
):
    plans, original_write = {}, BucketedTable.write

    def spy_write(table, store, rows):
        plans[table.name] = physical_plan(rows)
        return original_write(table, store, rows)

    monkeypatch.setattr(BucketedTable, "write", spy_write)
    summary = open_summary_store(spark, awkward, None).read("summary")
    actual = summary.drop("late_events", "last_delivery", "is_new")
    assert_same_table(actual, run_sql(SUMMARIZE_SESSIONS, awkward))
    assert "_lookup_user_id" not in plans["summary"]


def test_delivery_skips_user_action_lookup_for_regular_users(
    spark, awkward, monkeypatch
):
    store = open_summary_store(spark, awkward, None)
    lookup_keys = []
    original_build = Lookup.build

    def spy_build(table, keys, **options):
        lookup_keys.append(tuple(keys))
        return original_build(table, keys, **options)

    monkeypatch.setattr(Lookup, "build", spy_build)
    actual = refresh_session_summary(spark, awkward, store.location)
    assert_same_table(actual, run_sql(REFRESH_SESSION_SUMMARY, awkward))
    assert ("user_id",) in lookup_keys and ("user_id", "action") not in lookup_keys


def test_bucket_count_grows_with_table_size(spark, configure):
    configure(limits.BUCKET_ROWS_SETTING, 10)
    store = Store(spark)
    table = BucketedTable("numbers", ["id"])
    table.write(store, spark.range(15).selectExpr("id", "0 AS edition"))
    assert len(store.paths("numbers")) == 1
    table.upsert(store, spark.range(10, 80).selectExpr("1 AS edition", "id"))
    old_paths = set(store.paths("numbers"))
    table.upsert(store, spark.range(1).selectExpr("id", "2 AS edition"))
    assert len(old_paths) == 8 and len(old_paths - set(store.paths("numbers"))) == 1
    assert collect_sorted_tuples(store.read("numbers")) == list(
        enumerate([2, *[0] * 9, *[1] * 70])
    )
    assert store.facts["buckets"]["numbers"] == {"count": 8, "rows": 80}
    assert table.near(store, spark.range(0)).isEmpty()


def test_tallies_and_seconds_tables_are_written_once_for_large_input(
    spark, tmp_path, configure
):
    configure(limits.BUCKET_ROWS_SETTING, 20)
    events = [
        (f"u{n % 10}", "search", "click", f"d{n % 11}", "iPhone", 1.01**n)
        for n in range(110)
    ]
    events += [("u1", "search", None, "d1", "iPhone", None)]
    data_dir = write_tables(tmp_path / "in", sessions=events)
    store = open_summary_store(spark, data_dir, None)
    assert len(store.paths("tallies")) > 1 and len(store.paths("seconds")) > 1
    assert store.superseded() == []
    summary = store.read("summary").drop("late_events", "last_delivery", "is_new")
    assert_same_table(summary, run_sql(SUMMARIZE_SESSIONS, data_dir))


def test_incremental_medians_are_exact(spark, either_plan):
    rng = random.Random(1)
    store = Store(spark)
    values_by_key = defaultdict(list)
    medians = IncrementalMedians("values", ["key"], "x")
    for mean in (0, 1000, -3, 1000):
        rows = [(key, rng.gauss(mean, 2)) for key in rng.choices(["a", None], k=101)]
        rows += [("equal", 0.0)] * 9 + [(f"only {len(values_by_key)}", 1.5)]
        for key, x in rows:
            values_by_key[key].append(x)
        batch = create_local_dataframe(
            spark, [*rows, ("a", None), ("none", math.nan)], "key string, x double"
        )
        actual = dict(medians.add(store, batch).collect())
        assert actual == pytest.approx(
            {key: statistics.median(values_by_key[key]) for key, _ in rows}
        )


@pytest.mark.parametrize(
    "late, users",
    [
        ([("search", "click", 1.0), ("search", "click", 10.0**9)], 1),
        ([("seldom", "view", 70.0)] * 2, 3),
    ],
    ids=["no fill moves", "the fills of a rare action move"],
)
def test_small_delivery_reads_and_writes_few_buckets(
    spark, tmp_path, configure, late, users
):
    configure(limits.BUCKET_ROWS_SETTING, 40)
    events = [
        (f"u{n % 400}", "search", "click", 1.01**n if n % 7 else None)
        for n in range(1200)
    ]
    events += [
        ("u1", "seldom", "a", 10.0),
        ("u2", "seldom", None, 10.0),
        ("u3", "seldom", "b", None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        sessions=[(*event[:3], "list", "iPhone", event[3]) for event in events],
        late_sessions=[
            ("u9", *event[:2], "list", "iPhone", event[2]) for event in late
        ],
    )
    before = open_summary_store(spark, data_dir, str(tmp_path / "out"))
    with folders_read() as reads_by_table:
        late_events = read_table(spark, data_dir, "late_sessions")
        assert apply_delivery(Store(spark, before.location), "small", late_events)
    after = Store(spark, before.location)
    summary = after.read("summary").drop("last_delivery")
    assert_same_table(summary, run_sql(REFRESH_SESSION_SUMMARY, data_dir))

    for name in ("tallies", "gaps", "summary", "seconds"):
        old_paths = set(before.paths(name))
        read_paths = reads_by_table[name] & old_paths
        new_paths = set(after.paths(name)) - old_paths
        assert len(old_paths) >= 10
        if name == "seconds":
            assert (
                len(read_paths) <= 2
                and count_parquet_rows(read_paths) < count_parquet_rows(old_paths) / 5
                and count_parquet_rows(new_paths) <= 2
            )
        else:
            assert len(read_paths) <= users and 1 <= len(new_paths) <= users
            assert count_parquet_rows(new_paths) == (
                count_parquet_rows(read_paths) if name == "summary" else 1
            )
    assert bool(reads_by_table["reliers"] & set(before.paths("reliers"))) == (users > 1)


def test_content_hash_depends_on_null_position_but_not_row_order(spark):
    def hash_rows(*rows: tuple) -> str:
        return compute_content_hash(
            create_local_dataframe(
                spark, rows, "action_type string, action_detail string"
            )
        )

    assert hash_rows(("view", None)) != hash_rows((None, "view"))
    assert hash_rows(("view", None), ("a", "b")) == hash_rows(
        ("a", "b"), ("view", None)
    )


def test_duplicate_delivery_is_skipped_after_restart(spark, tmp_path):
    def make_event(user_id: str, seconds: float | None) -> tuple:
        return user_id, "search", "click", "list", "iPhone", seconds

    deliveries = [(1, "z", "ann", 30.0), (2, "z", "eve", 999.0), (3, "b", "bob", 50.0)]
    deliveries += [(3, "a", "bob", 70.0)]
    data_dir = write_tables(
        tmp_path / "in",
        sessions=[
            make_event("ann", 10.0),
            make_event("idle", None),
            make_event("idle", None),
        ],
        session_deliveries=[
            (n, *row[:2], *make_event(*row[2:])) for n, row in enumerate(deliveries)
        ],
    )
    output = str(tmp_path / "out")
    columns = ["user_id", "duration", "last_delivery", "is_new"]
    with stop_at_commit(lambda store: store.version == 2):
        refresh_many_deliveries(spark, data_dir, output)
    partial_summary = Store(spark, output).read("summary").select(columns)
    assert collect_sorted_tuples(partial_summary) == [
        ("ann", 40, "z", False),
        ("idle", 40, None, False),
    ]
    for _ in range(2):
        assert collect_sorted_tuples(
            refresh_many_deliveries(spark, data_dir, output).select(columns)
        ) == [
            ("ann", 40, "z", False),
            ("bob", 120, "b", True),
            ("idle", 80, None, False),
        ]
    assert Store(spark, output).facts["deliveries"] == ["z", "a", "b"]


def test_refresh_reranks_changed_users_with_initial_scaling(spark, tmp_path):
    def make_user(user_id: str, age: float) -> tuple:
        return user_id, None, None, None, age, *[None] * 6

    # Numeric features are sorted by name, so input 2 is age and input 9 is duration. Their sum
    # passes through unit 0 of both hidden layers and becomes the logit of label B.
    weights = [(1, 2, 0, 1.0), (1, 9, 0, 1.0), (2, 0, 0, 1.0), (3, 0, 1, 1.0)]
    lines = [
        ",".join(TEST_USERS.names),
        "older,,,,60,,,,,,",
        "added,,,new,30,,,,,,",
        "same,bad",
    ]
    data_dir = write_tables(
        tmp_path / "in",
        sessions=[
            ("t1", "show", "a", "a", None, 10.0),
            ("idle", "show", "a", "a", None, None),
        ],
        late_sessions=[("t2", "show", "a", "a", None, 30.0)],
        train_users=[(*make_user("t1", 20.0), "A"), (*make_user("t2", 40.0), "B")],
        test_users=[make_user(user_id, 20.0) for user_id in ("same", "older", "idle")],
        user_lines=[(n, "test_users.csv", n, text) for n, text in enumerate(lines, 1)],
        start_weights=weights,
    )

    def build_expected_rankings(feature_sums: dict[str, float]) -> list[tuple]:
        def sigmoid(x: float) -> float:
            return 1 / (1 + math.exp(-x))

        return [
            (u, 1, "B", pytest.approx(sigmoid(sigmoid(sigmoid(x)))))
            for u, x in feature_sums.items()
        ]

    output = str(tmp_path / "out")
    with stop_at_commit(lambda store: store.location == output and store.version == 1):
        refresh_predictions(spark, data_dir, output)
    initial_rankings = Store(spark, output).read("rankings").where("rank = 1")
    assert collect_sorted_tuples(initial_rankings) == build_expected_rankings(
        {"idle": 1, "older": 0, "same": 0}
    )
    for _ in range(2):
        rankings = refresh_predictions(spark, data_dir, output)
        expected = build_expected_rankings(
            {"added": 0.5, "idle": 2, "older": 2, "same": 0}
        )
        assert collect_sorted_tuples(rankings.where("rank = 1")) == expected
    assert Store(spark, output).version == 2
    assert_same_table(
        read_submission(spark, f"{output}/submission"), rankings.drop("probability")
    )
    assert Store(spark, output).read("quarantine").first().line_text == "same,bad"
