"""Streaming jobs must match the batch result regardless of where they are interrupted."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from landfall import limits
from landfall.concurrency import run_concurrently
from landfall.operators.evaluation import rankings
from landfall.plans.destination_model import DestinationModel
from landfall.plans.reranking import refresh_predictions
from landfall.plans.summary import enrich_with_summary
from landfall.sources import folding
from landfall.sources.schemas import EXPORT_LINES
from landfall.sources.store import Store
from landfall.sources.tables import read_table, read_users, table_path
from landfall.streaming import (
    activity,
    activity_sql,
    events,
    events_sql,
    monitors,
    monitors_sql,
    signups,
)
from landfall.streaming.predictions import stream_refresh_predictions
from landfall.streaming.signups import stream_rank_signups
from tests.support import (
    assert_same_table,
    physical_plan,
    run_sql,
    stop_at_commit,
    collect_sorted_tuples,
)


def second_batch(store: Store) -> bool:
    return store.facts.get("batch") == 1


@pytest.mark.parametrize(
    "job, statement, after_commit",
    [
        (activity.stream_user_summary, activity_sql.STREAM_USER_SUMMARY, False),
        (activity.stream_user_summary, activity_sql.STREAM_USER_SUMMARY, True),
        (monitors.stream_null_monitor, monitors_sql.STREAM_NULL_MONITOR, True),
        (
            monitors.stream_monthly_destinations,
            monitors_sql.STREAM_MONTHLY_DESTINATIONS,
            False,
        ),
    ],
    ids=["summary before commit", "summary after commit", "null monitor", "monthly"],
)
def test_state_recovers_after_crash(
    spark, awkward, tmp_path, job, statement, after_commit
):
    with stop_at_commit(second_batch, after=after_commit):
        job(spark, awkward, str(tmp_path))
    assert_same_table(job(spark, awkward, str(tmp_path)), run_sql(statement, awkward))
    assert Store(spark, str(tmp_path)).facts["batch"] == 2


def test_summary_includes_new_files_across_compactions(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(folding, "FOLD_PARTS", 2)
    # Freeze the clock, since the distinct count must not depend on processing time.
    monkeypatch.setattr(F, "current_timestamp", lambda: timestamp_seconds(lit(0)))
    sessions_df = read_table(spark, awkward, "sessions")
    output_dir = str(tmp_path / "out")
    for predicate in ("device_type IS NULL", "device_type IS NOT NULL"):
        incoming_df = sessions_df.where(predicate).repartition(3)
        incoming_df.write.mode("append").parquet(table_path(str(tmp_path), "sessions"))
        summary_df = activity.stream_user_summary(spark, str(tmp_path), output_dir)
    assert_same_table(summary_df, run_sql(activity_sql.STREAM_USER_SUMMARY, awkward))
    assert len(Store(spark, output_dir).paths("summary")) <= 3


@pytest.mark.parametrize("first_files", [1, 2, 3])
def test_new_file_is_processed_after_restart(spark, awkward, tmp_path, first_files):
    users = pq.read_table(table_path(awkward, "train_users"))
    data_dir = tmp_path / "in 1"
    (table_dir := data_dir / "train_users.parquet").mkdir(parents=True)
    for index in range(first_files):
        pq.write_table(
            users.slice(60 * index, 60), table_dir / f"part {index}+.parquet"
        )
    monitors.stream_monthly_destinations(spark, str(data_dir), f"{tmp_path}/out")
    assert Store(spark, f"{tmp_path}/out").facts["batch"] == 2
    pq.write_table(users.slice(60 * first_files), table_dir / "further.parquet")
    os.utime(table_dir / "part 0+.parquet")
    monitors.stream_monthly_destinations(spark, str(data_dir), f"{tmp_path}/out")
    (table_dir / "part 0+.parquet").unlink()
    actual_df = monitors.stream_monthly_destinations(
        spark, str(data_dir), f"{tmp_path}/out"
    )
    assert_same_table(
        actual_df, run_sql(monitors_sql.STREAM_MONTHLY_DESTINATIONS, awkward)
    )


def test_ingest_is_idempotent_on_batch_replay(spark, awkward, tmp_path):
    lines_df = read_table(spark, awkward, "session_lines")
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for batch_id, predicate in enumerate(["line_id > 12", "line_id <= 12"]):
        lines_df.where(predicate).write.mode("append").parquet(str(input_dir))
        stream_df = spark.readStream.schema(EXPORT_LINES).parquet(str(input_dir))
        events.start_ingest(stream_df, str(output_dir)).awaitTermination()
        # Simulate a crash between writing the batch and committing it to the checkpoint.
        for commit_file in output_dir.glob(f"_checkpoint/commits/*{batch_id}*"):
            commit_file.unlink()

    valid_df = events.read_ingested_events(spark, str(output_dir))
    assert_same_table(valid_df, run_sql(events_sql.STREAM_INGEST_SESSIONS, awkward))
    record_count = lines_df.where("line_no > 1 AND line_text > ''").count()
    assert (
        valid_df.count() + events.read_quarantined_lines(spark, str(output_dir)).count()
        == record_count
    )


def test_cleaning_is_idempotent_and_rejects_different_source(
    spark, awkward, sample, tmp_path
):
    first_run = collect_sorted_tuples(
        events.stream_clean_sessions(spark, awkward, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(
            events.stream_clean_sessions(spark, awkward, str(tmp_path))
        )
        == first_run
    )
    with pytest.raises(ValueError, match="not the table"):
        events.stream_clean_sessions(spark, sample, str(tmp_path))


def test_streamed_rankings_equal_batch_rankings(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(signups, "SHARD_USERS", 10)
    with stop_at_commit(second_batch, after=True):
        stream_rank_signups(spark, awkward, str(tmp_path))
    streamed_df = stream_rank_signups(spark, awkward, str(tmp_path))

    store = Store(spark, str(tmp_path / "model"))
    model = DestinationModel.load(store)
    test_users_df = enrich_with_summary(
        read_users(spark, awkward).where("split = 'test'"), store.read("summary")
    )
    batch_df = rankings(
        model.score_enriched(test_users_df, ["id"]), model.labels, ["id"]
    )
    assert store.version == 1 and streamed_df.count() == 500
    assert collect_sorted_tuples(streamed_df) == collect_sorted_tuples(batch_df)

    summary_df = signups.read_summary_for_users(
        test_users_df.where("id = 'shared'"), store.read("summary"), store
    )
    assert [row.user_id for row in summary_df.collect()] == ["shared"]
    assert "PartitionFilters: [shard" in physical_plan(summary_df)


def test_streaming_refresh_matches_single_batch_refresh(
    spark, awkward, tmp_path, configure
):
    configure(limits.BUCKET_ROWS_SETTING, 150)
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    shutil.copytree(
        awkward, data_dir, ignore=shutil.ignore_patterns("late_*", "user_lines.*")
    )
    late_events, lines = (
        pq.read_table(table_path(awkward, n)) for n in ("late_sessions", "user_lines")
    )
    # One batch of events is duplicated, and the user batches arrive in reverse order.
    batches_by_table = {
        "late_sessions": [late_events[:40], late_events[:40], late_events[40:]]
    }
    batches_by_table["user_lines"] = [lines[28:], lines[10:28], lines[:10]]
    for name, batches in batches_by_table.items():
        (table_dir := data_dir / f"{name}.parquet").mkdir()
        for index, batch in enumerate(batches):
            pq.write_table(batch, table_dir / f"{index}.parquet")
            os.utime(table_dir / f"{index}.parquet", (index, index))

    def run_stream_with_restart():
        with stop_at_commit(second_batch):
            stream_refresh_predictions(spark, str(data_dir), output_dir)
        snapshot = Store(spark, output_dir)
        test_user_count = snapshot.read("users").where("split = 'test'").count()
        assert (
            snapshot.version == 2
            and snapshot.read("rankings").count() == 5 * test_user_count
        )
        return stream_refresh_predictions(spark, str(data_dir), output_dir)

    batch_dir = Store(spark).location
    actual_df, expected_df = run_concurrently(
        spark,
        run_stream_with_restart,
        lambda: refresh_predictions(spark, str(data_dir), batch_dir),
    )
    assert_same_table(actual_df, expected_df)
    store = Store(spark, output_dir)
    assert_same_table(
        store.read("quarantine"), Store(spark, batch_dir).read("quarantine")
    )

    model = DestinationModel.load(store)
    users_df = store.read("users").where("split = 'test'")
    scored_df = model.score_enriched(
        enrich_with_summary(users_df.drop("line_id"), store.read("summary")), ["id"]
    )
    assert_same_table(actual_df, rankings(scored_df, model.labels, ["id"]))
