"""Incrementally refresh new users' stored rankings, without refitting the model or features.

A single store holds the summary, users, model and rankings. A refresh merges late events and user
lines, reranks the affected users, and commits everything atomically. It is therefore safe to
interrupt and rerun, and it touches only the affected users' buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.concurrency import run_concurrently
from landfall.operators.evaluation import rankings
from landfall.plans.destination_model import DestinationModel
from landfall.plans.features import fit_transform_features
from landfall.plans.ingestion import USERS, upsert_user_lines, write_initial_users
from landfall.plans.matrix import store_model_inputs
from landfall.plans.refresh import (
    SUMMARY,
    compute_content_hash,
    merge_delivery,
    write_initial_summary,
)
from landfall.plans.summary import enrich_with_summary
from landfall.plans.training import load_stored_network
from landfall.sources.buckets import BucketedTable
from landfall.sources.schemas import USER_KEY
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.submission import write_submission
from landfall.sources.tables import read_table, read_users

RANKINGS = BucketedTable("rankings", ["id"])


def write_initial_rankings(store: Store, data_dir: str) -> None:
    """Write the summary, users, model and `rankings` from the data and weights in `data_dir`."""
    spark = store.spark
    users = read_users(store.spark, data_dir)
    summary, _ = run_concurrently(
        spark,
        lambda: write_initial_summary(store, read_table(spark, data_dir, "sessions")),
        lambda: write_initial_users(store, users),
    )
    inputs = store_model_inputs(
        *fit_transform_features(enrich_with_summary(users, summary)), Store(spark)
    )
    model = DestinationModel.of(load_stored_network(spark, data_dir, inputs), inputs)
    ranked = rankings(model.score(inputs.new_users, ["id"]), model.labels, ["id"])
    run_concurrently(
        spark, lambda: model.save(store), lambda: RANKINGS.write(store, ranked)
    )


def refresh_rankings(
    store: Store,
    model: DestinationModel,
    delivery: str,
    late_events: DataFrame,
    user_lines: DataFrame,
) -> int:
    """Merge late events and user lines, rerank the affected users, and return their count."""
    resummarized_users, upserted_users = run_concurrently(
        store.spark,
        lambda: merge_delivery(store, delivery, late_events),
        lambda: upsert_user_lines(store, user_lines),
    )
    changed_keys = upserted_users.where("split = 'test'").select(*USER_KEY)
    if resummarized_users is not None:
        changed_keys = changed_keys.union(
            resummarized_users.selectExpr("'test'", "user_id")
        )
    users = materialize(
        USERS.near(store, changed_keys).join(changed_keys, list(USER_KEY), "left_semi")
    )
    if count := users.count():
        summary = SUMMARY.near(store, users.selectExpr("id AS user_id"))
        scored = model.score_enriched(
            enrich_with_summary(users.drop("line_id"), summary), ["id"]
        )
        RANKINGS.upsert(store, materialize(rankings(scored, model.labels, ["id"])))
    return count


def _write_rankings_submission(store: Store) -> None:
    ranked_countries = expr(
        "sort_array(collect_list(struct(rank, country))).country AS countries"
    )
    write_submission(store.read("rankings").groupBy("id").agg(ranked_countries), store)


def refresh_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh new users' stored rankings with the late events and user exports in `data_dir`.

    An empty `output` is first initialized from the session log, users and weights in `data_dir`.
    """
    store = Store(spark, output)
    if "rankings" not in store:
        write_initial_rankings(store, data_dir)
        _write_rankings_submission(store)
        store.commit()
    late_events, user_lines = (
        read_table(spark, data_dir, name) for name in ("late_sessions", "user_lines")
    )
    if refresh_rankings(
        store,
        DestinationModel.load(store),
        compute_content_hash(late_events),
        late_events,
        user_lines,
    ):
        _write_rankings_submission(store)
    if store.has_changes:
        store.commit()
    return store.read("rankings")
