"""Rank destinations for new users as they sign up."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.evaluation import rankings
from landfall.operators.lookup import Lookup
from landfall.plans.destination_model import DestinationModel
from landfall.plans.scoring import save_initial_model
from landfall.plans.summary import enrich_with_summary, summarize_raw
from landfall.sources.folding import append_and_compact
from landfall.sources.scratch import materialize, new_scratch_path
from landfall.sources.store import Store
from landfall.sources.tables import read_table, read_users, replace_nan_with_null
from landfall.streaming.sinks import start_store_sink
from landfall.streaming.source import read_table_stream

# Target number of users per summary shard, and the maximum number of shards.
SHARD_USERS = 50_000
MAX_SHARDS = 2**16


def _shard_column(store: Store) -> Column:
    return pmod(F.hash("user_id"), lit(store.facts["summary_shards"])).alias("shard")


def save_summary(summary: DataFrame, store: Store) -> None:
    """Write a materialized `summary` hash-partitioned by user, so small lookups read few files."""
    store.facts["summary_shards"] = min(
        math.ceil((summary.count() + 1) / SHARD_USERS), MAX_SHARDS
    )
    store.write(
        "summary",
        summary.select("*", _shard_column(store)).repartition("shard"),
        "shard",
    )


def read_summary_for_users(
    users: DataFrame, summary: DataFrame, store: Store
) -> DataFrame:
    """Look up `users` in the `summary` written by `save_summary`, reading only their shards."""
    user_ids = users.selectExpr("id AS user_id")
    (shards,) = user_ids.agg(collect_set(_shard_column(store))).first()
    pruned_summary = summary.where(f"shard IN ({', '.join(map(str, [-1, *shards]))})")
    return Lookup.over(user_ids, ["user_id"]).join(pruned_summary, "left_semi")


def start_ranking(
    signups: DataFrame, model_store: Store, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each new user's top destinations to the `rankings` table.

    `model_store` must contain a model and a summary written by `save_summary`.
    """
    model = DestinationModel.load(model_store)
    summary = model_store.read("summary")

    def write_batch(users: DataFrame, store: Store) -> None:
        enriched_df = enrich_with_summary(
            replace_nan_with_null(users),
            read_summary_for_users(users, summary, model_store),
        )
        ranked_df = rankings(
            model.score_enriched(enriched_df, ["id"]), model.labels, ["id"]
        )
        append_and_compact(store, "rankings", ranked_df, fold=lambda df: df)

    return start_store_sink(signups, location, write_batch, interval)


def stream_rank_signups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the new users in `data_dir` through a saved model, and return their rankings.

    The first run at `output` trains the model and saves it with the activity summary. Both are
    frozen after that, so a user's ranking does not depend on arrival time.
    """
    location = output or new_scratch_path(spark)
    model_store = Store(spark, f"{location}/model")
    if "weights" not in model_store:
        summary = materialize(summarize_raw(read_table(spark, data_dir, "sessions")))
        save_summary(summary, model_store)
        save_initial_model(
            materialize(enrich_with_summary(read_users(spark, data_dir), summary)),
            model_store,
        )

    signups = read_table_stream(spark, data_dir, "test_users", location)
    start_ranking(signups, model_store, location).awaitTermination()
    return Store(spark, location).read("rankings")
