"""Out-of-time backtest: train on earlier sign-ups and evaluate on later ones, as in production.

A random holdout covers the same period as the training set. Here each year is scored by a model
fitted without that year's labels, category levels or feature bounds.
"""

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from landfall.concurrency import run_concurrently
from landfall.functions.literals import double_array_sql
from landfall.functions.probabilities import class_rank
from landfall.model.blocks import ExampleBlocks
from landfall.model.training import Learner, train
from landfall.operators.sampling import FIT
from landfall.plans.destination_model import DestinationModel
from landfall.plans.features import FeatureStatistics, transform_features
from landfall.plans.matrix import store_model_inputs
from landfall.plans.summary import enrich_users
from landfall.plans.training import build_initial_network
from landfall.presets import SHORT_EPOCHS, TOP_K
from landfall.sources.schemas import LABEL
from landfall.sources.scratch import materialize, scratch_scope
from landfall.sources.store import Store
from landfall.sources.tables import read_table, create_local_dataframe

# Limit concurrency because each year caches its training examples on the executors.
MAX_CONCURRENT_YEARS = 4

_SIGNUP_YEAR_SQL = "year(date_account_created)"
_RESULT_SCHEMA = (
    "signup_year int, method string, past_users long, users long,"
    " top1_accuracy double, top5_accuracy double, ndcg double"
)


def fit_on_all_users(
    users: DataFrame, weights: DataFrame, epochs: int
) -> DestinationModel:
    """Fit the features and network on all materialized, enriched users, starting from `weights`."""
    statistics = FeatureStatistics.fit(users)
    inputs = store_model_inputs(
        transform_features(users, statistics), statistics, Store(users.sparkSession)
    )
    learner = Learner.start(build_initial_network(weights, inputs))
    with ExampleBlocks(inputs.examples.withColumn("subset", lit(FIT))) as blocks:
        train(blocks, [learner], epochs, measure_every=None)
    return DestinationModel.of(learner.network, inputs)


def compare_methods(model: DestinationModel, users: DataFrame) -> DataFrame:
    """Compute ranking metrics for the network, the constant class prior and their product.

    Ties are broken by the lowest label. A label unseen in training counts as a miss.
    """
    label_counts_sql = double_array_sql(model.labels.counts)
    score_exprs = {
        "network": "probabilities",
        "constant": label_counts_sql,
        "prior_corrected": f"zip_with(probabilities, {label_counts_sql}, (p, n) -> p * n)",
    }
    map_entries = ", ".join(
        f"'{method}', {expr}" for method, expr in score_exprs.items()
    )
    scored = model.score_enriched(users, [LABEL]).select(
        model.labels.index_of(LABEL).alias("label_index"),
        F.expr(f"explode(map({map_entries})) AS (method, scores)"),
    )
    rank = when(col("label_index") >= 0, class_rank("scores", "label_index"))
    by_method = scored.withColumn("rank", rank).groupBy("method")
    return by_method.agg(
        F.expr("count(*) AS users"),
        F.expr("count_if(rank = 1) / count(*) AS top1_accuracy"),
        F.expr(f"count_if(rank <= {TOP_K}) / count(*) AS top{TOP_K}_accuracy"),
        F.expr(f"avg(if(rank <= {TOP_K}, 1 / log2(rank + 1), 0)) AS ndcg"),
    )


def _backtest_year(
    users: DataFrame, weights: DataFrame, epochs: int, year: int
) -> list[Row]:
    with scratch_scope(users.sparkSession):
        model = fit_on_all_users(
            users.where(f"{_SIGNUP_YEAR_SQL} < {year}"), weights, epochs
        )
        results = compare_methods(
            model, users.where(f"{_SIGNUP_YEAR_SQL} = {year}")
        ).collect()
    return [
        Row(year, method, model.labels.total, *metrics) for method, *metrics in results
    ]


def backtest_by_signup_year(
    spark: SparkSession, data_dir: str, epochs: int = SHORT_EPOCHS
) -> DataFrame:
    """Evaluate each sign-up year after the first with a model trained on the preceding years.

    Users without a sign-up date are excluded. Activity is aggregated over the full event log.
    """
    users = materialize(enrich_users(spark, data_dir).where("split = 'train'"))
    (years,) = users.selectExpr(f"sort_array(collect_set({_SIGNUP_YEAR_SQL}))").first()
    evaluate_year = partial(
        _backtest_year, users, read_table(spark, data_dir, "start_weights"), epochs
    )
    results = [
        row
        for year_batch in batched(years[1:], MAX_CONCURRENT_YEARS)
        for rows in run_concurrently(
            spark, *(partial(evaluate_year, year) for year in year_batch)
        )
        for row in rows
    ]
    return create_local_dataframe(spark, results, _RESULT_SCHEMA)
