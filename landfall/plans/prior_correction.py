"""Build a prior-corrected submission for metrics that weight all users equally.

Class weights train the network under a uniform prior over destinations, so its unweighted accuracy
is below that of a most-frequent-class baseline. Bayes' rule restores the observed class priors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from landfall.concurrency import run_concurrently
from landfall.functions.literals import double_array_sql
from landfall.operators.evaluation import (
    compute_overall_metrics,
    rankings,
    top_countries,
)
from landfall.operators.labels import LabelSet
from landfall.operators.profiling import union_with_source
from landfall.operators.sampling import HOLDOUT
from landfall.plans.matrix import model_inputs
from landfall.plans.training import train_model
from landfall.presets import SEED, SHORT_EPOCHS
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.submission import write_submission


def apply_prior_correction(scored: DataFrame, labels: LabelSet) -> DataFrame:
    """Scale `probabilities` by label counts and renormalize. `uncorrected` keeps the originals."""
    products = (
        f"zip_with(probabilities, {double_array_sql(labels.counts)}, (p, n) -> p * n)"
    )
    weighted = scored.selectExpr("*", f"{products} AS _products")
    summed = weighted.selectExpr(
        "*", "aggregate(_products, 0D, (total, p) -> total + p) AS _total"
    )
    return summed.selectExpr(
        "* EXCEPT (probabilities, _products, _total)",
        "probabilities AS uncorrected",
        "transform(_products, p -> p / _total) AS probabilities",
    )


def _compare_with_baseline(holdout: DataFrame, labels: LabelSet) -> DataFrame:
    priors = expr(double_array_sql(count / labels.total for count in labels.counts))
    models = {
        "corrected": holdout,
        "constant": holdout.withColumn("probabilities", priors),
    }
    metrics = compute_overall_metrics(union_with_source(models, "model"), ["model"])
    return metrics.select("model", "users", "top1_accuracy", "ndcg")


def prior_corrected_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = SHORT_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Train the class-weighted network and write a prior-corrected submission.

    Stores the model, the submission, and holdout `metrics` for the model and a constant baseline.
    Returns rankings for all users, with both the uncorrected and the corrected probability.
    """
    inputs = model_inputs(spark, data_dir)
    store = Store(spark, output)
    model = train_model(inputs, store, epochs, seed)
    labels = inputs.labels
    new_users = inputs.new_users.withColumn("subset", lit("test"))
    all_users = inputs.examples.unionByName(new_users, allowMissingColumns=True)
    scored = materialize(
        apply_prior_correction(
            model.score(all_users, ["subset", "id", "label_index", "weight"]), labels
        )
    )
    raw_probability = get("uncorrected", labels.index_of("country")).alias(
        "network_probability"
    )
    ranked = rankings(scored, labels, ["subset", "id", "uncorrected"]).select(
        "*", raw_probability
    )
    predictions = scored.where("subset = 'test'").select("id", top_countries(labels))
    holdout = scored.where(f"subset = '{HOLDOUT}'")
    run_concurrently(
        spark,
        lambda: store.write("rankings", ranked.drop("uncorrected")),
        lambda: store.write("metrics", _compare_with_baseline(holdout, labels)),
        lambda: write_submission(predictions, store),
    )
    store.commit()
    return store.read("rankings")
