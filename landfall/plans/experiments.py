"""Experiments that support the model's design choices. Network variants are trained together."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zip_with

from landfall.model.blocks import ExampleBlocks, View
from landfall.model.scoring import with_probabilities
from landfall.model.training import Learner, train
from landfall.operators.evaluation import count_label_outcomes, compute_overall_metrics
from landfall.operators.profiling import union_with_source
from landfall.operators.sampling import FIT, HOLDOUT
from landfall.plans.baseline import fit_baseline
from landfall.plans.dates import BOOKING_FEATURES
from landfall.plans.destination_model import layer_sizes, init_learner
from landfall.plans.matrix import ModelInputs, model_inputs
from landfall.presets import SEED, SHORT_EPOCHS
from landfall.sources.scratch import materialize
from landfall.sources.tables import create_local_dataframe

_TARGETS = ("subset", "label_index", "weight")


def train_variants(
    inputs: ModelInputs, variants: Mapping[object, Learner], epochs: int
) -> DataFrame:
    """Train all variants and return the examples scored by each, with its name in `variant`."""
    with ExampleBlocks(inputs.examples) as blocks:
        train(blocks, list(variants.values()), epochs, measure_every=None)

    def score(learner: Learner) -> DataFrame:
        return with_probabilities(
            learner.view.narrowed(inputs.examples), learner.network, _TARGETS
        )

    return union_with_source(
        {name: score(learner) for name, learner in variants.items()}, "variant"
    )


def _count_hits_by_label(
    inputs: ModelInputs, variants: Mapping[str, Learner], epochs: int
) -> DataFrame:
    scored = train_variants(inputs, variants, epochs)
    outcome_counts = count_label_outcomes(scored, inputs.labels, ["variant", "subset"])
    combinations = product(variants, (FIT, HOLDOUT), inputs.labels.names)
    grid = create_local_dataframe(
        scored.sparkSession,
        combinations,
        "variant string, subset string, country string",
    )
    return grid.join(outcome_counts, grid.columns, "left").fillna(0)


def compare_class_weighting(
    spark: SparkSession, data_dir: str, epochs: int = SHORT_EPOCHS, seed: int = SEED
) -> DataFrame:
    """Compare hits per label with and without class weights, which trade accuracy for recall."""
    inputs = model_inputs(spark, data_dir)
    variants = {
        "weighted": init_learner(inputs, seed),
        "unweighted": init_learner(inputs, seed, view=View(weighted=False)),
    }
    return _count_hits_by_label(inputs, variants, epochs)


def compare_booking_features(
    spark: SparkSession, data_dir: str, epochs: int = SHORT_EPOCHS, seed: int = SEED
) -> DataFrame:
    """Compare hits per label with and without booking date features to measure target leakage."""
    inputs = model_inputs(spark, data_dir, leave_out=())
    non_booking_spans = tuple(
        span for c, span in inputs.layout.spans.items() if c not in BOOKING_FEATURES
    )
    variants = {
        "without_booking": init_learner(
            inputs, seed, view=View(spans=non_booking_spans)
        ),
        "with_booking": init_learner(inputs, seed),
    }
    return _count_hits_by_label(inputs, variants, epochs)


def compare_network_widths(
    spark: SparkSession,
    data_dir: str,
    epochs: int = SHORT_EPOCHS,
    seed: int = SEED,
    first_layers: Sequence[int] = (25, 50, 100),
) -> DataFrame:
    """Compare loss and holdout accuracy by width, flagging the lowest holdout loss as `chosen`."""
    inputs = model_inputs(spark, data_dir)
    sizes = {width: layer_sizes(inputs, width) for width in first_layers}
    variants = {width: init_learner(inputs, seed, width) for width in sizes}
    metrics = compute_overall_metrics(
        train_variants(inputs, variants, epochs), ["variant", "subset"]
    )

    def metric_sql(subset: str, metric: str) -> str:
        return f"max(if(subset = '{subset}', {metric}, 0))"

    second_layer_cases = " ".join(
        f"WHEN {width} THEN {second_width}"
        for _, width, second_width, _ in sizes.values()
    )
    metrics_by_width = metrics.groupBy(
        expr("variant AS first_layer"),
        expr(f"CASE variant {second_layer_cases} END AS second_layer"),
    ).agg(
        *(
            expr(f"{metric_sql(s, m)} AS {s}_{m}")
            for m in ("users", "loss")
            for s in (FIT, HOLDOUT)
        ),
        *(
            expr(f"{metric_sql(HOLDOUT, m)} AS {m}")
            for m in ("top1_accuracy", "top5_accuracy")
        ),
    )
    results = materialize(metrics_by_width)
    best_width = results.agg(
        expr("min_by(first_layer, struct(holdout_loss, first_layer))")
    ).scalar()
    return results.withColumn("chosen", col("first_layer") == best_width)


def compare_with_baselines(
    spark: SparkSession, data_dir: str, epochs: int = SHORT_EPOCHS, seed: int = SEED
) -> DataFrame:
    """Compare the network's accuracy and NDCG with those of the baseline models.

    Class weighting makes the network assume a uniform prior over destinations. The
    `network_with_prior` model multiplies its probabilities by the observed class priors, which is
    the fair comparison when all users are weighted equally.
    """
    inputs = model_inputs(spark, data_dir)
    baseline = fit_baseline(spark, data_dir)
    learner = init_learner(inputs, seed)
    network_scores = materialize(train_variants(inputs, {"network": learner}, epochs))
    prior = lit(baseline.overall)
    scores_by_model = {
        "commonest": baseline.cohorts.withColumn("probabilities", prior),
        "segment": baseline.scored_cohorts(),
        "network": network_scores,
        "network_with_prior": network_scores.withColumn(
            "probabilities",
            zip_with("probabilities", prior, lambda p, class_prior: p * class_prior),
        ),
    }
    metrics = {
        name: compute_overall_metrics(df, ["subset"])
        for name, df in scores_by_model.items()
    }
    return union_with_source(metrics, "model").drop("total_weight", "loss")
