"""Rankings and metrics for a baseline model that needs no training loop or event log.

The baseline predicts the destination distribution of fit-subset users with the same language and
marketing source. Its scores are exact and cheap to compute, so it serves as a benchmark for the
network and as a sanity check for the metrics.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.model.segment_prior import SegmentPrior
from landfall.operators.evaluation import (
    compare_label_distributions,
    compute_confusion_matrix,
    compute_overall_metrics,
    compute_classification_report,
    rankings,
    top_countries,
)
from landfall.operators.sampling import HOLDOUT
from landfall.plans.destinations import with_subset
from landfall.sources.schemas import LABEL
from landfall.sources.tables import read_table

SEGMENT_COLUMNS = ("language", "affiliate_provider")


def fit_baseline(spark: SparkSession, data_dir: str) -> SegmentPrior:
    """Fit the baseline on the labelled users in `data_dir`."""
    return SegmentPrior.fit(
        with_subset(read_table(spark, data_dir, "train_users")), SEGMENT_COLUMNS, LABEL
    )


def _compute_baseline_metrics(
    spark: SparkSession, data_dir: str, *metric_names: str
) -> DataFrame:
    scored = fit_baseline(spark, data_dir).scored_cohorts()
    return compute_overall_metrics(scored, ["subset"]).select(
        "subset", "users", *metric_names
    )


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's top-1 and top-5 accuracy."""
    return _compute_baseline_metrics(spark, data_dir, "top1_accuracy", "top5_accuracy")


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's weighted log loss, which is the network's training objective."""
    return _compute_baseline_metrics(spark, data_dir, "total_weight", "loss")


def ranking_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's NDCG, which rewards ranking the true destination higher."""
    return _compute_baseline_metrics(spark, data_dir, "ndcg")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's holdout precision, recall and F1, per destination and averaged."""
    model = fit_baseline(spark, data_dir)
    return compute_classification_report(
        model.scored_cohorts().where(f"subset = '{HOLDOUT}'"), model.labels
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by true destination and the baseline's top prediction."""
    model = fit_baseline(spark, data_dir)
    matrix = compute_confusion_matrix(model.scored_cohorts(), model.labels, ["subset"])
    return matrix.withColumnRenamed("actual", LABEL)


def top_five_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's top five destinations and their probabilities for each test user."""
    model = fit_baseline(spark, data_dir)
    return rankings(
        model.score(read_table(spark, data_dir, "test_users")), model.labels, ["id"]
    )


def compare_prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of the baseline's test predictions with that of training labels."""
    model = fit_baseline(spark, data_dir)
    scored = model.score(read_table(spark, data_dir, "test_users"))
    return compare_label_distributions(
        scored.select(top_countries(model.labels)), model.labels
    )
