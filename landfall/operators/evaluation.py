"""Model-agnostic rankings and evaluation metrics computed from class probabilities.

A scored DataFrame has a `probabilities` array ordered by label index. Metrics also require the true
`label_index`, and the loss requires `weight`. An optional `users` column gives the number of
identical users that each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, transform, zeroifnull

from landfall.functions.literals import double_sql
from landfall.functions.probabilities import (
    count_more_likely,
    argmax,
    top_k_classes,
    class_rank,
)
from landfall.operators.labels import LabelSet
from landfall.presets import PROBABILITY_FLOOR, TOP_K
from landfall.sources.tables import create_local_dataframe


def top_countries(labels: LabelSet, k: int = TOP_K) -> Column:
    """Return each row's top `k` labels as a `countries` array, by descending probability."""
    return transform(top_k_classes("probabilities", k), labels.name_at).alias(
        "countries"
    )


def rankings(
    scored_df: DataFrame, labels: LabelSet, keep_cols: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Explode each row's top `k` labels into rows of `rank`, `country` and `probability`."""
    top_classes = posexplode(top_k_classes("probabilities", k)).alias("place", "index")
    return scored_df.select(*keep_cols, "probabilities", top_classes).select(
        *keep_cols,
        expr("place + 1 AS rank"),
        labels.name_at(col("index")).alias("country"),
        expr("probabilities[index] AS probability"),
    )


def explode_label_probabilities(
    scored_df: DataFrame, labels: LabelSet, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into one row of `country` and `probability` per label."""
    exploded_df = scored_df.select(
        *keep_cols, posexplode("probabilities").alias("index", "probability")
    )
    return exploded_df.select(
        *keep_cols, labels.name_at(col("index")).alias("country"), "probability"
    )


def _with_prediction_outcomes(scored_df: DataFrame, k: int) -> DataFrame:
    return scored_df.withColumns(
        {
            "users": col("users") if "users" in scored_df.columns else lit(1),
            "predicted_index": argmax("probabilities"),
            "in_top": count_more_likely("probabilities", "label_index") < k,
            "true_rank": class_rank("probabilities", "label_index"),
        }
    )


def compute_overall_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Compute top-1 and top-k accuracy, NDCG and total weighted log loss per group.

    A tie at rank `k` counts as a hit for top-k accuracy, whereas NDCG uses the tie-broken ranking.
    """
    floor_sql = double_sql(PROBABILITY_FLOOR)
    gain_sql = f"if(true_rank <= {k}, 1 / log2(true_rank + 1), 0)"
    grouped = _with_prediction_outcomes(scored_df, k).groupBy(*group_cols)
    return grouped.agg(
        expr("sum(users) AS users"),
        expr(
            "sum(if(predicted_index = label_index, users, 0)) / sum(users) AS top1_accuracy"
        ),
        expr(f"sum(if(in_top, users, 0)) / sum(users) AS top{k}_accuracy"),
        expr(f"sum(users * {gain_sql}) / sum(users) AS ndcg"),
        expr("sum(users * weight) AS total_weight"),
        expr(
            f"sum(-users * weight * ln(greatest(probabilities[label_index], {floor_sql}))) AS loss"
        ),
    )


def _count_label_pairs(
    scored_df: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    grouped = _with_prediction_outcomes(scored_df, k).groupBy(
        *group_cols, "label_index", "predicted_index"
    )
    return grouped.agg(
        expr("sum(users) AS users"), expr("sum(if(in_top, users, 0)) AS in_top")
    )


def compute_confusion_matrix(
    scored_df: DataFrame, labels: LabelSet, group_cols: Sequence[str]
) -> DataFrame:
    """Count `users` per group for each observed pair of `actual` and `predicted` labels."""
    return _count_label_pairs(scored_df, group_cols, TOP_K).select(
        *group_cols,
        labels.name_at(col("label_index")).alias("actual"),
        labels.name_at(col("predicted_index")).alias("predicted"),
        "users",
    )


def count_label_outcomes(
    scored_df: DataFrame, labels: LabelSet, group_cols: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Count support, predictions, true positives and top-k hits per group and label, in users."""
    all_labels = posexplode(labels.name_array()).alias("index", "country")
    grouped = (
        _count_label_pairs(scored_df, group_cols, k)
        .select("*", all_labels)
        .groupBy(*group_cols, "country")
    )
    return grouped.agg(
        expr("sum(if(label_index = index, users, 0)) AS support"),
        expr("sum(if(predicted_index = index, users, 0)) AS predicted"),
        expr(
            "sum(if(label_index = index AND predicted_index = index, users, 0)) AS hits"
        ),
        expr(f"sum(if(label_index = index, in_top, 0)) AS top{k}_hits"),
    )


def compute_classification_report(scored_df: DataFrame, labels: LabelSet) -> DataFrame:
    """Compute per-label precision, recall and F1, and their support-weighted averages.

    Labels with no support and no predictions are omitted.
    """
    ratios = {
        "precision": "hits, predicted",
        "recall": "hits, support",
        "f1": "2 * hits, predicted + support",
    }
    outcomes_df = count_label_outcomes(scored_df, labels, []).where(
        "support + predicted > 0"
    )
    per_label_df = outcomes_df.selectExpr(
        "'label' AS scope",
        "country",
        *(
            f"coalesce(try_divide({ratio}), 0) AS `{name}`"
            for name, ratio in ratios.items()
        ),
        "support",
    )
    average_df = per_label_df.selectExpr(
        "'average' AS scope",
        "'all' AS country",
        *(
            f"coalesce(sum(`{name}` * support) / sum(support), 0) AS `{name}`"
            for name in ratios
        ),
        "coalesce(sum(support), 0) AS support",
    )
    return per_label_df.unionByName(average_df)


def compare_label_distributions(
    predictions_df: DataFrame, labels: LabelSet
) -> DataFrame:
    """Compare each label's frequency in the predicted `countries` with its training frequency."""
    counts_df = (
        predictions_df.selectExpr("explode(countries) AS country")
        .groupBy("country")
        .count()
    )
    train_counts_df = create_local_dataframe(
        predictions_df.sparkSession,
        labels.to_counts().items(),
        "country string, train_count long",
    )
    return train_counts_df.join(counts_df, "country", "left").select(
        "country",
        zeroifnull("count").alias("predicted_count"),
        "train_count",
        (zeroifnull("count") / counts_df.agg(F.sum("count")).scalar()).alias(
            "predicted_share"
        ),
        expr(f"train_count / {labels.total} AS train_share"),
    )
