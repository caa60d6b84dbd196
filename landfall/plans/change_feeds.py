"""Change data feeds for downstream systems that replicate the summary or the submission.

A consumer records the store version it last read, then requests only the changes since then.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.changes import diff_rows
from landfall.plans.refresh import SUMMARY, refresh_session_summary
from landfall.plans.reranking import refresh_predictions
from landfall.plans.summary import SUMMARY_COLUMNS
from landfall.sources.store import Store
from landfall.sources.submission import read_submission


def get_summary_changes_since(store: Store, version: int) -> DataFrame:
    """Return users whose summary changed since `version`, with the `change` type and new values.

    Only buckets rewritten since that version are read. Removed users have null values.
    """
    snapshots = SUMMARY.unshared(store.as_of(version), store)
    changes = diff_rows(
        *(df.select("user_id", *SUMMARY_COLUMNS) for df in snapshots), ["user_id"]
    )
    return changes.select("user_id", "change", "changed_columns", "present.*")


def get_submission_changes_since(store: Store, version: int) -> DataFrame:
    """Return each `id` and `rank` whose `country` differs from its `earlier_country` at `version`.

    Compares the CSV files directly. A user absent from one submission has nulls on that side.
    """
    stores = store.as_of(version), store
    submissions = (
        read_submission(store.spark, *snapshot.paths("submission"))
        for snapshot in stores
    )
    return diff_rows(*submissions, ["id", "rank"]).selectExpr(
        "id",
        "rank",
        "change",
        "earlier.country AS earlier_country",
        "present.country AS country",
    )


def session_summary_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, since: int = 1
) -> DataFrame:
    """Merge late-arriving events and return the summaries that changed after version `since`.

    This covers users with late events as well as users whose imputed values changed as a result.
    """
    location = Store(spark, output).location
    refresh_session_summary(spark, data_dir, location)
    return get_summary_changes_since(Store(spark, location), since)


def submission_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, since: int = 1
) -> DataFrame:
    """Refresh the predictions and return the submission rows that changed after version `since`.

    If far more rows changed than the late data can explain, roll back with `Store.restore`.
    """
    location = Store(spark, output).location
    refresh_predictions(spark, data_dir, location)
    return get_submission_changes_since(Store(spark, location), since)
