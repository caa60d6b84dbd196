"""Track how each delivery changes the medians used to impute missing `secs_elapsed`.

A producer using a different time unit, or a faulty timer, shifts many actions' medians at once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from landfall.operators.running_medians import IncrementalMedians
from landfall.plans.cleaning import get_valid_events
from landfall.plans.refresh import iter_first_arrivals
from landfall.sources.folding import append_and_compact
from landfall.sources.ledger import Ledger
from landfall.sources.scratch import scratch_scope
from landfall.sources.store import Store
from landfall.sources.tables import read_table

_TIMED_DELIVERY_LEDGER = Ledger("timed_deliveries")
_ELAPSED_MEDIANS = IncrementalMedians("timed_seconds", ["action"], "secs_elapsed")


def _commit_medians(
    store: Store, delivery_no: int, name: str | None, events: DataFrame
) -> None:
    with scratch_scope(store.spark):
        medians = _ELAPSED_MEDIANS.add(store, get_valid_events(events)).select(
            "action",
            lit(delivery_no).cast("long").alias("delivery_no"),
            lit(name).cast("string").alias("delivery"),
            col("secs_elapsed").alias("median_secs"),
        )
        append_and_compact(store, "median_history", medians, lambda df: df)
    store.commit()


def action_median_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each action's exact running median seconds after every delivery with timings for it.

    The initial log is the unnamed delivery 0. `previous_secs` is the action's prior median, if any.
    Only a delivery's first arrival is counted, and later runs process only new deliveries.
    """
    store = Store(spark, output)
    if "median_history" not in store:
        _commit_medians(store, 0, None, read_table(spark, data_dir, "sessions"))
    for name, events in iter_first_arrivals(
        read_table(spark, data_dir, "session_deliveries")
    ):
        if delivery_no := _TIMED_DELIVERY_LEDGER.enter(store, name):
            _commit_medians(store, delivery_no, name, events)
    previous_median = lag("median_secs").over(
        Window.partitionBy("action").orderBy("delivery_no")
    )
    return store.read("median_history").withColumn("previous_secs", previous_median)
