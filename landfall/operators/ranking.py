"""Distributed ranks and running totals for data too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, zeroifnull

from landfall.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum for each entry in `totals`, ordered by `order_by` within each `by` group.

    Rows are range-partitioned. Each partition is summed independently, then offset by the total of
    the preceding partitions. `order_by` must have no ties, and `by` columns must be non-null.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*by, "_slice"]
    # This window sees one row per range partition, regardless of the input size.
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned_df.groupBy(*partition_keys).agg(
        *(
            F.sum(F.sum(expr)).over(offset_window).alias(f"_{name}")
            for name, expr in totals.items()
        )
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned_df.join(offsets, partition_keys).select(
        *df.columns,
        *(
            (F.sum(expr).over(running_window) + zeroifnull(f"_{name}")).alias(name)
            for name, expr in totals.items()
        ),
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based `rank`, ordered by `order_by` within each `by` group."""
    return with_running_totals(df, order_by, {"rank": lit(1)}, by)
