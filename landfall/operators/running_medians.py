"""Incrementally maintained exact medians per group, without rescanning historical data.

State is stored in two append-only tables: each group's histogram, and its value counts bucketed by
group and bin. The histogram locates the bin containing the median, so only that bin's bucket is
read. Values are retracted by appending negative counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from landfall.operators.percentiles import (
    resolve_percentiles,
    build_initial_histogram,
    merge_histograms,
    find_percentile_bins,
    select_weighted_values,
    with_initial_bin,
)
from landfall.sources.buckets import BucketedTable
from landfall.sources.scratch import materialize
from landfall.sources.store import Store


@dataclass(frozen=True)
class IncrementalMedians:
    """Medians of `column` grouped by `keys`, backed by tables `<name>` and `<name>_histogram`."""

    name: str
    keys: Sequence[str]
    column: str

    @property
    def _values(self) -> BucketedTable:
        return BucketedTable(self.name, [*self.keys, "_bin"])

    def reserve(self, store: Store, max_rows: int) -> None:
        """Size the values table for up to `max_rows` rows. Call before the first `add`."""
        self._values.reserve(store, max_rows)

    def add(self, store: Store, df: DataFrame) -> DataFrame:
        """Add the values in `df` and return the all-time median of each group that received one.

        Null and NaN values are ignored. A null key is treated as a regular group.
        """
        return materialize(self._count(store, df, 1)[0])

    def remove(self, store: Store, df: DataFrame) -> DataFrame:
        """Retract previously added rows. Groups with no remaining values get a null median."""
        medians, changed_bins = self._count(store, df, -1)
        groups = medians.unionByName(
            changed_bins.select(*self.keys), allowMissingColumns=True
        )
        return materialize(
            groups.groupBy(*self.keys).agg(F.max(self.column).alias(self.column))
        )

    def _count(
        self, store: Store, df: DataFrame, sign: int
    ) -> tuple[DataFrame, DataFrame]:
        """Apply each row with weight `sign` and return the updated medians and changed bins."""
        keys = list(self.keys)
        values_table = self._values
        histogram_table = BucketedTable(f"{self.name}_histogram", keys)

        def merge_values(values: DataFrame) -> DataFrame:
            net_weights = values.groupBy(*keys, "_value").agg(
                F.sum("_weight").alias("_weight")
            )
            return with_initial_bin(net_weights.where("_weight != 0"))

        def merge_bins(bins: DataFrame) -> DataFrame:
            return merge_histograms(bins, keys)

        signed_values = select_weighted_values(df, keys, self.column).withColumn(
            "_weight", lit(sign)
        )
        histogram_delta = build_initial_histogram(
            values_table.append(store, merge_values(signed_values), merge_values), keys
        )
        changed_bins = histogram_table.append(store, histogram_delta, merge_bins)
        changed_groups = changed_bins.select(struct(*keys).alias("_group"))
        histograms = histogram_table.near(store, changed_bins).join(
            changed_groups, struct(*keys) == col("_group"), "semi"
        )
        searches = find_percentile_bins(
            merge_bins(histograms.repartition(*keys)), keys, [50]
        )
        median_bins = with_initial_bin(
            searches.table.withColumnRenamed("_low", "_value")
        )
        medians = resolve_percentiles(values_table.near(store, median_bins), searches)
        return medians.select(*keys, col("value").alias(self.column)), changed_bins
