"""Skew handling: detect hot keys that are too large for one task and process them separately."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from landfall import limits
from landfall.operators.groups import rebatch_by_key

# Any key outside the top MAX_HOT_KEYS accounts for at most 1 / MAX_HOT_KEYS of the data.
MAX_HOT_KEYS = 20_000

Transform = Callable[[DataFrame], DataFrame]
BatchAggregator = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def _hash_sql(keys: Sequence[str]) -> str:
    return "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, stored as hashes so memory use is independent of key length.

    The hashes only route each row to one of two exact plans, so collisions do not affect results.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> Self:
        """Find the largest keys whose row count, or total `weight`, exceeds the skew threshold."""
        size = F.sum(weight) if weight else count("*")
        key_sizes = df.groupBy(expr(f"{_hash_sql(keys)} AS hash")).agg(
            size.alias("size")
        )
        hot_keys = key_sizes.where(
            f"size > {limits.get_skew_threshold(df.sparkSession)}"
        )
        top_keys = hot_keys.orderBy(desc("size")).take(MAX_HOT_KEYS)
        return cls(tuple(keys), tuple(row.hash for row in top_keys))

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        in_list = ", ".join(f"{value}L" for value in self.hashes)
        return expr(f"{_hash_sql(self.keys)} IN ({in_list})" if in_list else "false")

    def split(
        self, df: DataFrame, non_hot_fn: Transform, hot_fn: Transform
    ) -> DataFrame:
        """Apply `hot_fn` to hot-key rows and `non_hot_fn` to the rest, then union the results."""
        if not self.hashes:
            return non_hot_fn(df)
        return non_hot_fn(df.where(~self.holds())).unionByName(
            hot_fn(df.where(self.holds()))
        )

    def aggregate(
        self, df: DataFrame, agg_fn: Transform, batch_agg_fn: BatchAggregator
    ) -> DataFrame:
        """Apply `agg_fn`, a chain of aggregations that each group by at least these keys.

        Non-hot keys are shuffled once, and `batch_agg_fn` computes the same columns from batches of
        complete key groups. Hot keys use a partial aggregation and a shuffle at each step, so no
        task ever processes all rows of a hot key.
        """
        hot_df = agg_fn(df.where(self.holds()))
        output_columns = hot_df.columns

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "_hash"):
                yield pa.record_batch(batch_agg_fn(batch)).select(output_columns)

        partitioned_df = df.where(~self.holds()).repartition(*self.keys)
        # Sorting by a single integer hash is much faster than sorting by the key columns.
        hashed_df = partitioned_df.withColumn("_hash", expr(_hash_sql(self.keys)))
        sorted_df = hashed_df.sortWithinPartitions("_hash")
        non_hot_df = sorted_df.mapInArrow(aggregate_batches, hot_df.schema.toNullable())
        return non_hot_df.unionByName(hot_df) if self.hashes else non_hot_df
