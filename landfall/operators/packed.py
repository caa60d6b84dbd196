"""Compact storage of categorical counts, packed into one row per key.

Category columns are correlated, so a few combinations account for nearly all rows. These are
dictionary-encoded, turning a key's rows into an integer array that is much cheaper to shuffle and
reread than the strings. Any remaining combinations are stored unencoded, so cardinality is
unbounded and the dictionary's contents never affect results. Hot keys are not packed and keep one
row per combination.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    desc,
    expr,
    inline,
    isnull,
    octet_length,
    struct,
    when,
)

from landfall import limits
from landfall.concurrency import run_concurrently
from landfall.operators.lookup import Lookup
from landfall.operators.skew import BatchAggregator, HotKeys, Transform
from landfall.sources.scratch import materialize

# Pickle this module by value so executors can unpack rows without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cap the dictionary's entry count and bytes per entry, since it is sent to every executor.
MAX_CODES = 2**15
_MAX_DICTIONARY_ENTRY_BYTES = 256
# Approximate number of rows a task unpacks at a time.
_BATCH_ROWS = 2**16

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


def _build_category_dictionary(category_counts: DataFrame) -> Lookup:
    """Assign a zero-based `_code` to the most frequent combinations within the size limit."""
    spark = category_counts.sparkSession
    columns = category_counts.drop("count").columns
    capacity = min(
        MAX_CODES, limits.broadcast_bytes(spark) // (2 * _MAX_DICTIONARY_ENTRY_BYTES)
    )
    eligible = category_counts.where(
        octet_length(concat_ws("", *columns)) <= _MAX_DICTIONARY_ENTRY_BYTES
    )
    entries = (
        eligible.orderBy(desc("count"), *columns)
        .limit(max(capacity, 0))
        .drop("count")
        .toArrow()
    )
    dictionary = entries.append_column("_code", pa.array(np.arange(len(entries))))
    return Lookup.build(spark.createDataFrame(dictionary), columns)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _split_batch(packed: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    cumulative_rows = np.cumsum(
        _list_lengths(packed["_coded"]) + _list_lengths(packed["_others"])
    )
    starts = np.flatnonzero(np.diff(cumulative_rows // _BATCH_ROWS, prepend=-1))
    return (packed[start:end] for start, end in pairwise([*starts, len(packed)]))


def _split_codes(packed_values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    high_bits = packed_values.to_numpy() // MAX_CODES
    return high_bits, packed_values.to_numpy() - high_bits * MAX_CODES


def _unpack_batch(
    packed: pa.RecordBatch, dictionary: Mapping, keys: Sequence[str]
) -> pa.RecordBatch:
    """Unpack a batch into rows. Each key's totals appear on one row and are null on the rest.

    Keys and categories are dictionary arrays, so encoded strings are stored once for all rows.
    """
    encoded = packed["_coded"]
    unencoded = packed["_others"]
    batch_indices = np.arange(len(packed))
    partial_counts, codes = _split_codes(encoded.flatten())
    key_codes = pa.array(
        batch_indices.repeat(_list_lengths(encoded)) * MAX_CODES + codes
    ).dictionary_encode()
    counts = np.zeros(len(key_codes.dictionary), np.int64)
    np.add.at(counts, key_codes.indices.to_numpy(), partial_counts)
    key_indices, codes = _split_codes(key_codes.dictionary)

    unencoded_rows = pa.RecordBatch.from_struct_array(unencoded.flatten())
    used_codes = pa.array(codes).dictionary_encode()
    entry_indices = pa.array(
        np.append(
            used_codes.indices,
            len(used_codes.dictionary) + np.arange(len(unencoded_rows)),
        )
    )
    columns = {"count": np.append(counts, unencoded_rows["count"])}
    for name, categories in dictionary.items():
        chunks = (
            categories.take(used_codes.dictionary).cast(unencoded_rows[name].type),
            unencoded_rows[name],
        )
        columns[name] = (
            pa.concat_arrays(chunks).dictionary_encode("encode").take(entry_indices)
        )

    key_indices = np.concatenate(
        [key_indices, batch_indices.repeat(_list_lengths(unencoded))]
    )
    totals_row_by_key = np.empty_like(batch_indices)
    row_indices = np.arange(len(key_indices))
    totals_row_by_key[key_indices] = row_indices
    totals_indices = pa.array(
        key_indices, mask=totals_row_by_key[key_indices] != row_indices
    )
    columns |= {
        key: pa.DictionaryArray.from_arrays(key_indices, packed[key]) for key in keys
    }
    for name in packed.drop_columns(["_coded", "_others", *keys]).column_names:
        columns[name] = packed[name].take(totals_indices)
    return pa.record_batch(columns)


@dataclass(frozen=True)
class PackedRows:
    """Rows of keys, categories, a `count` and totals, shuffled once and reused across aggregations.

    Totals are stored per key only, so they can no longer be grouped by category.
    """

    keys: tuple[str, ...]
    codes: DataFrame
    light: DataFrame
    heavy: DataFrame
    has_heavy: bool
    change: BatchTransform | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        category_counts: DataFrame,
        totals: Mapping[str, str],
        heavy: HotKeys,
    ) -> Self:
        """Pack and materialize `rows`. `totals` maps numeric columns to 'sum', 'min' or 'max'.

        `category_counts` contains only the category columns and the `count` of each combination.
        """
        codes = _build_category_dictionary(category_counts)
        total_aggs = [
            expr(f"{agg_fn}(`{name}`) AS `{name}`") for name, agg_fn in totals.items()
        ]
        entries = {
            "_coded": expr(f"bigint(count) * {MAX_CODES} + _code"),
            "_others": when(isnull("_code"), struct(*codes.keys, "count")),
        }
        encoded_df = codes.join(rows.where(~heavy.holds())).withColumns(entries)
        list_aggs = (collect_list(name).alias(name) for name in entries)
        packed_df = encoded_df.groupBy(*heavy.keys).agg(*total_aggs, *list_aggs)
        hot_groups = rows.where(heavy.holds()).groupBy(*heavy.keys, *codes.keys)
        hot_df = hot_groups.agg(F.sum("count").alias("count"), *total_aggs)
        materialized = run_concurrently(
            rows.sparkSession,
            lambda: materialize(packed_df),
            lambda: materialize(hot_df) if heavy.hashes else hot_df,
        )
        return cls(heavy.keys, codes.table, *materialized, has_heavy=bool(heavy.hashes))

    def changed(
        self, category_fn: Transform, batch_fn: BatchTransform, hot_fn: Transform
    ) -> Self:
        """Return a copy with transformed categories. Packed rows can be transformed only once.

        Non-hot keys pass through `category_fn`, which must preserve every row and depend only on
        the category columns, then through `batch_fn` in batches of complete key groups. `hot_fn`
        applies the equivalent transformation to hot keys.
        """
        if self.change:
            raise ValueError("these packed rows have been changed already")
        keyed_df = self.light.withColumn("_key", struct(*self.keys))
        unencoded_df = category_fn(keyed_df.select("_key", inline("_others")))
        entry = struct(*unencoded_df.drop("_key").columns)
        repacked_df = unencoded_df.groupBy("_key").agg(
            collect_list(entry).alias("_others")
        )
        non_hot_df = (
            keyed_df.drop("_others")
            .join(repacked_df.hint("merge"), "_key", "left")
            .drop("_key")
        )
        codes = category_fn(self.codes)
        hot_df = hot_fn(self.heavy) if self.has_heavy else self.heavy
        return replace(
            self, codes=codes, light=non_hot_df, heavy=hot_df, change=batch_fn
        )

    def aggregate(self, agg_fn: Transform, batch_agg_fn: BatchAggregator) -> DataFrame:
        """Aggregate like `HotKeys.aggregate`, but without shuffling non-hot keys again."""
        hot_df = agg_fn(self.heavy)
        codes = self.codes.toArrow().sort_by("_code").drop("_code")
        dictionary = {name: codes[name].combine_chunks() for name in codes.column_names}
        output_columns = hot_df.columns
        keys = self.keys
        transform = self.change

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in _split_batch(batch):
                    unpacked = _unpack_batch(chunk, dictionary, keys)
                    aggregated = batch_agg_fn(
                        transform(unpacked) if transform else unpacked
                    )
                    yield pa.record_batch(aggregated).select(output_columns)

        non_hot_df = self.light.mapInArrow(
            aggregate_batches, hot_df.schema.toNullable()
        )
        return non_hot_df.unionByName(hot_df) if self.has_heavy else non_hot_df
