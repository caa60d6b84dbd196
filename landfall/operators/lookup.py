"""Lookup joins onto large tables whose join keys may be heavily skewed."""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from landfall import limits
from landfall.operators.skew import HotKeys
from landfall.sources.scratch import materialize

MAX_FETCH_BYTES = 2**26

_ROW_OVERHEAD_BYTES = 48
# Maximum number of tasks to spread a hot key across when its lookup rows can't be broadcast.
_MAX_SALTS = 256


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            return f"16 + coalesce(octet_length({value_sql}), 0)"
        case StructType():
            return " + ".join(
                _value_size_sql(f"{value_sql}.`{f.name}`", f.dataType)
                for f in data_type
            )
        case ArrayType(elementType=NumericType()):
            return f"24 + 8 * coalesce(array_size({value_sql}), 0)"
        case ArrayType(elementType=element_type):
            merge_sql = f"(total, x) -> total + {_value_size_sql('x', element_type)}"
            return f"24 + coalesce(aggregate({value_sql}, 0L, {merge_sql}), 0)"
        case MapType():
            raise TypeError(
                f"cannot tell the size of {value_sql} of type {data_type.simpleString()}"
            )
        case _:
            return "8"


def _table_stats_exprs(table: DataFrame, keys: Sequence[str]) -> list[Column]:
    row_size_sql = " + ".join(
        _value_size_sql(f"`{f.name}`", f.dataType) for f in table.schema
    )
    null_key_sql = " OR ".join(f"`{key}` IS NULL" for key in keys)
    return [
        expr(
            f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {row_size_sql}), 0) AS size_bytes"
        ),
        expr(f"count(if({null_key_sql}, 1, NULL)) > 0 AS has_null_key"),
    ]


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its estimated in-memory size.

    The table has one row, or a small fixed number of rows, per key. Small tables are broadcast.
    Large tables use a sort-merge join for non-skewed keys. Lookup rows for hot keys are sized
    separately: they are broadcast if small enough, and otherwise use a salted join. Joins are
    null-safe, consistent with `groupBy`.

    `demand` optionally names a column of `table`, or of `askers`, holding the number of probe-side
    rows per key. Without it, a large lookup counts the keys of the DataFrame it is joined to.
    """

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    has_null_key: bool
    demand: str | None = None
    askers: DataFrame | None = None

    @classmethod
    def build(
        cls, table: DataFrame, keys: Sequence[str], demand: str | None = None
    ) -> Self:
        """Materialize `table`, collecting its statistics during the write."""
        observation = Observation()
        materialized_df = materialize(
            table.observe(observation, *_table_stats_exprs(table, keys))
        )
        return cls(materialized_df, tuple(keys), demand=demand, **observation.get)

    @classmethod
    def over(
        cls, materialized_df: DataFrame, keys: Sequence[str], demand: str | None = None
    ) -> Self:
        """Wrap an already materialized table and compute its statistics."""
        stats = materialized_df.agg(*_table_stats_exprs(materialized_df, keys)).first()
        return cls(materialized_df, tuple(keys), demand=demand, **stats.asDict())

    @classmethod
    def unbounded(cls, materialized_df: DataFrame, keys: Sequence[str]) -> Self:
        """Wrap a materialized table assumed to be large with no null keys, skipping statistics."""
        return cls(
            materialized_df, tuple(keys), size_bytes=sys.maxsize, has_null_key=False
        )

    def asked_by(self, counts_df: DataFrame, demand: str) -> Self:
        """Return a copy that reads probe-side key frequencies from `demand` in `counts_df`."""
        return replace(self, askers=counts_df, demand=demand)

    def where(self, condition: str) -> Self:
        """Return a filtered copy that keeps the size estimate of the unfiltered table."""
        return replace(self, table=self.table.where(condition))

    @property
    def is_small(self) -> bool:
        """Whether the whole table fits within the broadcast threshold."""
        return self.size_bytes <= limits.broadcast_bytes(self.table.sparkSession)

    def fetch(self, description: str) -> list[Row]:
        """Collect all rows to the driver, raising `ValueError` if they exceed `MAX_FETCH_BYTES`.

        `description` identifies the rows in the error message.
        """
        if self.size_bytes > MAX_FETCH_BYTES:
            raise ValueError(
                f"the {description} take {self.size_bytes} bytes, too many to hold in memory"
            )
        return self.table.collect()

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        columns: Mapping[str, str] | None = None,
        needed: str | None = None,
    ) -> DataFrame:
        """Join the lookup table onto `df`. `columns` selects and renames the lookup columns.

        As an optimization, rows that fail the SQL predicate `needed` may be left unmatched.
        """
        if columns is None:
            columns = {
                name: name for name in self.table.columns if name not in self.keys
            }
        key_aliases = {key: f"_lookup_{key}" for key in self.keys}
        select_exprs = [
            f"`{old}` AS `{new}`" for old, new in {**key_aliases, **columns}.items()
        ]
        eq_op = "<=>" if self.has_null_key else "="
        probe_keys = {key: f"`{key}`" for key in self.keys}
        # Only null out keys for broadcast joins: a shuffle would send them all to one task.
        if needed and self.is_small and not self.has_null_key:
            probe_keys = {key: f"if({needed}, `{key}`, NULL)" for key in self.keys}
        condition = expr(
            " AND ".join(
                f"{probe_keys[key]} {eq_op} `{key_aliases[key]}`" for key in self.keys
            )
        )

        def join_lookup(probe_df: DataFrame, table: DataFrame) -> DataFrame:
            return probe_df.join(table.selectExpr(*select_exprs), condition, how).drop(
                *key_aliases.values()
            )

        def join_hot_keys(probe_df: DataFrame) -> DataFrame:
            table = self.table.where(hot_keys.holds())
            if self.over(table, self.keys).is_small:
                return join_lookup(probe_df, broadcast(table))
            num_partitions = int(
                table.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            num_salts = min(num_partitions, _MAX_SALTS)
            replicated_df = table.selectExpr(
                *select_exprs, f"explode(sequence(0, {num_salts - 1})) AS _copy"
            )
            salted_df = probe_df.withColumn(
                "_lookup_salt", spark_partition_id() % num_salts
            )
            joined_df = salted_df.join(
                replicated_df.hint("merge"),
                condition & expr("_lookup_salt = _copy"),
                how,
            )
            return joined_df.drop("_lookup_salt", "_copy", *key_aliases.values())

        if self.is_small:
            return join_lookup(df, broadcast(self.table))
        counts_df = self.table if self.askers is None else self.askers
        hot_keys = HotKeys.find(
            counts_df if self.demand else df, self.keys, self.demand
        )
        return hot_keys.split(
            df,
            lambda probe_df: join_lookup(probe_df, self.table.hint("merge")),
            join_hot_keys,
        )
