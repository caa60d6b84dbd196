"""Single-pass value counts, modes and distinct counts over multiple columns.

Large groups are first reduced to per-value counts, which Spark partially aggregates before the
shuffle. Unlike `mode` and `collect_set`, no step buffers all of a group's values, so groups can be
any size. Small groups benefit little from partial aggregation, so when hot keys are passed as
`heavy`, the remaining keys are shuffled once and counted in batches. `PackedRows` track their own
hot keys and are already shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from landfall.operators.groups import GroupedBatch
from landfall.operators.lookup import Lookup
from landfall.operators.packed import PackedRows
from landfall.operators.skew import HotKeys
from landfall.sources.scratch import materialize


def to_long_format(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and string `value`, keeping nulls.

    Unlike `unpivot`, this preserves partitioning, so a downstream aggregation may avoid a shuffle.
    """
    pairs_sql = ", ".join(f"'{column}', string(`{column}`)" for column in columns)
    stack_sql = f"stack({len(columns)}, {pairs_sql}) AS (column_name, value)"
    return df.selectExpr(*(f"`{column}`" for column in keep_cols), stack_sql)


def _cast_to_string(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    cast_exprs = (f"string(`{column}`) AS `{column}`" for column in columns)
    return df.selectExpr(*(f"`{column}`" for column in keep_cols), *cast_exprs)


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Return the `count` of each `column_name` and `value`, grouped by `keys`.

    `weight` names a frequency weight column: the number of rows that each row represents.
    """
    long_df = to_long_format(df, columns, [*keys, weight] if weight else keys)
    if not keep_nulls:
        long_df = long_df.where("value IS NOT NULL")
    count_expr = F.sum(weight) if weight else count("*")
    return long_df.groupBy(*keys, "column_name", "value").agg(count_expr.alias("count"))


def _conditional_mode_sql(condition: str) -> str:
    candidate_sql = (
        f"if({condition} AND value IS NOT NULL, struct(-count AS rarity, value), NULL)"
    )
    return f"min({candidate_sql}).value"


def commonest(column: str) -> Column:
    """Aggregate value counts into a column's non-null mode, breaking ties by lowest value."""
    condition = f"column_name = '{column}'"
    return expr(f"{_conditional_mode_sql(condition)} AS `{column}`")


def distinct_count(column: str) -> Column:
    """Aggregate value counts into a column's distinct count."""
    return expr(f"count_if(column_name = '{column}')")


def null_count(column: str) -> Column:
    """Aggregate value counts computed with `keep_nulls` into a column's null count."""
    return expr(f"sum(if(column_name = '{column}' AND value IS NULL, count, 0))")


def compute_group_statistics(
    rows: DataFrame | PackedRows,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
    heavy: HotKeys | None = None,
    fillable_only: bool = False,
) -> DataFrame:
    """Compute each column's mode, distinct count and null count per group.

    `<column>_values` is the distinct count, including null, and `<column>_gaps` is the null count.
    `heavy` may be defined on a subset of `keys`. Without it, every group is treated as large.
    `fillable_only` keeps only groups in which some column has both null and non-null values.
    """

    def aggregate_with_spark(df: DataFrame) -> DataFrame:
        counts_df = value_counts(df, columns, keys, weight, keep_nulls=True)
        return counts_df.groupBy(*keys).agg(
            *(commonest(column) for column in columns),
            *(distinct_count(column).alias(f"{column}_values") for column in columns),
            *(null_count(column).alias(f"{column}_gaps") for column in columns),
        )

    def aggregate_batch(batch: pa.RecordBatch) -> dict:
        groups = GroupedBatch(batch, keys)
        if fillable_only:
            # Always keep the first group so that the batch is never empty.
            keep_mask = np.any(
                [groups.ids == 0, *map(groups.fillable, columns)], axis=0
            )
            groups = GroupedBatch(batch.filter(keep_mask), keys)
        stats = dict(groups.keys)
        for column in columns:
            counts = groups.count(column, weight)
            stats[column] = counts.leaders().lowest()
            stats |= {
                f"{column}_values": counts.distinct(),
                f"{column}_gaps": counts.nulls(),
            }
        return stats

    if isinstance(rows, PackedRows):
        stats_df = rows.aggregate(aggregate_with_spark, aggregate_batch)
    elif heavy is None:
        stats_df = aggregate_with_spark(rows)
    else:
        projected_df = _cast_to_string(
            rows, columns, [*keys, weight] if weight else keys
        )
        stats_df = heavy.aggregate(projected_df, aggregate_with_spark, aggregate_batch)
    fillable_sql = " OR ".join(
        f"(`{c}` IS NOT NULL AND `{c}_gaps` > 0)" for c in columns
    )
    return stats_df.where(fillable_sql) if fillable_only else stats_df


def compute_group_modes(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    heavy: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group with each column's mode, or null if all its values are null."""
    return compute_group_statistics(df, keys, columns, heavy=heavy).select(
        *keys, *columns
    )


def _compute_chained_profiles(
    df: DataFrame, key: str, columns: Mapping[str, str], aggregations: Mapping[str, str]
) -> DataFrame:
    agg_exprs = [
        expr(f"{func}(`{name}`) AS `{name}`") for name, func in aggregations.items()
    ]
    per_column_df = (
        to_long_format(df, list(columns), [key, *aggregations])
        .groupBy(key, "column_name", "value")
        .agg(*agg_exprs)
        .groupBy(key, "column_name")
        .agg(
            *agg_exprs,
            expr(f"{_conditional_mode_sql('true')} AS value"),
            expr("count(*) AS values"),
        )
    )

    def pivot_field(column: str, field: str, alias: str) -> Column:
        return expr(f"max(if(column_name = '{column}', `{field}`, NULL)) AS `{alias}`")

    # Each column's values cover all rows for the key, so the totals can come from any one column.
    return per_column_df.groupBy(key).agg(
        *(pivot_field(next(iter(columns)), name, name) for name in aggregations),
        *(pivot_field(column, "value", column) for column in columns),
        *(pivot_field(column, "values", name) for column, name in columns.items()),
    )


def compute_group_profiles(
    rows: DataFrame | PackedRows,
    key: str,
    columns: Mapping[str, str],
    aggregations: Mapping[str, str],
    heavy: HotKeys | None = None,
) -> DataFrame:
    """Compute modes, distinct counts and numeric aggregates per key in a single pass.

    `rows` must have a `count` column. `columns` maps each column whose mode is computed to the
    output name of its distinct count, which includes null. `aggregations` maps numeric columns to
    'sum', 'min' or 'max'.
    """
    aggregations = {"count": "sum", **aggregations}

    def aggregate_with_spark(df: DataFrame) -> DataFrame:
        return _compute_chained_profiles(df, key, columns, aggregations)

    def aggregate_batch(batch: pa.RecordBatch) -> dict:
        groups = GroupedBatch(batch, [key])
        profiles = groups.keys | {
            name: groups.merge(name, func) for name, func in aggregations.items()
        }
        for column, name in columns.items():
            counts = groups.count(column, "count")
            profiles |= {column: counts.leaders().lowest(), name: counts.distinct()}
        return profiles

    if isinstance(rows, PackedRows):
        return rows.aggregate(aggregate_with_spark, aggregate_batch)
    if heavy is None:
        return aggregate_with_spark(rows)
    return heavy.aggregate(
        _cast_to_string(rows, list(columns), [key, *aggregations]),
        aggregate_with_spark,
        aggregate_batch,
    )


def get_top_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    heavy: HotKeys | None = None,
) -> DataFrame:
    """Return the most frequent values and their counts per group and column, including ties.

    `winners` is the number of tied values, and `chosen` flags the one that `commonest` selects.
    `heavy` may be defined on a subset of `keys`. Without it, hot keys are detected from `df`.
    """
    group_cols = [*keys, "column_name"]

    def aggregate_with_spark(subset_df: DataFrame) -> DataFrame:
        counts_df = materialize(value_counts(subset_df, columns, keys))
        ties_df = counts_df.groupBy(*group_cols, col("count").alias("best")).agg(
            count("*").alias("winners"), F.min("value").alias("lowest")
        )
        top_df = ties_df.groupBy(*group_cols).agg(
            F.max(struct("best", "winners", "lowest")).alias("top")
        )
        joined_df = Lookup.build(top_df, group_cols).join(counts_df, "inner")
        return joined_df.where("count = top.best").select(
            *counts_df.columns, "top.winners", "top.lowest"
        )

    def aggregate_column(groups: GroupedBatch, column: str) -> pa.RecordBatch:
        top = groups.count(column).leaders()
        group_stats = pa.record_batch(
            groups.keys | {"winners": top.distinct(), "lowest": top.lowest()}
        )
        return (
            group_stats.take(top.group)
            .append_column(
                "column_name", pa.repeat(column, len(top.group)).cast(top.values.type)
            )
            .append_column("value", top.values.take(top.place))
            .append_column("count", pa.array(top.size))
            .filter(top.known())
        )

    def aggregate_batch(batch: pa.RecordBatch) -> dict:
        groups = GroupedBatch(batch, keys)
        top_values = pa.concat_batches(
            [aggregate_column(groups, column) for column in columns]
        )
        return dict(zip(top_values.column_names, top_values.columns))

    heavy = heavy or HotKeys.find(df, keys)
    top_values_df = heavy.aggregate(
        _cast_to_string(df, columns, keys), aggregate_with_spark, aggregate_batch
    )
    return top_values_df.withColumn("chosen", expr("value = lowest")).drop("lowest")
