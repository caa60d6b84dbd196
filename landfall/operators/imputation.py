"""Group-based imputation of missing values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, row_number, when

from landfall.operators.frequencies import compute_group_statistics, value_counts
from landfall.operators.lookup import Lookup
from landfall.operators.packed import PackedRows
from landfall.operators.percentiles import group_medians
from landfall.operators.skew import HotKeys
from landfall.sources.scratch import materialize


def _any_null_sql(columns: Iterable[str]) -> str:
    return " OR ".join(f"`{column}` IS NULL" for column in columns)


def compute_mode_fills(
    rows: DataFrame | PackedRows,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
    heavy: HotKeys | None = None,
) -> DataFrame:
    """Compute each column's mode and null count (`<column>_gaps`) per group.

    To keep the table small, a group is included only if some column has both null and non-null
    values.
    """
    stats_df = compute_group_statistics(
        rows, keys, columns, weight, heavy, fillable_only=True
    )
    return stats_df.drop(*(f"{column}_values" for column in columns))


def backtest_mode_imputation(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Evaluate group mode imputation with leave-one-out validation.

    For each column, `known` counts non-null values, `fillable` those with another non-null value in
    their group, and `correct` those imputed correctly. Only a group's mode can be recovered, and
    only if it is still the mode with one occurrence held out, so the top two counts per group
    determine every outcome.
    """
    group_cols = [*keys, "column_name"]
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("count"), "value")
    )
    counts_df = value_counts(df, columns, keys, weight)
    # Spark applies the top-two limit in each task before the shuffle, so no group is large.
    top_two = (
        counts_df.withColumn("place", rank).where("place <= 2").groupBy(*group_cols)
    )
    trials_df = top_two.agg(
        expr("max(count) AS lead"),
        expr("sum(count) = 1 AS alone"),
        expr("min_by(place, struct(int(place = 1) - count, value)) = 1 AS still_leads"),
    )
    outcomes_df = trials_df.groupBy("column_name").agg(
        expr("count_if(alone) AS alone"),
        expr("sum(if(still_leads AND NOT alone, lead, 0)) AS correct"),
    )
    non_null_counts_df = counts_df.groupBy("column_name").agg(
        expr("sum(count) AS known")
    )
    return non_null_counts_df.join(outcomes_df, "column_name").selectExpr(
        "column_name", "known", "known - alone AS fillable", "correct"
    )


def _fill_from_lookup(
    df: DataFrame, columns: Sequence[str], lookup: Lookup
) -> DataFrame:
    fill_aliases = {
        column: f"_fill_{column}"
        for column in columns
        if column in lookup.table.columns
    }
    fill_exprs = {
        column: coalesce(column, alias) for column, alias in fill_aliases.items()
    }
    joined_df = lookup.join(
        df, columns=fill_aliases, needed=_any_null_sql(fill_aliases)
    )
    return joined_df.withColumns(fill_exprs).drop(*fill_aliases.values())


def fill_nulls(
    df: DataFrame, columns: Sequence[str], lookups: Sequence[Lookup]
) -> DataFrame:
    """Fill nulls in `columns` from the first of `lookups` that has a value for the row's keys.

    If any lookup is too large to broadcast, complete rows bypass the joins, so only rows with
    nulls are shuffled.
    """
    if all(lookup.is_small for lookup in lookups):
        for lookup in lookups:
            df = _fill_from_lookup(df, columns, lookup)
        return df

    incomplete_df = df.where(_any_null_sql(columns))
    for lookup in lookups:
        # Materialize the input because a large lookup scans it more than once.
        if not lookup.is_small and not incomplete_df.isStreaming:
            incomplete_df = materialize(incomplete_df)
        incomplete_df = _fill_from_lookup(incomplete_df, columns, lookup)
    return df.where(~expr(_any_null_sql(columns))).unionByName(incomplete_df)


def impute_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Fill nulls with the exact median of the row's group."""
    return fill_nulls(
        df, [column], [Lookup.build(group_medians(df, keys, column), keys)]
    )


def override_by_key(
    df: DataFrame, key: str, rules: Mapping[str, Mapping[str, object]]
) -> DataFrame:
    """Overwrite column values, null or not, in rows whose `key` has an entry in `rules`."""
    exprs = {}
    for key_value, overrides in rules.items():
        matches_key = col(key) == key_value
        for column, value in overrides.items():
            exprs[column] = when(matches_key, value).otherwise(
                exprs.get(column, col(column))
            )
    return df.withColumns(exprs)
