"""Exact percentiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task. This module uses iterative
histogram refinement instead: a histogram locates the bin containing the target rank, oversized
bins are subdivided, and a bin is sorted only once it is small enough. The input is scanned twice,
and only counts are shuffled.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from landfall import limits
from landfall.operators.lookup import Lookup
from landfall.sources.scratch import materialize

# Initial bins are log-scale, eight per power of two: no bounds needed, and 34,000 cover all doubles.
# Each refinement adds ten bits of precision, so five separate any two doubles in a bin.
_INITIAL_BIN_SQL = (
    "if(_value = 0, 0, floor(signum(_value) * (log2(abs(_value)) + 1100) * 8))"
)
_REFINED_BIN_SQL = "floor(try_divide(_value - _low, _high - _low) * 1024)"

# Each search targets rank `_wanted`, the floor or ceiling of a percentile's position among the
# `_total` values in its group. The target value lies in [`_low`, `_high`], a range that contains
# `_rows` rows and is preceded by `_below` values.
_SEARCH_COLUMNS = ("percentile", "_total", "_wanted")
_POSITION_SQL = "(_total - 1) * double(percentile) / 100"
_CONTAINS_TARGET_RANK = "_below <= _wanted AND _wanted < _below + _count"


def _histogram(values: DataFrame, keys: Sequence[str], bin_sql: str) -> DataFrame:
    return values.groupBy(*keys, expr(f"{bin_sql} AS _bin")).agg(
        expr("sum(_weight) AS _count"),
        expr("count(*) AS _rows"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
    )


def select_weighted_values(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Select the keys, `column` as `_value`, and its `_weight`, dropping null and NaN values."""
    return df.select(
        *keys,
        expr(f"double(`{column}`) AS _value"),
        expr(f"`{weight}` AS _weight" if weight else "1 AS _weight"),
    ).where("_value IS NOT NULL AND NOT isnan(_value)")


def with_initial_bin(values: DataFrame) -> DataFrame:
    """Add the `_bin` that `build_initial_histogram` assigns to each `_value`."""
    return values.withColumn("_bin", expr(_INITIAL_BIN_SQL))


def build_initial_histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a histogram per group, using data-independent bins so histograms can be merged."""
    return _histogram(values, keys, _INITIAL_BIN_SQL)


def merge_histograms(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a union of `build_initial_histogram` results into one row per group and bin."""
    agg_fns = {"_count": F.sum, "_rows": F.sum, "_low": F.min, "_high": F.max}
    return bins.groupBy(*keys, "_bin").agg(
        *(agg_fn(c).alias(c) for c, agg_fn in agg_fns.items())
    )


def find_percentile_bins(
    histogram: DataFrame, keys: Sequence[str], percentiles: Sequence[float]
) -> Lookup:
    """Find the bins (`_low` to `_high`) containing the values on either side of each percentile."""
    running_window = Window.partitionBy(*keys).orderBy("_bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = histogram.withColumns(
        {
            "_below": F.sum("_count").over(running_window) - col("_count"),
            "_total": F.sum("_count").over(full_window),
        }
    )
    target_ranks = expr(f"sequence(floor({_POSITION_SQL}), ceil({_POSITION_SQL}))")
    searches = (
        bins.withColumn("percentile", explode(lit(list(percentiles))))
        .withColumn("_wanted", explode(target_ranks))
        .where(_CONTAINS_TARGET_RANK)
        .drop("_bin", "_count")
    )
    return Lookup.build(searches, keys, demand="_total")


def _filter_to_search_range(values: DataFrame, searches: Lookup) -> DataFrame:
    return searches.join(values, "inner").where("_value >= _low AND _value <= _high")


def _histogram_in_range(values: DataFrame, searches: Lookup, bin_sql: str) -> DataFrame:
    return _histogram(
        _filter_to_search_range(values, searches),
        [*searches.keys, *_SEARCH_COLUMNS, "_below"],
        bin_sql,
    )


def _get_candidate_values(values: DataFrame, searches: Lookup) -> DataFrame:
    """Return the distinct values still within any search range, each with its total weight."""
    # A group's ranges are identical or disjoint, so after deduplication a value matches at most one.
    ranges = searches.table.select(*searches.keys, "_total", "_low", "_high").distinct()
    candidates = _histogram(
        _filter_to_search_range(values, replace(searches, table=ranges)),
        searches.keys,
        "_value",
    )
    return candidates.selectExpr(*searches.keys, "_low AS _value", "_count AS _weight")


def _narrow_searches(values: DataFrame, searches: Lookup, bin_sql: str) -> DataFrame:
    search_keys = [*searches.keys, *_SEARCH_COLUMNS]
    bins = _histogram_in_range(values, searches, bin_sql).repartition(*searches.keys)
    cumulative_count = F.sum("_count").over(
        Window.partitionBy(*search_keys).orderBy("_bin")
    )
    ranked_bins = bins.withColumn("_below", cumulative_count + expr("_below - _count"))
    return ranked_bins.where(_CONTAINS_TARGET_RANK).drop("_bin", "_count")


def _has_oversized_bins(searches: Lookup) -> bool:
    threshold = limits.get_skew_threshold(searches.table.sparkSession)
    return not searches.table.where(f"_low < _high AND _rows > {threshold}").isEmpty()


def resolve_percentiles(values: DataFrame, searches: Lookup) -> DataFrame:
    """Compute the `value` of each `percentile`. `values` must fully cover the searched bins."""
    keys = searches.keys
    while _has_oversized_bins(searches):
        values = materialize(_get_candidate_values(values, searches))
        searches = Lookup.build(
            _narrow_searches(values, searches, _REFINED_BIN_SQL), keys, demand="_total"
        )

    grouped = _narrow_searches(values, searches, "_value").groupBy(
        *keys, "percentile", "_total"
    )
    bounds = grouped.agg(expr("min(_low) AS _lower"), expr("max(_low) AS _upper"))
    interpolated_sql = (
        f"_lower + (_upper - _lower) * ({_POSITION_SQL} - floor({_POSITION_SQL}))"
    )
    value = expr(f"if(_lower = _upper, _lower, {interpolated_sql}) AS value")
    return bounds.select(*keys, "percentile", value)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[float],
    weight: str | None = None,
) -> DataFrame:
    """Compute the `value` of each `percentile` (0 to 100) per group, with linear interpolation.

    Nulls and NaN are ignored, and groups with no other values are omitted. `weight` names a column
    of frequency weights. For ungrouped data, use `column_percentiles`.
    """
    values = select_weighted_values(df, keys, column, weight)
    return resolve_percentiles(
        values,
        find_percentile_bins(build_initial_histogram(values, keys), keys, percentiles),
    )


def group_medians(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute the exact median of each group that has values, keeping the input column name."""
    medians = exact_percentiles(df, keys, column, [50], weight)
    return medians.select(*keys, expr(f"value AS `{column}`"))


def column_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[float]
) -> DataFrame:
    """Compute exact percentiles of entire columns, as `measure`, `percentile` and `value`."""
    numeric_df = df.selectExpr(
        *(f"double(`{column}`) AS `{column}`" for column in columns)
    )
    unpivoted_df = numeric_df.unpivot([], list(columns), "measure", "number")
    return exact_percentiles(unpivoted_df, ["measure"], "number", percentiles)
