"""Descriptive statistics. Each aggregation covers all requested columns in a single scan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit
from pyspark.sql.types import DoubleType, FloatType

from landfall.functions.significance import correlation_p_value
from landfall.operators.frequencies import value_counts
from landfall.operators.percentiles import column_percentiles
from landfall.operators.ranking import with_rank
from landfall.operators.scaling import column_bounds
from landfall.sources.tables import create_local_dataframe


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as the first column."""
    labeled_dfs = (
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def aggregate_rows(df: DataFrame, select_lists: Iterable[str]) -> DataFrame:
    """Return one row per list of SQL aggregates in a single scan, even if the input is empty."""
    structs = ", ".join(f"struct({select_list})" for select_list in select_lists)
    return df.selectExpr(f"array({structs}) AS results").selectExpr("inline(results)")


def is_missing_sql(df: DataFrame, column: str) -> str:
    """Build a SQL predicate that matches nulls and, for floating-point columns, NaN."""
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return f"(`{column}` IS NULL OR isnan(`{column}`))"
    return f"`{column}` IS NULL"


def shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def null_counts(df: DataFrame) -> DataFrame:
    """Count the missing values in each column."""
    return aggregate_rows(
        df,
        (
            f"'{column}' AS column_name, count(*) AS row_count,"
            f" count_if({is_missing_sql(df, column)}) AS null_count"
            for column in df.columns
        ),
    )


def compute_column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the min, max and non-null count of each column. The columns must share a type."""
    return aggregate_rows(
        df,
        (
            f"'{c}' AS column_name, min(`{c}`) AS minimum, max(`{c}`) AS maximum,"
            f" count(`{c}`) AS known"
            for c in columns
        ),
    )


def ranked_value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return value counts with a per-column `rank`, by descending count and then by value."""
    counts = value_counts(df, columns, weight=weight)
    return with_rank(counts, [desc("count"), "value"], by=["column_name"])


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    stats = aggregate_rows(
        df,
        (
            f"'{c}' AS measure, count(`{c}`) AS n, avg(`{c}`) AS mean, stddev_samp(`{c}`) AS std,"
            f" double(min(`{c}`)) AS minimum, double(max(`{c}`)) AS maximum"
            for c in columns
        ),
    )
    percentiles = (25, 50, 75)
    quartiles = (
        column_percentiles(df, columns, percentiles)
        .groupBy("measure")
        .agg(
            *(
                expr(f"max(if(percentile = {p}, value, NULL)) AS p{p}")
                for p in percentiles
            )
        )
    )
    return stats.join(quartiles, "measure", "left").select(
        "measure", "n", "mean", "std", "minimum", "p25", "p50", "p75", "maximum"
    )


def compute_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    The last bin includes its upper edge. A constant column is given a range of 1.
    """
    bin_specs = [
        (
            column,
            bins[column],
            *((low, high) if low < high else (low - 0.5, high + 0.5)),
        )
        for column, (low, high) in column_bounds(df, list(bins)).items()
        if low is not None
    ]
    # One row per column, so it is safe to broadcast.
    bin_specs_df = create_local_dataframe(
        df.sparkSession, bin_specs, "measure string, bins int, low double, high double"
    )
    numeric_df = df.selectExpr(
        *(f"double(`{column}`) AS `{column}`" for column in bins)
    )
    counts = (
        numeric_df.unpivot([], list(bins), "measure", "x")
        .where("x IS NOT NULL")
        .join(broadcast(bin_specs_df), "measure")
        .withColumn(
            "bin", expr("least(int((x - low) * bins / (high - low)) + 1, bins)")
        )
        .groupBy("measure", "bin")
        .count()
    )
    all_bins = bin_specs_df.withColumn("bin", expr("explode(sequence(1, bins))"))
    return all_bins.join(counts, ["measure", "bin"], "left").selectExpr(
        "measure",
        "bin",
        "low + (bin - 1) * (high - low) / bins AS lower_edge",
        "if(bin = bins, high, low + bin * (high - low) / bins) AS upper_edge",
        "coalesce(count, 0) AS count",
    )


def compute_mutual_information(
    df: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's mutual information with `target` (`bits`) and cardinality (`levels`).

    Null counts as a value. Mutual information is H(column) + H(target) - H(column, target), and one
    grouping sets pass over the joint counts gives all three entropies.
    """
    joint_counts = value_counts(df, columns, [target], keep_nulls=True)
    grouped_counts = joint_counts.groupingSets(
        [
            ["column_name", *keys]
            for keys in (["value", target], ["value"], [target], [])
        ],
        "column_name",
        "value",
        target,
    ).agg(
        expr("sum(count) AS n"),
        expr("grouping(value) AS any_value"),
        expr(f"grouping(`{target}`) AS any_target"),
    )
    mutual_info_sql = "sum(if(any_value = any_target, n, -n) * log2(n)) / max(n)"
    return grouped_counts.groupBy(expr("column_name AS feature")).agg(
        expr("count_if(any_value < any_target) AS levels"),
        expr(f"greatest({mutual_info_sql}, 0) AS bits"),
    )


def compute_correlations(
    df: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson's `r` and `p_value` for each column against `target` over `n` non-null pairs.

    `r` is null when either side is constant, a case in which Spark's `corr` would fail.
    """

    def has_variance_sql(x: str, y: str) -> str:
        paired = f"if({y} IS NULL, NULL, {x})"
        return f"min({paired}) < max({paired})"

    def correlation_sql(column: str) -> str:
        x, y = f"`{column}`", f"`{target}`"
        r = f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
        return (
            f"'{column}' AS feature, regr_count({y}, {x}) AS n,"
            f" if({has_variance_sql(x, y)} AND {has_variance_sql(y, x)}, greatest(-1D, least(1D, {r})), NULL) AS r"
        )

    correlations = aggregate_rows(df, map(correlation_sql, columns))
    return correlations.withColumn("p_value", correlation_p_value("r", "n"))
