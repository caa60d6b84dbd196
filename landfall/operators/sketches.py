"""Fixed-memory approximations for when an exact result does not justify the shuffle cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from landfall.operators.frequencies import value_counts

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# A distinct count from 2^14 HyperLogLog registers has a standard error of 0.8%.
REGISTER_BITS = 14


def approximate_percentiles(column: str, percentiles: Sequence[float]) -> Column:
    """Aggregate a column into an array with an estimate of each percentile (0 to 100)."""
    return percentile_approx(
        column, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )


def approximate_distinct_sql(column: str) -> str:
    """Build a SQL aggregate that estimates the number of distinct non-null values."""
    # Hash each value first, because the sketch would otherwise skip empty strings.
    hashed = f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"
    sketch = f"hll_sketch_agg({hashed}, {REGISTER_BITS})"
    # An unmerged sketch's estimate depends on insertion order. After a union it depends only on
    # the registers, so union the sketch with itself to make the estimate deterministic.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return counts of the values that occur in at least a `min_support` fraction of all rows.

    The first scan keeps 2/min_support counters per column to find candidates with no false
    negatives. The second counts only those exactly, so the long tail is never counted or shuffled.
    """
    hashed_df = df.selectExpr(
        *(f"xxhash64(`{column}`) AS `{column}`" for column in columns)
    )
    candidate_hashes = hashed_df.freqItems(list(columns), min_support / 2).first()

    def candidate_or_null_sql(column: str, hashes: list[int]) -> str:
        in_list = ", ".join(f"{value}L" for value in hashes) or "NULL"
        return (
            f"if(xxhash64(`{column}`) IN ({in_list}), `{column}`, NULL) AS `{column}`"
        )

    candidates = df.selectExpr(*map(candidate_or_null_sql, columns, candidate_hashes))
    return value_counts(candidates, columns).where(
        f"count >= {min_support}BD * {df.count()}"
    )
