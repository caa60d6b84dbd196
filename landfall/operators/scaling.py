"""Min-max scaling of numeric columns to the range [0, 1]."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.functions.literals import double_sql


class Bounds(NamedTuple):
    """A column's minimum and maximum; both are None if it has no non-null values."""

    minimum: float | None
    maximum: float | None


def column_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, Bounds]:
    """Compute the minimum and maximum of each column in a single pass."""
    if not columns:
        return {}
    min_max_exprs = [f"array(double(min(`{c}`)), double(max(`{c}`)))" for c in columns]
    bounds_row = df.selectExpr(*min_max_exprs).first()
    return {column: Bounds(*min_max) for column, min_max in zip(columns, bounds_row)}


def scaled_sql(column: str, bounds: Bounds) -> str:
    """Build SQL for min-max scaling without clipping. Equal bounds give 0; nulls are preserved."""
    low, high = bounds
    if low == high:
        return f"if(`{column}` IS NULL, NULL, 0D)"
    return f"(`{column}` - {double_sql(low)}) / {double_sql(high - low)}"


def min_max_scale(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Replace each column in `bounds` with its min-max scaled value."""
    return df.withColumns(
        {c: expr(scaled_sql(c, min_max)) for c, min_max in bounds.items()}
    )
