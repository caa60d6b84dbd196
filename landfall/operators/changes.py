"""Change detection between two snapshots of a table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    least,
    lit,
    struct,
    when,
)

# Relative tolerance for doubles, since floating-point sums depend on summation order.
FLOAT_TOLERANCE = 1e-9


def _column_differs(column: str, dtype: str) -> Column:
    old = col("earlier")[column]
    new = col("present")[column]
    if dtype != "double":
        return ~old.eqNullSafe(new)
    is_close = F.abs(old - new) < FLOAT_TOLERANCE * least(F.abs(old), F.abs(new))
    return ~(old.eqNullSafe(new) | coalesce(is_close, lit(False)))


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `keys` of differing rows, with other columns in `earlier` and `present` structs.

    `change` is 'added', 'removed' or 'changed'. For 'changed' rows only, `changed_columns` is a
    comma-separated list of the differing columns in schema order. Comparisons are null-safe,
    including on keys, and doubles within `FLOAT_TOLERANCE` are treated as equal.
    """
    value_dtypes = [
        (column, dtype) for column, dtype in new_df.dtypes if column not in keys
    ]

    def pack_structs(df: DataFrame, alias: str) -> DataFrame:
        value_struct = struct(*(f"`{column}`" for column, _ in value_dtypes))
        return df.select(struct(*keys).alias("_key"), value_struct.alias(alias))

    joined_df = pack_structs(old_df, "earlier").join(
        pack_structs(new_df, "present"), "_key", "full"
    )
    changed_cols = concat_ws(
        ",",
        *(
            when(_column_differs(column, dtype), column)
            for column, dtype in value_dtypes
        ),
    )
    change_type = expr(
        "if(earlier IS NULL, 'added', if(present IS NULL, 'removed', 'changed'))"
    )
    return joined_df.where((change_type != "changed") | (changed_cols != "")).select(
        "_key.*",
        change_type.alias("change"),
        when(change_type == "changed", changed_cols).alias("changed_columns"),
        "earlier",
        "present",
    )
