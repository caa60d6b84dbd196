"""Column expressions for flagging, clipping and bucketing scalar values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from landfall.functions.literals import isin_sql, double_sql, text_sql


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark would otherwise sum it, and sort it above every number."""
    return expr(f"nanvl(`{column}`, NULL)")


def isin_flag(column: str, values: Sequence[str]) -> Column:
    """Return 1 if the value is in `values` and 0 otherwise, including for null."""
    return expr(f"if({isin_sql(column, values)}, 1, 0)")


def differs_flag(column: str, baseline: object) -> Column:
    """Return 0 if the value equals `baseline` and 1 otherwise, including for null."""
    return when(col(column) == baseline, 0).otherwise(1)


def recode(column: str, values: Sequence[str], replacement: str) -> Column:
    """Replace any of `values` with `replacement`, leaving other values unchanged."""
    return expr(f"if({isin_sql(column, values)}, {text_sql(replacement)}, `{column}`)")


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Clip `value` to at most `upper_bound`. Unlike `least`, this preserves nulls."""
    return when(value > upper_bound, upper_bound).otherwise(value)


def _count_edges_below(column: str, edges: Sequence[float]) -> str:
    return " + ".join(f"int(`{column}` > {double_sql(edge)})" for edge in edges) or "0"


def bucket_with_zero(column: str, edges: Sequence[float]) -> Column:
    """Assign zero to bucket 0 and other values to right-inclusive buckets numbered from 1."""
    return expr(f"if(`{column}` = 0, 0, 1 + {_count_edges_below(column, edges)})")


def bucket_with_null(column: str, start: float, edges: Sequence[float]) -> Column:
    """Assign null to bucket 0, values below `start` to 1, and the rest to right-inclusive buckets 2+."""
    return expr(
        f"CASE WHEN `{column}` IS NULL THEN 0 WHEN `{column}` < {double_sql(start)} THEN 1"
        f" ELSE 2 + {_count_edges_below(column, edges)} END"
    )


def seeded_uniform(key_col: str, seed: int | str) -> Column:
    """Hash the key and seed to a deterministic pseudorandom number in [0, 1).

    Unlike `rand`, the result is reproducible across machines, retries and row orderings.
    """
    digest = f"md5(concat('{seed}:', `{key_col}`))"
    return expr(f"bigint(conv(left({digest}, 8), 16, 10)) / {2**32}")
