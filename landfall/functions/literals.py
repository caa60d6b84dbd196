"""Render Python values as SQL literals.

This passes a whole vocabulary to Spark in one call, whereas `lit` makes several calls per element.
"""

from collections.abc import Iterable


def double_sql(number: float) -> str:
    """Return SQL for an exact double. A bare numeric literal would be parsed as a decimal."""
    return f"double('{float(number)!r}')"


def text_sql(text: str) -> str:
    """Return SQL for an exact string, hex-encoded to avoid escaping and prevent SQL injection."""
    return f"string(X'{text.encode().hex()}')"


def string_array_sql(values: Iterable[str]) -> str:
    """Return SQL for an array of strings, which may be empty."""
    return f"CAST(array({', '.join(map(text_sql, values))}) AS array<string>)"


def double_array_sql(values: Iterable[float]) -> str:
    """Return SQL for an array of doubles, which may be empty."""
    return f"CAST(array({', '.join(map(double_sql, values))}) AS array<double>)"


def isin_sql(column: str, values: Iterable[str]) -> str:
    """Return a SQL `IN` predicate on `column`, or `false` if `values` is empty."""
    in_list = ", ".join(map(text_sql, values))
    return f"`{column}` IN ({in_list})" if in_list else "false"
