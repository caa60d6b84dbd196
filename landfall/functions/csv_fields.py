"""Strict CSV parsing.

Spark's CSV reader tolerates malformed quoting, and its casts accept values such as `1e3` or ` 7`.
Quarantining malformed lines during ingestion requires strict validation instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.literals import text_sql

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED}"|[^",]*+)'
_LINE = f"{_FIELD}(?:,{_FIELD})*+"
# The first and last lines of a multiline record (one with a newline inside a quoted field).
OPENING_LINE = f'(?:{_FIELD},)*+"{_QUOTED}'
CLOSING_LINE = rf'{_QUOTED}"(?:,{_FIELD})*+\r?'

# Required text format for each data type.
TYPE_PATTERNS = {
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "bigint": r"-?[0-9]{1,18}",
    "int": r"[0-9]{1,9}",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def matches_sql(expr: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether the SQL expression `expr` fully matches `pattern`."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{expr} RLIKE {text_sql(anchored)}"


def split_fields(column: str) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    line = f"`{column}`"
    fields = f"regexp_extract_all({line} || ',', {text_sql(f'({_FIELD}),')})"
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return F.expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {matches_sql(line, _LINE)} THEN transform({fields}, f -> {unquoted}) END"""
    )


def is_blank_sql(expr: str, type_name: str) -> str:
    """Return a SQL predicate that checks whether a field is empty or, for doubles, `NaN`."""
    return f"{expr} IN ('', 'NaN')" if type_name == "double" else f"{expr} = ''"


def strict_cast_sql(expr: str, type_name: str) -> str:
    """Return SQL that casts a field to `type_name`, yielding null if it is blank or malformed."""
    if type_name == "string":
        return f"nullif({expr}, '')"
    return f"if({matches_sql(expr, TYPE_PATTERNS[type_name])}, try_cast({expr} AS {type_name}), NULL)"
