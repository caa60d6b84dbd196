"""Collapse the long tail of a categorical column into a single value."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from landfall.functions.literals import isin_sql, text_sql
from landfall.operators.frequencies import value_counts
from landfall.presets import RareCategoryRule


def _case_by_column_sql(values: Mapping[str, object]) -> str:
    cases = " ".join(
        f"WHEN '{column}' THEN {value}" for column, value in values.items()
    )
    return f"CASE column_name {cases} END"


def _is_rare_sql(rules: Mapping[str, RareCategoryRule], total: int) -> str:
    # Use exact fractions so floating-point error never marks a value at the threshold as rare.
    min_counts = {
        c: math.ceil(Fraction(str(rule.share)) * total) for c, rule in rules.items()
    }
    return f"count < {_case_by_column_sql(min_counts)}"


def find_frequent_values(
    df: DataFrame, rules: Mapping[str, RareCategoryRule], total: int
) -> dict[str, list[str]]:
    """Return the values in each column that meet its minimum share of the `total` rows.

    A column has at most 1/share frequent values, whereas the number of rare values is unbounded.
    """
    frequent_rows = (
        value_counts(df, list(rules))
        .where(f"NOT {_is_rare_sql(rules, total)}")
        .collect()
    )
    return {
        c: sorted(row.value for row in frequent_rows if row.column_name == c)
        for c in rules
    }


def find_rare_values(
    df: DataFrame, rules: Mapping[str, RareCategoryRule], total: int
) -> DataFrame:
    """Return the count and `replacement` of each rare value."""
    replacement = _case_by_column_sql(
        {column: text_sql(rule.replacement) for column, rule in rules.items()}
    )
    rare_df = value_counts(df, list(rules)).where(_is_rare_sql(rules, total))
    return rare_df.withColumn("replacement", expr(replacement))


def collapse_rare_values(
    df: DataFrame,
    rules: Mapping[str, RareCategoryRule],
    frequent_values: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Replace values not in `frequent_values` with the rule's replacement, preserving nulls."""

    def collapse_column(column: str) -> Column:
        keep_condition = (
            f"`{column}` IS NULL OR {isin_sql(column, frequent_values[column])}"
        )
        return expr(
            f"if({keep_condition}, `{column}`, {text_sql(rules[column].replacement)})"
        )

    return df.withColumns({column: collapse_column(column) for column in rules})
