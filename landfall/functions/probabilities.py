"""Column expressions over arrays of class probabilities. Ties go to the lowest class index."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def argmax(probs_col: str) -> Column:
    """Return the index of the most probable class."""
    return expr(f"int(array_position(`{probs_col}`, array_max(`{probs_col}`))) - 1")


def top_k_classes(probs_col: str, k: int) -> Column:
    """Return the indices of the top `k` classes in descending order of probability."""
    sorted_classes = (
        f"sort_array(transform(`{probs_col}`, (p, i) -> struct(-p AS doubt, i)))"
    )
    return expr(f"slice({sorted_classes}.i, 1, {k})")


def count_more_likely(probs_col: str, index_col: str) -> Column:
    """Count the classes with a strictly higher probability than the class in `index_col`."""
    return expr(f"size(filter(`{probs_col}`, p -> p > `{probs_col}`[`{index_col}`]))")


def class_rank(probs_col: str, index_col: str) -> Column:
    """Return the 1-based rank of the class in `index_col`, ordered as in `top_k_classes`."""
    class_prob = f"`{probs_col}`[`{index_col}`]"
    ranks_higher = (
        f"(p, i) -> p > {class_prob} OR (p = {class_prob} AND i < `{index_col}`)"
    )
    return expr(f"1 + size(filter(`{probs_col}`, {ranks_higher}))")
