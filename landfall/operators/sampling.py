"""Deterministic splits and resampling based on each row's key and a seed."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, when

from landfall import limits
from landfall.functions.scalars import seeded_uniform
from landfall.operators.labels import count_labels
from landfall.operators.lookup import Lookup
from landfall.operators.ranking import with_rank

FIT, HOLDOUT = "fit", "holdout"


def _subset_label(is_holdout: Column) -> Column:
    return when(is_holdout, HOLDOUT).otherwise(FIT)


def stable_split(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Add `subset`, holding out about `fraction` of rows. New rows never reassign existing ones."""
    return df.withColumn("subset", _subset_label(seeded_uniform(key, seed) < fraction))


def exact_split(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Add `subset`, holding out exactly `fraction` of rows, rounded up to a whole row."""
    holdout_size = math.ceil(Fraction(str(fraction)) * df.count())
    ranked_df = with_rank(
        df.withColumn("_draw", seeded_uniform(key, seed)), ["_draw", key]
    )
    return ranked_df.withColumn(
        "subset", _subset_label(col("rank") <= holdout_size)
    ).drop("_draw", "rank")


def balance_classes(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Undersample and oversample to roughly equal class sizes, keeping about the same row count.

    Copy counts are rounded stochastically: 2.3 gives a 30% chance of 3. `copy_no` numbers the copies.
    """
    class_counts = Lookup.build(count_labels(df, label), [label], demand="users")
    mean_size, min_size = class_counts.table.selectExpr(
        "nvl(avg(users), 0)", "nvl(min(users), 1)"
    ).first()
    num_copies = floor(
        mean_size / col("_users") + seeded_uniform(key, f"balance {seed}")
    )
    joined_df = class_counts.join(df, "inner", {"users": "_users"})
    sampled_df = (
        joined_df.withColumn("_copies", num_copies).where("_copies > 0").drop("_users")
    )

    # Rows in a tiny class need many copies. Generate them in chunks across tasks to avoid skew.
    chunk_size = limits.get_skew_threshold(df.sparkSession)
    chunks = sampled_df.withColumn(
        "_first", expr(f"explode(sequence(1L, _copies, {chunk_size}L))")
    )
    if mean_size / min_size > chunk_size:
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        chunks = chunks.repartition(num_partitions, key, "_first")
    copy_numbers = expr(
        f"explode(sequence(int(_first), int(least(_first + {chunk_size - 1}, _copies))))"
    )
    return chunks.withColumn("copy_no", copy_numbers).drop("_copies", "_first")
