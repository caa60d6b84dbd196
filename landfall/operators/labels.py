"""Label encoding and class weights for labelled data."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get

from landfall.functions.literals import double_array_sql, string_array_sql
from landfall.operators.lookup import Lookup
from landfall.operators.ranking import with_rank
from landfall.sources.scratch import materialize


def count_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Count the rows per label as `users`, ignoring null labels."""
    labelled_df = df.where(f"`{label_col}` IS NOT NULL")
    return labelled_df.groupBy(label_col).agg(F.count("*").alias("users"))


@dataclass(frozen=True)
class LabelSet:
    """In-memory labels and their row counts, indexed in code-point order.

    Intended for models: every scored row already holds a probability per label, so the set is about
    the size of one such row. Use `LabelDictionary` when per-label probabilities are not needed.
    """

    names: tuple[str, ...]
    counts: tuple[int, ...]

    @classmethod
    def from_counts(cls, counts: Mapping[str, int]) -> Self:
        """Build the set from the number of rows per label."""
        names = tuple(sorted(counts))
        return cls(names, tuple(counts[name] for name in names))

    def to_counts(self) -> dict[str, int]:
        """Return the number of rows per label."""
        return dict(zip(self.names, self.counts))

    def __len__(self) -> int:
        return len(self.names)

    @property
    def total(self) -> int:
        """The number of labelled rows."""
        return sum(self.counts)

    @property
    def weights(self) -> list[float]:
        """Inverse-frequency class weights (`total / count`), in index order."""
        total = self.total
        return [total / count for count in self.counts]

    def name_array(self) -> Column:
        """Return all labels as an array column, in index order."""
        return expr(string_array_sql(self.names))

    def index_of(self, label_col: str) -> Column:
        """Return the index of each row's label."""
        return expr(
            f"int(array_position({string_array_sql(self.names)}, `{label_col}`)) - 1"
        )

    def name_at(self, index: Column) -> Column:
        """Return the label at `index`."""
        return get(self.name_array(), index)

    def weight_of(self, label_col: str) -> Column:
        """Return the class weight of each row's label."""
        return get(expr(double_array_sql(self.weights)), self.index_of(label_col))

    def with_targets(self, df: DataFrame, label_col: str) -> DataFrame:
        """Add the `label_index` and `weight` columns used for training and evaluation."""
        return df.withColumns(
            {
                "label_index": self.index_of(label_col),
                "weight": self.weight_of(label_col),
            }
        )


@dataclass(frozen=True)
class LabelDictionary:
    """A materialized label table of any cardinality, with `label_index`, `users` and `weight`.

    Indexes and weights match `LabelSet`. The label column comes first and keeps its original name.
    """

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, label_col: str) -> Self:
        """Count and index the labels in `label_col`, ignoring nulls."""
        counts_df = materialize(count_labels(df, label_col))
        weight = (counts_df.agg(F.sum("users")).scalar() / col("users")).alias("weight")
        index = expr("int(rank - 1) AS label_index")
        return cls(
            materialize(
                with_rank(counts_df, [label_col]).select(
                    label_col, index, "users", weight
                )
            )
        )

    @cached_property
    def _by_label(self) -> Lookup:
        return Lookup.over(self.table, self.table.columns[:1])

    def with_targets(self, df: DataFrame) -> DataFrame:
        """Add `label_index` and `weight`, which are null for missing or unseen labels."""
        return self._by_label.join(
            df, columns={name: name for name in ("label_index", "weight")}
        )

    def with_names(self, df: DataFrame, output_col: str) -> DataFrame:
        """Decode each row's `label_index` and add the label as `output_col`."""
        index_lookup = Lookup.over(self.table, ["label_index"])
        return index_lookup.join(df, columns={self.table.columns[0]: output_col})

    def in_memory(self) -> LabelSet:
        """Collect the labels to the driver as a `LabelSet`, checking their size first."""
        return LabelSet.from_counts(
            {row[0]: row.users for row in self._by_label.fetch("labels")}
        )
