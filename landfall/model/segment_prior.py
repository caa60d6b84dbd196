"""A baseline classifier that predicts each segment's label distribution in the fit subset."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from landfall.functions.literals import double_array_sql
from landfall.operators.labels import LabelSet
from landfall.operators.lookup import Lookup
from landfall.operators.sampling import FIT
from landfall.sources.scratch import materialize


@dataclass(frozen=True)
class SegmentPrior:
    """Per-segment label priors, with `overall` as the fallback for segments without fit users.

    The model cannot distinguish users with the same segment, subset and label, so it aggregates
    them into `cohorts` with a `users` count. Fitting and evaluation thus scan the users only once.
    """

    segment: tuple[str, ...]
    labels: LabelSet
    cohorts: DataFrame
    overall: list[float]

    @classmethod
    def fit(cls, users: DataFrame, segment_cols: Sequence[str], label_col: str) -> Self:
        """Fit on labelled users with a `subset` column. Null is a valid segment value."""
        grouped = users.groupBy(*segment_cols, "subset", label_col)
        cohorts = materialize(grouped.agg(expr("count(*) AS users")))
        totals = cohorts.groupBy(label_col).agg(
            expr("sum(users) AS users"),
            expr(f"sum(if(subset = '{FIT}', users, 0)) AS fit"),
        )
        label_counts = sorted(Lookup.build(totals, [label_col]).fetch("labels"))
        labels = LabelSet.from_counts({name: count for name, count, _ in label_counts})
        num_fit_users = sum(fit_count for _, _, fit_count in label_counts)
        overall = [
            fit_count / max(num_fit_users, 1) for _, _, fit_count in label_counts
        ]
        return cls(
            tuple(segment_cols),
            labels,
            labels.with_targets(cohorts, label_col),
            overall,
        )

    def score(self, users: DataFrame) -> DataFrame:
        """Add a `probabilities` column to `users`, which must contain the segment columns."""
        return self._or_overall(Lookup.build(self._shares(), self.segment).join(users))

    def scored_cohorts(self) -> DataFrame:
        """Return the labelled cohorts with a `probabilities` column, for computing metrics."""
        segment_key = struct(*self.segment)
        priors = self._shares().select(segment_key.alias("segment"), "probabilities")
        cohorts = self.cohorts.withColumn("segment", segment_key)
        return self._or_overall(cohorts.join(priors, "segment", "left"))

    def _shares(self) -> DataFrame:
        segment_counts = (
            self.cohorts.where(f"subset = '{FIT}'")
            .groupBy(*self.segment)
            .agg(
                expr(
                    "map_from_entries(collect_list(struct(label_index, users))) AS counts"
                ),
                expr("sum(users) AS total"),
            )
        )
        priors_sql = f"transform(sequence(0, {len(self.labels) - 1}), i -> nvl(counts[i], 0) / total)"
        return segment_counts.select(
            *self.segment, expr(priors_sql).alias("probabilities")
        )

    def _or_overall(self, scored_df: DataFrame) -> DataFrame:
        overall = expr(double_array_sql(self.overall))
        return scored_df.withColumn("probabilities", coalesce("probabilities", overall))
