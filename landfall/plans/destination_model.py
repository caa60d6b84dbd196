"""The trained network, bundled with the preprocessing state needed to score raw users."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from landfall.model.blocks import View
from landfall.model.scoring import with_probabilities
from landfall.model.training import Learner
from landfall.model.weights import load_network, build_weights_table
from landfall.model.wide import AnyNetwork, init_network
from landfall.operators.encoding import FeatureLayout
from landfall.operators.labels import LabelSet
from landfall.plans.features import FeatureStatistics, transform_features
from landfall.plans.matrix import ModelInputs
from landfall.presets import FIRST_LAYER_UNITS, LAYER_GROWTH
from landfall.sources.store import Store


def layer_sizes(
    inputs: ModelInputs, first_layer_units: int = FIRST_LAYER_UNITS
) -> tuple[int, ...]:
    """Return the layer sizes for `inputs`. The second hidden layer is scaled from the first."""
    if not inputs.labels:
        raise ValueError("there are no labelled users to build a network for")
    return (
        inputs.layout.width,
        first_layer_units,
        round(first_layer_units * LAYER_GROWTH),
        len(inputs.labels),
    )


def init_learner(
    inputs: ModelInputs,
    seed: int,
    first_layer_units: int = FIRST_LAYER_UNITS,
    view: View = View(),
) -> Learner:
    """Create a learner with random initial weights for the input features selected by `view`."""
    input_width, *remaining_sizes = layer_sizes(inputs, first_layer_units)
    sizes = (view.count(input_width), *remaining_sizes)
    numeric_width = view.count(len(inputs.layout.bounds))
    network = init_network(inputs.examples.sparkSession, sizes, numeric_width, seed)
    return Learner.start(network, view, seed)


@dataclass(frozen=True)
class DestinationModel:
    """A network, its output labels, and the layout and statistics used to encode enriched users."""

    network: AnyNetwork
    labels: LabelSet
    layout: FeatureLayout
    statistics: FeatureStatistics

    @classmethod
    def of(cls, network: AnyNetwork, inputs: ModelInputs) -> Self:
        """Create a model from a network and the `inputs` it was built for."""
        return cls(network, inputs.labels, inputs.layout, inputs.statistics)

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a saved model."""
        layout = FeatureLayout.load(store)
        return cls(
            load_network(
                store.read("weights"), store.facts["sizes"], len(layout.bounds)
            ),
            LabelSet.from_counts(store.facts["labels"]),
            layout,
            FeatureStatistics.from_json(store.facts["statistics"]),
        )

    def save(self, store: Store) -> None:
        """Save the model as a `weights` table and its metadata."""
        store.write("weights", build_weights_table(store.spark, self.network))
        self.layout.save(store)
        store.facts.update(
            sizes=self.network.sizes,
            labels=self.labels.to_counts(),
            statistics=self.statistics.to_json(),
        )

    def score(self, vectors: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Predict `probabilities` for encoded users. Rejects vectors with a different layout."""
        self.layout.require_match(vectors)
        return with_probabilities(vectors, self.network, keep_columns)

    def score_enriched(
        self, enriched_users: DataFrame, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Predict `probabilities` for enriched users, including users unseen in training."""
        return self.score(
            self.layout.encode(
                transform_features(enriched_users, self.statistics), keep_columns
            ),
            keep_columns,
        )
