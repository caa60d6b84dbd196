"""Full-batch training with Adam, one pass over the examples per epoch.

MLlib's perceptron takes no row weights and offers no Adam. Here the executors do all the work
that grows with the data, and only the update of the parameters happens in one place. Of a wide
network, the executors also update the weights whose number grows with the data.

The loss is flat below its probability floor. The first steps of a wide network can throw all rows
of a label down there, where nothing pulls them back. A network from a seed therefore starts again
from the next seed once a label has had no fit row above the floor for `PATIENCE` epochs running.
It does so only within its first `TRIAL_EPOCHS`, so a long run never throws its progress away.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from landfall.model.adam import AdamStep
from landfall.model.blocks import Block, ExampleBlocks, View
from landfall.model.wide import AnyNetwork, JoinedBlock, WideNetwork, update_levels
from landfall.operators.sampling import FIT, HOLDOUT
from landfall.presets import EVAL_INTERVAL, STEP_SIZE
from landfall.sources.scratch import release

log = logging.getLogger(__name__)

PATIENCE = 5
TRIAL_EPOCHS = 50
# After this many new starts, training goes on with whatever the last one gives.
MAX_RESTARTS = 30
_SUBSETS = (FIT, HOLDOUT)


class EpochMetrics(NamedTuple):
    """How a network did on one subset after an epoch. Epochs count from 0."""

    epoch: int
    subset: str
    top1_accuracy: float
    top5_accuracy: float
    loss: float


@dataclass(eq=False)
class Learner:
    """A network in training, with all that is needed to go on."""

    network: AnyNetwork
    gradient_mean: np.ndarray
    gradient_square: np.ndarray
    view: View = View()
    updates: int = 0
    history: list[EpochMetrics] = field(default_factory=list)
    seed: int | None = None
    restarts: int = 0
    epochs_adrift: int = 0

    @classmethod
    def start(
        cls, network: AnyNetwork, view: View = View(), seed: int | None = None
    ) -> Self:
        """A learner that has made no update yet. Without a seed it never starts again."""
        zeros = np.zeros_like(network.parameters)
        return cls(network, zeros, zeros, view, seed=seed)

    @property
    def is_wide(self) -> bool:
        """Whether the running means of the levels lie in the network's table, and not here."""
        return isinstance(self.network, WideNetwork)

    def advance(
        self, gradient: np.ndarray, step_size: float, lost_a_label: bool
    ) -> None:
        """Take a step, or start again if a young network has lost a label for too long."""
        self.epochs_adrift = self.epochs_adrift + 1 if lost_a_label else 0
        on_trial = self.updates < TRIAL_EPOCHS and self.restarts < MAX_RESTARTS
        if self.seed is None or self.epochs_adrift < PATIENCE or not on_trial:
            if self.epochs_adrift == PATIENCE:
                log.warning(
                    "a label was lost by update %d; training goes on", self.updates
                )
            self.update(gradient, step_size)
            return
        self.restarts += 1
        self.network = self.network.redrawn(self.seed + self.restarts)
        self.gradient_mean = self.gradient_square = np.zeros_like(gradient)
        self.updates, self.epochs_adrift, self.history = 0, 0, []
        log.info(
            "a label was lost; starting again from seed %d", self.seed + self.restarts
        )

    def update(self, gradient: np.ndarray, step_size: float) -> None:
        """Take one step against the gradient."""
        self.updates += 1
        update = AdamStep(self.updates, step_size)
        parameters, self.gradient_mean, self.gradient_square = update.apply(
            self.network.parameters, self.gradient_mean, self.gradient_square, gradient
        )
        self.network = replace(self.network, parameters=parameters)

    def record(self, tallies: Sequence[Sequence[float]]) -> None:
        """Add to the history, from each subset's sums of `Network.tally`."""
        self.history += [
            EpochMetrics(self.updates - 1, subset, first / users, in_top / users, loss)
            for subset, (users, first, in_top, loss) in zip(_SUBSETS, tallies)
            if users
        ]


def _train_step_wide(blocks: ExampleBlocks, learner: Learner, step_size: float) -> None:
    before = learner.network
    gradient, pulling, sums = blocks.joined(FIT, learner.view).gradient(before)
    learner.advance(gradient, step_size, not pulling[blocks.fit_labels].all())
    if learner.updates:
        levels = update_levels(before, sums, AdamStep(learner.updates, step_size))
        learner.network = replace(learner.network, levels=levels)
    release(sums)
    # The weights before the first update are the caller's.
    if learner.updates != 1:
        release(before.levels)


def _train_step_in_memory(
    blocks: ExampleBlocks, learners: Sequence[Learner], step_size: float
) -> None:
    pairs = [(learner.network, learner.view) for learner in learners]
    # Each network has a stretch for its gradient, and one for its pulling rows per label.
    ends = np.cumsum(
        [(network.parameters.size, network.sizes[-1]) for network, _ in pairs]
    )

    def stretches(total: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return batched(np.split(total, ends[:-1]), 2)

    def add(block: Block, total: np.ndarray) -> None:
        for (network, view), (gradient, pulling) in zip(pairs, stretches(total)):
            pulling += network.add_gradient(*view.of(block), gradient)

    sums = stretches(blocks.total(add, ends[-1], fit_only=True))
    for learner, (gradient, pulling) in zip(learners, sums):
        learner.advance(gradient, step_size, not pulling[blocks.fit_labels].all())


def _evaluate_wide(blocks: ExampleBlocks, learner: Learner) -> None:
    names = ["users", "first", "in_top", "loss"]

    def tally(block: JoinedBlock) -> pa.Table:
        return pa.table(
            list(block.network.tally(*block.examples())[:, np.newaxis]), names
        )

    schema = ", ".join(f"{name} double" for name in names)
    parts = (
        blocks.joined(s, learner.view).map(learner.network, tally, schema)
        for s in _SUBSETS
    )
    learner.record([part.groupBy().sum().first() for part in parts])


def _evaluate_in_memory(blocks: ExampleBlocks, learners: Sequence[Learner]) -> None:
    pairs = [(learner.network, learner.view) for learner in learners]
    shape = (len(pairs), len(_SUBSETS), 4)

    def add(block: Block, total: np.ndarray) -> None:
        tallies = [network.tally(*view.of(block)) for network, view in pairs]
        total.reshape(shape)[:, _SUBSETS.index(block.subset)] += tallies

    totals = blocks.total(add, math.prod(shape)).reshape(shape).tolist()
    for learner, by_subset in zip(learners, totals):
        learner.record(by_subset)


def train(
    blocks: ExampleBlocks,
    learners: Sequence[Learner],
    epochs: int,
    step_size: float = STEP_SIZE,
    measure_every: int | None = EVAL_INTERVAL,
    after_epoch: Callable[[], None] | None = None,
) -> None:
    """Bring learners up to `epochs` updates on the fit examples.

    Networks in memory share every pass over the data, so comparing them costs no extra jobs. Of a
    wide network only the start weights and the latest ones stay readable.
    """
    while going := [learner for learner in learners if learner.updates < epochs]:
        if held := [learner for learner in going if not learner.is_wide]:
            _train_step_in_memory(blocks, held, step_size)
        for learner in set(going) - set(held):
            _train_step_wide(blocks, learner, step_size)

        started = [learner for learner in going if measure_every and learner.updates]
        due = [
            learner for learner in started if (learner.updates - 1) % measure_every == 0
        ]
        if held := [learner for learner in due if not learner.is_wide]:
            _evaluate_in_memory(blocks, held)
        for learner in set(due) - set(held):
            _evaluate_wide(blocks, learner)
        if after_epoch:
            after_epoch()
