"""Checkpointed training that can be interrupted at any time and resumed by another application."""

import logging
from dataclasses import replace

from landfall.model.blocks import ExampleBlocks
from landfall.model.training import Learner, EpochMetrics, train
from landfall.model.weights import build_connections_table, read_network
from landfall.sources.store import Store

log = logging.getLogger(__name__)

CHECKPOINT_EVERY = 100
_COUNTERS = ("updates", "seed", "restarts", "epochs_adrift")


def _save_checkpoint(store: Store, learner: Learner, fingerprint: str) -> None:
    state_df = build_connections_table(
        store.spark,
        learner.network.core.sizes,
        weight=learner.network.parameters,
        gradient_mean=learner.gradient_mean,
        gradient_square=learner.gradient_square,
    )
    store.write("state", state_df)
    if learner.is_wide:
        store.write("levels", learner.network.levels)
    store.facts = {name: getattr(learner, name) for name in _COUNTERS}
    store.facts.update(origin=fingerprint, history=list(learner.history))
    store.commit()
    store.expire()


def _load_checkpoint(store: Store, start: Learner) -> Learner:
    state_df = store.read("state")
    layer_sizes = start.network.core.sizes
    network = replace(
        start.network, parameters=read_network(state_df, layer_sizes).parameters
    )
    return Learner(
        replace(network, levels=store.read("levels")) if start.is_wide else network,
        read_network(state_df, layer_sizes, "gradient_mean").parameters,
        read_network(state_df, layer_sizes, "gradient_square").parameters,
        history=[EpochMetrics(*metrics) for metrics in store.facts["history"]],
        **{name: store.facts[name] for name in _COUNTERS},
    )


def train_with_checkpoints(
    blocks: ExampleBlocks,
    start: Learner,
    epochs: int,
    store: Store,
    every: int = CHECKPOINT_EVERY,
) -> Learner:
    """Train from `start` for `epochs` updates in total, with a checkpoint interval of `every`.

    Resumes from the latest committed checkpoint in `store` if it was created from the same initial
    state and examples and has no more than `epochs` updates.
    """
    layer_sizes = start.network.sizes
    weights_digest = start.network.digest()
    fingerprint, learner = (
        f"{blocks.digest}:{layer_sizes}:{weights_digest}:{start.seed}",
        start,
    )
    if store.facts.get("origin") == fingerprint and store.facts["updates"] <= epochs:
        learner = _load_checkpoint(store, start)
        log.info("training resumes after update %d", learner.updates)

    def checkpoint_if_due() -> None:
        if learner.updates and learner.updates % every == 0:
            _save_checkpoint(store, learner, fingerprint)

    train(blocks, [learner], epochs, after_epoch=checkpoint_if_due)
    return learner
