"""A NumPy multilayer perceptron (sigmoid layers, softmax output) that tasks run on row blocks."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

import numpy as np

from landfall.model.inputs import AnyInputs, Inputs, allocate_aligned_matrix
from landfall.presets import PROBABILITY_FLOOR, TOP_K

# Inputs per chunk. Each chunk has its own RNG, so tasks can initialize weights in parallel.
INIT_CHUNK_SIZE = 4096


def _truncated_normal(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    weights = rng.standard_normal(shape)
    while (out_of_range := np.abs(weights) > 2).any():
        weights[out_of_range] = rng.standard_normal(out_of_range.sum())
    return weights


def _sigmoid_in_place(neg_logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        np.exp(neg_logits, out=neg_logits)
    neg_logits += 1
    return np.divide(1, neg_logits, out=neg_logits)


def _rowwise_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("ri,iu->ru", np.ascontiguousarray(rows), weights)


def init_weight_chunk(sizes: Sequence[int], seed: int, start: int) -> np.ndarray:
    """Return the weights `Network.random` generates for the input chunk at offset `start`."""
    shape = min(INIT_CHUNK_SIZE, sizes[0] - start), sizes[1]
    return _truncated_normal(
        np.random.default_rng([seed, start] if start else seed), shape
    )


@dataclass(frozen=True, eq=False)
class Network:
    """An in-memory network: layer sizes, input to output, and a flat weight and bias vector."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def zeros(cls, sizes: Sequence[int]) -> Self:
        """Create a network with all parameters set to 0."""
        num_params = sum((1 + fan_in) * units for fan_in, units in pairwise(sizes))
        return cls(tuple(sizes), np.zeros(num_params))

    @classmethod
    def random(cls, sizes: Sequence[int], seed: int) -> Self:
        """Create a network with zero biases and standard normal weights truncated to [-2, 2]."""
        network = cls.zeros(sizes)
        rng = np.random.default_rng(seed)
        input_weights, *later_weights = (layer[1:] for layer in network.layers())
        for weights in (input_weights[:INIT_CHUNK_SIZE], *later_weights):
            weights[:] = _truncated_normal(rng, weights.shape)
        for start in range(INIT_CHUNK_SIZE, sizes[0], INIT_CHUNK_SIZE):
            input_weights[start : start + INIT_CHUNK_SIZE] = init_weight_chunk(
                sizes, seed, start
            )
        return network

    @property
    def core(self) -> Self:
        """The in-memory part of the network, which for this class is the whole network."""
        return self

    @property
    def input_weights(self) -> np.ndarray:
        """The first-layer weights, excluding biases."""
        return self.layers()[0][1:]

    def redrawn(self, seed: int) -> Self:
        """Return a network with the same layer sizes, reinitialized from `seed`."""
        return self.random(self.sizes, seed)

    def digest(self) -> str:
        """Return the SHA-256 hash of the parameters."""
        return hashlib.sha256(self.parameters).hexdigest()

    def layers(self) -> list[np.ndarray]:
        """Return a matrix view of each layer: biases in row 0, then one row per input."""
        views, start = [], 0
        for fan_in, units in pairwise(self.sizes):
            end = start + (1 + fan_in) * units
            views.append(self.parameters[start:end].reshape(1 + fan_in, units))
            start = end
        return views

    def with_inputs(self, weights: np.ndarray) -> Self:
        """Return a copy with `weights` as its `input_weights`, resizing the input layer to fit."""
        first_layer = self.layers()[0]
        parts = first_layer[0], weights.ravel(), self.parameters[first_layer.size :]
        return type(self)((len(weights), *self.sizes[1:]), np.concatenate(parts))

    def probabilities(self, inputs: Inputs) -> np.ndarray:
        """Predict the probability of each label for each row.

        Avoids BLAS, whose rounding depends on a row's position in the block or in memory and could
        rank identical users differently. Rounding also depends on whether a row is contiguous in
        memory, so rows are always made contiguous.
        """
        first_layer, *later_layers = self.layers()
        logits = _rowwise_matmul(
            inputs.numbers, first_layer[1 : 1 + inputs.numbers.shape[1]]
        )
        logits += first_layer[0]
        inputs.add_indicator_weights(first_layer[1:], logits)
        for layer in later_layers:
            logits = _rowwise_matmul(
                _sigmoid_in_place(np.negative(logits, out=logits)), layer[1:]
            )
            logits += layer[0]
        exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    def _forward(self, inputs: AnyInputs) -> list[np.ndarray]:
        """Run the forward pass and return the hidden activations, then the probabilities.

        Each matrix has one row per unit, so sums over units operate on whole rows, and
        `inputs.columns` maps examples to its columns. Hidden activations start with a row of ones
        so that the matrix products include the biases.
        """
        first_layer, *later_layers = self.layers()
        offsets = [
            *accumulate([0, *(1 + units for units in self.sizes[1:-1]), self.sizes[-1]])
        ]
        buffer = allocate_aligned_matrix(
            offsets[-1], int(inputs.columns.max(initial=-1)) + 1
        )
        *hidden, output = (buffer[start:end] for start, end in pairwise(offsets))
        neg_logits = [*(activations[1:] for activations in hidden), output]
        inputs.write_sums(-first_layer, neg_logits[0])
        for layer, activations, layer_output in zip(
            later_layers, hidden, neg_logits[1:]
        ):
            activations[0] = 1
            _sigmoid_in_place(activations[1:])
            np.matmul(-layer.T, activations, out=layer_output)
        np.exp(np.subtract(output.min(axis=0), output, out=output), out=output)
        output /= output.sum(axis=0)
        return [*hidden, output]

    def add_floored_gradient(
        self,
        inputs: AnyInputs,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        gradient: np.ndarray,
        floor: float,
    ) -> np.ndarray:
        """Like `add_gradient`, but take a custom floor and return the true-label probabilities."""
        inputs = inputs.for_products(self.sizes[0])
        *hidden, error = self._forward(inputs)
        true_indices = np.ravel_multi_index((labels, inputs.columns), error.shape)
        true_probs = error.take(true_indices)
        # Sum the errors of examples that share a column, regardless of their labels.
        active_weights = sample_weights * (true_probs >= floor)
        error *= np.bincount(inputs.columns, active_weights)
        error -= np.bincount(true_indices, active_weights, error.size).reshape(
            error.shape
        )

        first_grad, *later_grads = type(self)(self.sizes, gradient).layers()
        for layer, grad, activations in zip(
            *map(reversed, (self.layers(), later_grads, hidden))
        ):
            grad += activations @ error.T
            activations = activations[1:]
            error = np.matmul(
                layer[1:], error, out=allocate_aligned_matrix(*activations.shape)
            )
            error *= activations
            error *= np.subtract(1, activations, out=activations)
        inputs.add_layer_gradient(error, first_grad)
        return true_probs

    def add_gradient(
        self,
        inputs: AnyInputs,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        gradient: np.ndarray,
    ) -> np.ndarray:
        """Accumulate the gradient of the summed loss into `gradient`, laid out like `parameters`.

        The loss is flat below the probability floor, so rows below it contribute no gradient.
        Returns the number of active rows (those at or above the floor) per label.
        """
        true_probs = self.add_floored_gradient(
            inputs, labels, sample_weights, gradient, PROBABILITY_FLOOR
        )
        return np.bincount(
            labels[true_probs >= PROBABILITY_FLOOR], minlength=self.sizes[-1]
        )

    def tally(
        self, inputs: AnyInputs, labels: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the row count, top-1 hits, top-k hits and total weighted loss."""
        column_probs = self._forward(inputs.for_products(self.sizes[0]))[-1]
        probabilities = column_probs.take(inputs.columns, axis=1)
        true_probs = probabilities[labels, np.arange(len(labels))]
        is_top1 = probabilities.argmax(axis=0) == labels
        is_top_k = (probabilities > true_probs).sum(axis=0) < TOP_K
        loss = -sample_weights @ np.log(np.maximum(true_probs, PROBABILITY_FLOOR))
        return np.array([len(labels), is_top1.sum(), is_top_k.sum(), loss])
