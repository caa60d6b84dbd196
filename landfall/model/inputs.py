"""Sparse blocks of feature vectors, with the first layer's forward and backward passes."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

PAD_INDEX = -1
# Dense multiplication is faster up to this many indicator features per active indicator in a row.
_DENSE_POSITIONS = 32
_CACHE_LINE_DOUBLES = 8


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def allocate_aligned_matrix(num_rows: int, num_cols: int) -> np.ndarray:
    """Allocate an uninitialized matrix, aligned to a cache line for faster SIMD operations."""
    buffer = np.empty(num_rows * num_cols + _CACHE_LINE_DOUBLES)
    offset = -(buffer.ctypes.data // buffer.itemsize) % _CACHE_LINE_DOUBLES
    return buffer[offset : offset + num_rows * num_cols].reshape(num_rows, num_cols)


class Inputs(NamedTuple):
    """Rows of leading numeric features and active indicator indices, padded with `PAD_INDEX`."""

    numbers: np.ndarray
    indicators: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> Self:
        """Read an Arrow column of encoded vectors. Null or non-finite values raise ValueError."""
        numeric_lists, index_lists = vectors.flatten()
        numeric_values = numeric_lists.flatten().to_numpy(zero_copy_only=False)
        if numeric_lists.null_count or not np.isfinite(numeric_values).all():
            raise ValueError("a model input is null, NaN or infinite")
        counts = index_lists.value_lengths().to_numpy()
        indicators = np.full((len(vectors), counts.max()), PAD_INDEX, np.int32)
        indicators[np.arange(counts.max()) < counts[:, np.newaxis]] = (
            index_lists.flatten()
        )
        return cls(numeric_values.reshape(len(vectors), -1), indicators)

    @classmethod
    def dense(cls, matrix: np.ndarray) -> Self:
        """Create inputs from a dense matrix, with no indicator features."""
        return cls(matrix, np.zeros((len(matrix), 0), np.int32))

    @property
    def columns(self) -> np.ndarray:
        """Each row's column index in a layer's pre-activations. Here it is the identity mapping."""
        return np.arange(len(self.numbers))

    def run_starts(self) -> np.ndarray:
        """Return a mask marking the first row of each run of identical rows."""
        numeric_changed, indicators_changed = (
            (array[1:] != array[:-1]).any(axis=1) for array in self
        )
        return np.append(True, numeric_changed | indicators_changed)

    def narrowed(self, feature_indices: Sequence[int]) -> Self:
        """Select the given features and reindex them from 0. Indices must be in ascending order."""
        selected = np.asarray(feature_indices)
        # Reserve an extra last slot so that `PAD_INDEX` (-1) maps to itself.
        index_map = np.full(
            max(selected[-1], self.indicators.max(initial=0)) + 2, PAD_INDEX, np.int32
        )
        index_map[selected] = np.arange(len(selected))
        indicators = index_map.take(self.indicators)
        return type(self)(
            self.numbers[:, selected[selected < self.numbers.shape[1]]], indicators
        )

    def for_products(self, num_features: int) -> Self:
        """Densify to `num_features` columns for multiplication, unless the rows are too sparse."""
        num_rows, num_numeric = self.numbers.shape
        if (
            not 0
            < num_features - num_numeric
            <= _DENSE_POSITIONS * self.indicators.shape[1]
        ):
            return self
        matrix = np.zeros((num_rows, num_features))
        matrix[:, :num_numeric] = self.numbers
        flat_indices = (
            self.indicators + num_features * np.arange(num_rows)[:, np.newaxis]
        )
        np.add.at(matrix.ravel(), flat_indices[self.indicators != PAD_INDEX], 1.0)
        return self.dense(matrix)

    def condensed(self) -> "Self | CondensedInputs":
        """Deduplicate consecutive rows and factor out constant features.

        Returns `self` if the rows use too many distinct indicator features.
        """
        is_run_start = self.run_starts()
        numeric = self.numbers[is_run_start]
        indicators = self.indicators[is_run_start]
        rows, slots = np.nonzero(indicators != PAD_INDEX)
        active_indices, inverse = np.unique(
            indicators[rows, slots], return_inverse=True
        )
        if len(active_indices) > _DENSE_POSITIONS * indicators.shape[1]:
            return self
        multi_hot = np.zeros(
            (len(active_indices), len(numeric)), np.min_scalar_type(len(indicators.T))
        )
        np.add.at(multi_hot, (inverse, rows), 1)
        matrices = numeric.T, multi_hot
        varying_masks = [(matrix != matrix[:, :1]).any(axis=1) for matrix in matrices]
        indices = np.append(np.arange(len(matrices[0])), active_indices)
        is_varying = np.concatenate(varying_masks)
        first_row = np.concatenate([matrix[:, 0] for matrix in matrices])
        varying_values = (
            np.ascontiguousarray(matrix[mask])
            for matrix, mask in zip(matrices, varying_masks)
        )
        constant_features = indices[~is_varying], first_row[~is_varying]
        columns = np.cumsum(is_run_start, dtype=np.int32) - 1
        return CondensedInputs(
            *constant_features, indices[is_varying], *varying_values, columns
        )

    def write_sums(self, layer: np.ndarray, out: np.ndarray) -> None:
        """Write first-layer pre-activations to `out`, one row per unit. `layer[0]` is the bias."""
        weighted_sums = self.numbers @ layer[1 : 1 + self.numbers.shape[1]]
        self.add_indicator_weights(layer[1:], weighted_sums)
        np.add(weighted_sums, layer[0], out=out.T)

    def add_layer_gradient(self, deltas: np.ndarray, gradient: np.ndarray) -> None:
        """Accumulate the first layer's gradient, given the pre-activation gradients `deltas`."""
        gradient[0] += deltas.sum(axis=1)
        self.add_weight_gradient(deltas.T, gradient[1:])

    def add_indicator_weights(self, weights: np.ndarray, out: np.ndarray) -> None:
        """Look up the `weights` of each row's active indicators and add them to `out` in place."""
        for indices in self.indicators.T:
            gathered = weights[indices]
            gathered[indices == PAD_INDEX] = 0
            out += gathered

    def add_weight_gradient(self, deltas: np.ndarray, gradient: np.ndarray) -> None:
        """Add the transposed inputs times `deltas` to `gradient`, skipping inactive indicators."""
        gradient[: self.numbers.shape[1]] += self.numbers.T @ deltas
        if not self.indicators.size:
            return
        rows, slots = np.nonzero(self.indicators != PAD_INDEX)
        indices = self.indicators[rows, slots]
        order = np.argsort(indices, kind="stable")
        starts = np.flatnonzero(np.diff(indices[order], prepend=PAD_INDEX))
        sorted_deltas = np.ascontiguousarray(deltas.T).take(rows[order], axis=1)
        gradient[indices[order[starts]]] += np.add.reduceat(
            sorted_deltas, starts, axis=1
        ).T


class CondensedInputs(NamedTuple):
    """Inputs whose constant features (`shared` indices and `shared_values`) act as a single bias.

    Each `varying` feature is stored as one matrix row, first in `numbers` and then in `ones`. All
    other features are 0. Similar examples differ in few features, which saves memory and compute.
    `columns` maps each example to its matrix column, which consecutive duplicates share.
    """

    shared: np.ndarray
    shared_values: np.ndarray
    varying: np.ndarray
    numbers: np.ndarray
    ones: np.ndarray
    columns: np.ndarray

    def narrowed(self, feature_indices: Sequence[int]) -> Self:
        """Select and reindex the given features. See `Inputs.narrowed`."""
        shared_mask = np.isin(self.shared, feature_indices)
        varying_mask = np.isin(self.varying, feature_indices)
        return type(self)(
            np.searchsorted(feature_indices, self.shared[shared_mask]),
            self.shared_values[shared_mask],
            np.searchsorted(feature_indices, self.varying[varying_mask]),
            self.numbers[varying_mask[: len(self.numbers)]],
            self.ones[varying_mask[len(self.numbers) :]],
            self.columns,
        )

    def for_products(self, num_features: int) -> Self:
        """Merge all varying features into the dense `numbers` matrix. `num_features` is ignored."""
        if not len(self.ones):
            return self
        matrix = allocate_aligned_matrix(len(self.varying), self.ones.shape[1])
        np.concatenate([self.numbers, self.ones], out=matrix)
        return self._replace(numbers=matrix, ones=self.ones[:0])

    def write_sums(self, layer: np.ndarray, out: np.ndarray) -> None:
        """Like `Inputs.write_sums`. Must be called on the result of `for_products`."""
        np.matmul(layer[1:][self.varying].T, self.numbers, out=out)
        out += (layer[0] + self.shared_values @ layer[1:][self.shared])[:, np.newaxis]

    def add_layer_gradient(self, deltas: np.ndarray, gradient: np.ndarray) -> None:
        """Like `Inputs.add_layer_gradient`. Must be called on the result of `for_products`."""
        bias_gradient = deltas.sum(axis=1)
        gradient[0] += bias_gradient
        gradient[1:][self.shared] += np.outer(self.shared_values, bias_gradient)
        gradient[1:][self.varying] += self.numbers @ deltas.T


AnyInputs = Inputs | CondensedInputs
