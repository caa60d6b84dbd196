"""Shared helpers for embedding operators: integer quantization and exact vector arithmetic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, raise_error, transform, when


def is_finite(vector: Column | str) -> Column:
    """Return true only if the vector is non-null and all of its components are finite."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def quantize(embedding: str, scale: int) -> Column:
    """Quantize each component x to floor(`scale` * x), or return null unless all are finite.

    The job fails if a finite component overflows 64 bits when quantized.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = raise_error(
            f"a component of {embedding} times {scale} exceeds 64 bits"
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow_error)

    return when(is_finite(embedding), transform(embedding, quantize_component))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix of the same dtype, zero-padded or truncated to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast integer vectors to the fastest dtype that keeps products and squared distances exact."""
    max_abs_sum = sum(
        np.abs(operand.astype(float)).max(initial=0) for operand in (left, right)
    )
    upper_bound = max_abs_sum**2 * left.shape[-1]
    dtype = (
        float if upper_bound < 2**52 else np.int64 if upper_bound < 2**62 else object
    )
    return left.astype(dtype), right.astype(dtype)
