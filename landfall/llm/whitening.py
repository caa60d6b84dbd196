"""PCA whitening of embeddings: project onto principal components scaled to unit variance.

The scatter matrix and the projection of the centred rows are computed as MLlib block matrix
products. Only the eigendecomposition of the covariance matrix, whose size depends on the vector
dimension, runs on the driver.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.llm.block_rows import BlockRows
from landfall.llm.vectors import as_matrix
from landfall.sources.store import Store

# At this dimension the covariance matrix takes 128 MB.
MAX_WIDTH = 4096
# Eigenvalues below this fraction of the largest are indistinguishable from rounding error.
MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform: subtract `mean`, then multiply by `matrix` for unit variance.

    `matrix` has one column per component. `explained` is each component's explained variance ratio.
    """

    mean: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, rows: BlockRows, components: int) -> Self:
        """Fit up to `components` principal components on all rows, in descending variance order.

        Zero-variance components cannot be scaled and are dropped. Ties are ordered arbitrarily.
        Each component's sign is chosen so that its largest-magnitude entry is positive.
        """
        if rows.width > MAX_WIDTH:
            raise ValueError(
                f"vectors may have {MAX_WIDTH} components, not {rows.width}"
            )
        mean = rows.mean()
        covariance = rows.covariance(mean)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        # Rounding error in the mean gives even identical rows a small nonzero variance.
        noise_floor = np.square(16 * np.spacing(mean)).sum()
        min_variance = max(MIN_VARIANCE_RATIO * eigenvalues.max(initial=0), noise_floor)
        top_indices = np.flatnonzero(eigenvalues > min_variance)[::-1][:components]
        signs = [
            np.sign(max(eigenvector, key=abs))
            for eigenvector in eigenvectors.T[top_indices]
        ]
        matrix = (
            eigenvectors[:, top_indices] * signs / np.sqrt(eigenvalues[top_indices])
        )
        return cls(mean, matrix, eigenvalues[top_indices] / covariance.trace())

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a transform written by `save`, with no loss of precision."""
        table = store.read("whitening").toArrow().sort_by("dimension")
        explained = np.array(store.facts["explained"])
        return cls(
            table["mean"].to_numpy(),
            as_matrix(table["weights"], len(explained)),
            explained,
        )

    def save(self, store: Store) -> None:
        """Write the `whitening` table, with the `mean` and matrix row for each dimension."""
        weights = pa.array(list(self.matrix), pa.list_(pa.float64()))
        columns = {
            "dimension": np.arange(len(self.mean)),
            "mean": self.mean,
            "weights": weights,
        }
        store.write("whitening", store.spark.createDataFrame(pa.table(columns)))
        store.facts["explained"] = self.explained.tolist()

    def apply(self, rows: BlockRows) -> BlockRows:
        """Whiten `rows`, which may be new data but must match the fitted dimension."""
        if rows.count and rows.width != len(self.mean):
            raise ValueError(
                f"the whitening is for {len(self.mean)} components, not {rows.width}"
            )
        return rows.times(self.mean, self.matrix)


class WhiteningResult(NamedTuple):
    """The input rows, the whitening transform, and the whitened output."""

    given: BlockRows
    whitening: Whitening
    result: BlockRows

    def rows(self) -> DataFrame:
        """Return the input rows with all columns, adding or replacing the `whitened` array."""
        joined_df = self.given.table.drop("vector").join(self.result.table, "index")
        output_row = col("row").withField("whitened", col("vector"))
        return joined_df.select(output_row.alias("row")).select("row.*")

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the output covariance and the identity."""
        covariance = self.result.covariance(self.result.mean())
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whiten(
    vectors_df: DataFrame, components: int, **block_options: int
) -> WhiteningResult:
    """Fit and apply whitening to the `vector` column. `block_options` is passed to `BlockRows.of`.

    Uses the population covariance. Rows whose vector is null or contains a null or non-finite
    element are dropped. Short vectors are zero-padded, and rows are not deduplicated. All other
    columns pass through, regardless of their names or nulls. If all rows are identical, the result
    has no components. Empty input produces empty output.
    """
    rows = BlockRows.of(vectors_df, **block_options)
    whitening = Whitening.fit(rows, components)
    return WhiteningResult(rows, whitening, whitening.apply(rows))


def apply_whitening(
    vectors_df: DataFrame, whitening: Whitening, **block_options: int
) -> WhiteningResult:
    """Like `whiten`, but reuse a fitted transform so that old and new results are comparable.

    Vectors longer than the fitted dimension raise ValueError. The result's `identity_error`
    measures how far the covariance of these vectors has drifted from that of the training data.
    """
    rows = BlockRows.of(vectors_df, **block_options)
    rows = replace(rows, width=max(rows.width, len(whitening.mean)))
    return WhiteningResult(rows, whitening, whitening.apply(rows))
