"""Exact k-means on integer vectors, with norm-of-sum bounds.

Each vector stores its distances to its assigned centroid and the nearest other centroid, and the
iteration in which each was computed. The full centroid history is kept, so bounds are relaxed by
the centroids' net displacement since that iteration rather than the sum of per-iteration shifts
(Newling and Fleuret, "Fast k-means with accurate bounds", 2016). A vector keeps its cluster while
its upper bound is below its lower bound. Otherwise the distance to its assigned centroid is
recomputed, followed by the distances to all centroids if the bounds still overlap.

Each iteration is one pass between materialized tables. Vectors are never shuffled, and only those
that changed cluster are aggregated. Floating point is used only for the bounds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, expr, lit, sha2

from landfall.llm.frames import stage
from landfall.llm.vectors import as_matrix, cast_to_exact_dtype, is_finite
from landfall.sources.scratch import release
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe

# Upper limit on k * dimensions, because the centroids are broadcast to every task.
MAX_CENTROID_VALUES = 2**23

_VALUES_PER_BATCH = 2**20
# Safety margin well above the relative rounding error of a distance.
_TOLERANCE_FACTOR = 1 + 1e-9
_STATE_SCHEMA = (
    "vec_id long, vector array<long>, previous int,"
    " cluster int, upper double, upper_at int, lower double, lower_at int"
)


def _paired_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = cast_to_exact_dtype(left, right)
    return ((left - right) ** 2).sum(axis=1)


def _pairwise_squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    rows, centroids = cast_to_exact_dtype(rows, centroids)
    return (
        (rows**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * (rows @ centroids.T)
    )


def _sqrt(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances.astype(float))


class Centroids(NamedTuple):
    """Current centroids, with each one's shift and the largest other shift since each iteration."""

    present: np.ndarray
    own_shift: np.ndarray
    other_shift: np.ndarray

    @classmethod
    def after(cls, history: Sequence[np.ndarray]) -> Self:
        """Compute the shifts from the centroids of all iterations so far."""
        shifts = _sqrt(
            np.array([_paired_squared_distances(past, history[-1]) for past in history])
        )
        sorted_shifts = np.sort(np.pad(shifts, [(0, 0), (1, 0)]))
        largest = sorted_shifts[:, -1:]
        second_largest = sorted_shifts[:, -2:-1]
        return cls(
            history[-1], shifts, np.where(shifts == largest, second_largest, largest)
        )


class Bounds(NamedTuple):
    """Each vector's cluster, upper and lower distance bounds, and the iteration of each bound."""

    cluster: np.ndarray
    upper: np.ndarray
    upper_at: np.ndarray
    lower: np.ndarray
    lower_at: np.ndarray

    @classmethod
    def unknown(cls, count: int) -> Self:
        """Return initial bounds for unassigned vectors, which always force a full centroid scan."""
        zeros = np.zeros(count, np.int32)
        return cls(zeros - 1, np.zeros(count), zeros, np.zeros(count), zeros)

    def renewed(self, vectors: np.ndarray, centroids: Centroids) -> Self:
        """Return bounds updated for each vector's nearest centroid. Ties go to the lowest index."""
        cluster, upper, upper_at, lower, lower_at = (values.copy() for values in self)
        iteration = len(centroids.own_shift) - 1
        lower_bound = (
            lower / _TOLERANCE_FACTOR
            - centroids.other_shift[lower_at, cluster] * _TOLERANCE_FACTOR
        )
        upper_bound = (
            upper + centroids.own_shift[upper_at, cluster]
        ) * _TOLERANCE_FACTOR

        to_tighten = np.flatnonzero(upper_bound >= lower_bound)
        upper[to_tighten] = _sqrt(
            _paired_squared_distances(
                vectors[to_tighten], centroids.present[cluster[to_tighten]]
            )
        )
        upper_at[to_tighten] = iteration

        to_rescan = to_tighten[
            upper[to_tighten] * _TOLERANCE_FACTOR >= lower_bound[to_tighten]
        ]
        sq_distances = _pairwise_squared_distances(
            vectors[to_rescan], centroids.present
        )
        distances = np.pad(
            _sqrt(sq_distances), [(0, 0), (0, 1)], constant_values=np.inf
        )
        upper[to_rescan], lower[to_rescan] = np.partition(distances, 1)[:, :2].T
        cluster[to_rescan], lower_at[to_rescan] = sq_distances.argmin(axis=1), iteration
        return type(self)(cluster, upper, upper_at, lower, lower_at)


def _blocks(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    size = max(_VALUES_PER_BATCH // max(*centroids.shape, 1), 1)
    for batch in batches:
        for block in (batch.slice(start, size) for start in range(0, len(batch), size)):
            yield block, as_matrix(block["vector"], centroids.shape[1])


def _assign_clusters(
    state: DataFrame, history: Sequence[np.ndarray]
) -> tuple[DataFrame, int]:
    """Materialize vectors with updated bounds. Also return how many needed a full centroid scan."""
    centroids_bc = state.sparkSession.sparkContext.broadcast(
        tuple(Centroids.after(history))
    )
    iteration = len(history) - 1

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(*centroids_bc.value)
        for block, vectors in _blocks(batches, centroids.present):
            old_bounds = Bounds.unknown(len(block))
            if iteration:
                old_bounds = Bounds(
                    *(block[name].to_numpy() for name in Bounds._fields)
                )
            columns = {"vec_id": block["vec_id"], "vector": block["vector"]}
            new_bounds = old_bounds.renewed(vectors, centroids)
            yield pa.record_batch(
                columns | {"previous": old_bounds.cluster} | new_bounds._asdict()
            )

    observation = Observation()
    rescanned = count_if(col("lower_at") == iteration).alias("rescanned")
    staged = stage(
        state.mapInArrow(assign_batches, _STATE_SCHEMA).observe(observation, rescanned)
    )
    centroids_bc.destroy()
    release(state)
    return staged, observation.get["rescanned"]


def _compute_cluster_deltas(state: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Return each cluster's net change from reassignments: the count, then each component sum."""
    reassignments = state.where("cluster != previous").selectExpr(
        "vector", "stack(2, cluster, 1, previous, -1) AS (cluster, sign)"
    )
    values = reassignments.where("cluster >= 0").selectExpr(
        "cluster", "sign", "posexplode(array_prepend(vector, 1L)) AS (place, x)"
    )
    sums = values.groupBy("cluster", "place").agg(
        expr("sum(CAST(sign * x AS decimal(28)))")
    )
    clusters, positions, totals = (
        column.to_pylist() for column in sums.toArrow().columns
    )
    deltas = np.zeros(shape, object)
    deltas[clusters, positions] = list(map(int, totals))
    return deltas


def _with_distances(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = state.sparkSession.sparkContext.broadcast(centroids)

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, vectors in _blocks(batches, centroids_bc.value):
            sq_distances = _paired_squared_distances(
                vectors, centroids_bc.value[block["cluster"].to_numpy()]
            )
            columns = [block["vec_id"], block["cluster"], sq_distances.astype(np.int64)]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    assignments = state.select("vec_id", "vector", "cluster")
    return assignments.mapInArrow(
        compute_distances, "vec_id long, cluster int, distance long"
    )


def _stage_valid_vectors(vectors: DataFrame, k: int, dimensions: int) -> DataFrame:
    if not 1 <= k * dimensions <= MAX_CENTROID_VALUES:
        raise ValueError(
            f"centroids must have from 1 to {MAX_CENTROID_VALUES} values in all"
        )
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>)"
    )
    return stage(
        typed_vectors.where(is_finite("vector") & (F.size("vector") == dimensions))
    )


@dataclass(frozen=True)
class Clustering:
    """Centroids and materialized `assignments` with `vec_id`, `cluster` and squared `distance`.

    `rescans` holds the number of vectors compared against all centroids in each pass.
    """

    centroids: np.ndarray
    assignments: DataFrame
    rescans: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        k: int,
        dimensions: int,
        iterations: int = 10,
        seed: int = 0,
    ) -> Self:
        """Run k-means on the integer `vector` column, followed by a final assignment pass.

        Centroids are initialized to the k vectors with the lowest SHA-256 of "<seed>:<vec_id>".
        Each iteration sets every non-empty cluster's centroid to the floor of its mean. Ties go to
        the lowest cluster id. Iteration stops early once no centroid changes.

        Vectors that are null, contain a null or are not of length `dimensions` are dropped.
        Duplicate rows each count. Rows with a null id are clustered, but are sampled last for
        initialization. With fewer than k vectors there is one centroid per vector, so empty input
        has none. Other columns are ignored. The job fails if a final distance overflows 64 bits.
        """
        state = _stage_valid_vectors(vectors, k, dimensions)
        sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        sample = state.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).toArrow()
        return cls._iterate(state, as_matrix(sample["vector"], dimensions), iterations)

    @classmethod
    def refine(
        cls, vectors: DataFrame, centroids: np.ndarray, iterations: int = 0
    ) -> Self:
        """Like `fit`, but warm-start from the given integer centroids, preserving cluster ids.

        With zero iterations, only assign vectors (e.g. from a later crawl) to the fixed centroids.
        Otherwise, resume fitting exactly where it stopped. Empty input leaves all clusters empty.
        At least one centroid is required.
        """
        initial = centroids.astype(np.int64, casting="safe")
        return cls._iterate(
            _stage_valid_vectors(vectors, *initial.shape), initial, iterations
        )

    @classmethod
    def _iterate(
        cls, state: DataFrame, initial_centroids: np.ndarray, iterations: int
    ) -> Self:
        history, rescans = [initial_centroids], []
        totals = np.zeros(
            (len(initial_centroids), 1 + initial_centroids.shape[1]), object
        )

        while True:
            state, rescanned = _assign_clusters(state, history)
            rescans.append(rescanned)
            if len(history) > iterations:
                break
            totals += _compute_cluster_deltas(state, totals.shape)
            centroids = history[-1].copy()
            non_empty = totals[:, 0] > 0
            centroids[non_empty] = totals[non_empty, 1:] // totals[non_empty, :1]
            if (centroids == history[-1]).all():
                break
            history.append(centroids)

        assignments = stage(_with_distances(state, history[-1]))
        release(state)
        return cls(history[-1], assignments, tuple(rescans))

    def clusters(self) -> DataFrame:
        """Return the `centroid`, `size` and `inertia` (sum of squared distances) per `cluster`."""
        spark = self.assignments.sparkSession
        schema = "cluster int, centroid array<long>"
        totals = self.assignments.groupBy("cluster").agg(
            F.count("*").alias("size"), F.sum("distance").alias("inertia")
        )
        centroids = create_local_dataframe(
            spark, enumerate(self.centroids.tolist()), schema
        )
        return centroids.join(totals, "cluster", "left").fillna(0)

    def save(self, store: Store) -> None:
        """Write the `clusters` and `assignments` tables."""
        store.write("clusters", self.clusters())
        store.write("assignments", self.assignments)
        store.facts["dimensions"] = self.centroids.shape[1]


def load_centroids(store: Store) -> np.ndarray:
    """Load saved centroids onto the driver. Their size is bounded by `MAX_CENTROID_VALUES`."""
    clusters = store.read("clusters").toArrow().sort_by("cluster")
    return as_matrix(clusters["centroid"], store.facts["dimensions"])
