"""Exact top-k inner product search on a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it (Jagadish et al., "iDistance",
2005). Vectors at similar distances form an annulus. The triangle inequality gives an upper bound
on the scores in an annulus, so a search scans annuli in descending order of that bound, and stops
when no remaining annulus can reach its k-th best score.

Vectors are integer arrays, so scores and ties are exact. Floating point is used only for bounds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    forall,
    lit,
    row_number,
    when,
    xxhash64,
)

from landfall.llm.arrays import concat_ranges, run_offsets
from landfall.llm.frames import stage
from landfall.llm.vectors import as_matrix, cast_to_exact_dtype
from landfall.sources.tables import create_local_dataframe

MAX_PIVOTS = 1024
SAMPLE_VECTORS = 2**13
BLOCK_VECTORS = 2**13
ANNULUS_VECTORS = 256

_QUERIES_PER_BATCH = 256
_PIVOT_ROUNDS = 5
# Scores that overflow 64 bits are clamped to these limits, and fail only if they reach the top k.
_NO_SCORE, _TOP_SCORE = 1 - 2**63, 2**63 - 1
# Safety margin relative to the squared norms in a bound, far larger than its rounding error.
_TOLERANCE = 1e-6
_GRID_SCHEMA = "pivot long, parts int, lanes int"
_SCORE_SCHEMA = "query_id long, vec_id long, score long"


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.square(rows, dtype=float).sum(axis=1)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        (
            _squared_norms(rows)[:, None]
            + _squared_norms(pivots)
            - 2 * (rows @ pivots.T)
        ).clip(0)
    )


def _choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Choose pivots by running a few k-means iterations on `sample`."""
    pivots = (
        sample[:num_pivots].astype(float)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_PIVOT_ROUNDS):
        nearest = _distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def score_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus.

    Each row of `annuli` holds the inner radius, outer radius and maximum squared norm. `pivots`
    holds either one pivot per annulus or a single shared pivot.
    """
    inner, outer, max_sq_norms = annuli.T
    query_sq_norms = _squared_norms(queries)[:, None]
    distances = _distances(queries, pivots)
    min_distances = np.maximum(distances - outer, inner - distances).clip(0)
    distance_bound = (query_sq_norms + max_sq_norms - min_distances**2) / 2
    pivot_bound = queries @ pivots.T + np.sqrt(query_sq_norms) * outer
    slack = _TOLERANCE * (query_sq_norms + max_sq_norms + _squared_norms(pivots))
    return (np.minimum(distance_bound, pivot_bound) + slack).clip(_NO_SCORE)


class Annuli:
    """The vectors of one pivot, sorted by distance from it and split into annuli."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, size: int
    ):
        distances = _distances(vectors, pivot[None])[:, 0]
        order = np.argsort(distances)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.pivot = pivot
        self.size = size
        starts = np.arange(0, len(ids), size)
        outer = np.maximum.reduceat(distances[order], starts)
        max_sq_norms = np.maximum.reduceat(_squared_norms(self.vectors), starts)
        self.annuli = np.column_stack([distances[order][starts], outer, max_sq_norms])
        self.scored = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's top k matches at or above its minimum score.

        The result has three rows: query ids, vector ids and scores.
        """
        bounds = score_bounds(queries, self.pivot[None], self.annuli)
        top_scores = np.repeat(
            min_scores[:, None], k, axis=1
        )  # Column 0 is the pruning threshold.
        hit_chunks = [np.zeros((3, 0), np.int64)]
        for next_annuli in np.argsort(-bounds, axis=1).T:
            is_active = bounds[np.arange(len(ids)), next_annuli] >= top_scores[:, 0]
            if not is_active.any():
                break
            for annulus in np.unique(next_annuli[is_active]):
                query_indices = np.flatnonzero(is_active & (next_annuli == annulus))
                members = slice(annulus * self.size, (annulus + 1) * self.size)
                scores = self._scores(queries[query_indices], self.vectors[members])
                scores[ids[query_indices, None] == self.ids[members]] = _NO_SCORE - 1
                top_scores[query_indices] = np.partition(
                    np.hstack([top_scores[query_indices], scores]), -k
                )[:, -k:]
                row, column = np.nonzero(scores >= top_scores[query_indices, :1])
                hit_chunks.append(
                    [
                        ids[query_indices[row]],
                        self.ids[members][column],
                        scores[row, column],
                    ]
                )
        hits = np.hstack(hit_chunks)
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        offsets = run_offsets(hits[0])
        return hits[:, concat_ranges(offsets[:-1], np.diff(offsets).clip(max=k))]

    def _scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.scored += len(queries) * len(vectors)
        queries, vectors = cast_to_exact_dtype(queries, vectors)
        return (queries @ vectors.T).clip(_NO_SCORE, _TOP_SCORE).astype(np.int64)


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    has_no_nulls = forall("vector", lambda component: component.isNotNull())
    typed_df = df.selectExpr(
        f"bigint({id_column}) AS {id_column}", "CAST(vector AS array<long>)"
    )
    return typed_df.where(col(id_column).isNotNull() & has_no_nulls)


def _split_query_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            yield batch.slice(start, _QUERIES_PER_BATCH)


@dataclass(frozen=True)
class PivotIndex:
    """A materialized table of vectors and their keys, and a directory with one entry per pivot.

    Each pivot's vectors are hash-partitioned by id into parts of about `block_vectors`, which
    bounds task memory even if a third of all vectors are identical. The queries routed to a pivot
    are hash-partitioned into groups of the same size, identified by `lane`.
    """

    entries: DataFrame
    directory: Broadcast
    block_vectors: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_vectors: int = SAMPLE_VECTORS,
        block_vectors: int = BLOCK_VECTORS,
    ) -> Self:
        """Index every row's `vector` under its `vec_id`.

        The pivots are fitted on at most `sample_vectors` rows, which affects only speed. Rows with
        a null id, vector or component are dropped. Short vectors are zero-padded, duplicate rows
        are indexed separately, and other columns are ignored.
        """
        valid_vectors = stage(_filter_valid_vectors(vectors, "vec_id"))
        count, dimensions = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        sample = (
            valid_vectors.orderBy(xxhash64("vec_id"))
            .limit(sample_vectors)
            .toArrow()["vector"]
        )
        num_pivots = min(math.isqrt(count) // 4 + 1, MAX_PIVOTS)
        pivots = _choose_pivots(as_matrix(sample, dimensions or 0), num_pivots)

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _split_query_batches(batches):
                rows = as_matrix(block["vector"], pivots.shape[1])
                distances = _distances(rows, pivots)
                columns = [
                    *block.columns,
                    distances.argmin(axis=1),
                    distances.min(axis=1),
                    _squared_norms(rows),
                ]
                yield pa.record_batch(
                    columns, ["vec_id", "vector", "pivot", "distance", "square"]
                )

        schema = f"{valid_vectors.schema.toDDL()}, pivot long, distance double, square double"
        entries = stage(
            valid_vectors.mapInArrow(assign_pivots, schema).sortWithinPartitions(
                "pivot", "distance"
            )
        )
        aggregates = F.count("*"), F.min("distance"), F.max("distance"), F.max("square")
        pivot_stats = np.array(
            sorted(entries.groupBy("pivot").agg(*aggregates).collect())
        ).reshape(-1, 5)
        pivot_ids, sizes = pivot_stats[:, :2].T.astype(np.int64)
        directory = {
            "numbers": pivot_ids,
            "sizes": sizes,
            "pivots": pivots[pivot_ids],
            "annuli": pivot_stats[:, 2:],
        }
        return cls(
            entries,
            vectors.sparkSession.sparkContext.broadcast(directory),
            block_vectors,
        )

    def search(
        self, queries: DataFrame, k: int, annulus_vectors: int = ANNULUS_VECTORS
    ) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top k matches.

        A query is a `query_id` and a `vector`, and the score is the inner product. The vector with
        the query's own id is excluded, and ties go to the smaller `vec_id`. Queries that share an
        id are deduplicated to the lexicographically smallest vector. Vectors of any length are
        supported, and the job fails only if a top-k score overflows 64 bits. The result is empty
        if there are no queries or no vectors.

        Each query first searches one part of its nearest pivot. The k-th score found there is a
        lower bound, and the query then probes only the pivots whose upper bound reaches it.
        """
        if not len(self.directory.value["numbers"]):
            queries = queries.limit(0)
        by_id = _filter_valid_vectors(queries, "query_id").groupBy("query_id")
        deduplicated = by_id.agg(F.min("vector").alias("vector"))
        routed_to_nearest = self._route(
            deduplicated.withColumn("floor", lit(_NO_SCORE)), nearest_only=True
        )
        initial_scores = self._visit(
            routed_to_nearest, k, annulus_vectors, every_part=False
        )
        kth_score = when(F.count("*") >= k, F.min("score")).alias("kth")
        with_kth_score = routed_to_nearest.join(
            initial_scores.groupBy("query_id").agg(kth_score), "query_id", "left"
        )
        with_min_score = with_kth_score.selectExpr(
            "query_id", "vector", "coalesce(kth, floor) AS floor"
        )
        scores = self._visit(
            self._route(with_min_score, nearest_only=False), k, annulus_vectors, True
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = scores.withColumn("rank", row_number().over(rank_window))
        checked_score = f"if(abs(score) < {_TOP_SCORE}, score, raise_error('a score exceeds 64 bits'))"
        top_k = ranked.where(col("rank") <= k)
        return top_k.selectExpr(
            "query_id", "rank", "vec_id", f"{checked_score} AS score"
        )

    def _route(self, queries: DataFrame, nearest_only: bool) -> DataFrame:
        """Add a `pivots` column listing the pivots that each query must probe."""
        directory = self.directory

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pivot_ids = directory.value["numbers"]
            pivots = directory.value["pivots"]
            for block in _split_query_batches(batches):
                rows = as_matrix(block["vector"], pivots.shape[1])
                if nearest_only:
                    selected = _distances(rows, pivots).argmin(axis=1, keepdims=True)
                else:
                    bounds = score_bounds(rows, pivots, directory.value["annuli"])
                    selected = bounds >= block["floor"].to_numpy()[:, None]
                probes = pa.array(
                    [pivot_ids[row] for row in selected], pa.list_(pa.int64())
                )
                yield block.append_column("pivots", probes)

        return stage(
            queries.mapInArrow(
                route_batches, f"{queries.schema.toDDL()}, pivots array<long>"
            )
        )

    def _visit(
        self, routed_queries: DataFrame, k: int, annulus_vectors: int, every_part: bool
    ) -> DataFrame:
        """Cogroup each pivot's query partitions with its vector partitions and search each pair."""
        directory = self.directory
        block_size = self.block_vectors
        probes = routed_queries.select(
            "query_id", "vector", "floor", explode("pivots").alias("pivot")
        )
        sizes = dict(
            zip(directory.value["numbers"].tolist(), directory.value["sizes"].tolist())
        )
        partition_counts = [
            (pivot, -(-sizes[pivot] // block_size), -(-num_queries // block_size))
            for pivot, num_queries in probes.groupBy("pivot").count().collect()
        ]
        # Safe to broadcast: one row per pivot, so at most `MAX_PIVOTS` rows.
        grid = broadcast(
            create_local_dataframe(
                routed_queries.sparkSession, partition_counts, _GRID_SCHEMA
            )
        )
        last_part = "parts - 1" if every_part else "0"
        partitioned = self.entries.join(grid, "pivot").selectExpr(
            "*", "pmod(hash(vec_id), parts) AS part"
        )
        replicated_vectors = partitioned.where(f"part <= {last_part}").selectExpr(
            "pivot",
            "part",
            "explode(sequence(0, lanes - 1)) AS lane",
            "vec_id",
            "vector",
        )
        replicated_queries = probes.join(grid, "pivot").selectExpr(
            *probes.columns,
            f"explode(sequence(0, {last_part})) AS part",
            "pmod(hash(query_id), lanes) AS lane",
        )

        def search_group(key: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
            hits = [np.zeros((3, 0), np.int64)]
            if len(vectors):
                pivot_index = np.searchsorted(
                    directory.value["numbers"], key[0].as_py()
                )
                pivot = directory.value["pivots"][pivot_index]
                members = vectors["vec_id"].to_numpy(), as_matrix(
                    vectors["vector"], len(pivot)
                )
                annuli = Annuli(*members, pivot, annulus_vectors)
                for batch in _split_query_batches(queries.to_batches()):
                    ids = batch["query_id"].to_numpy()
                    rows = as_matrix(batch["vector"], len(pivot))
                    hits.append(annuli.search(ids, rows, batch["floor"].to_numpy(), k))
            return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

        group_keys = "pivot", "part", "lane"
        cogrouped = replicated_vectors.groupBy(*group_keys).cogroup(
            replicated_queries.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(search_group, _SCORE_SCHEMA)
