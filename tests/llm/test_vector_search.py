import math
import operator

import numpy as np
import pytest

from landfall.llm import jobs, jobs_sql
from landfall.llm.vector_search import Annuli, PivotIndex, score_bounds
from landfall.llm.vectors import quantize
from landfall.sources.tables import create_local_dataframe
from tests.llm.corpora import run_corpus_sql, with_clashing_columns
from tests.support import collect_sorted_tuples


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(map(operator.mul, query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def search(spark, queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    vectors_df = with_clashing_columns(
        create_local_dataframe(spark, vectors, "vec_id long, vector array<long>")
    )
    index = PivotIndex.build(vectors_df, sample_vectors=100, block_vectors=40)
    queries_df = create_local_dataframe(
        spark, queries, "query_id long, vector array<long>"
    )
    return collect_sorted_tuples(index.search(queries_df, k, annulus_vectors=8))


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-50, 50, (6, 4))
    clustered = centroids.repeat(60, axis=0) + rng.integers(-4, 5, (360, 4))
    edge_cases = [
        [0, 0, 0, 0],
        [],
        [7],
        [1, 2, 3, 4, 5],
        [2**30 + 1, -3, 0, 1],
        [2**30 + 3, 1, 1, 1],
    ]
    vectors = list(
        enumerate([*clustered.tolist(), *[[9, 9, -9, 40]] * 150, *edge_cases])
    )
    vectors += vectors[:3]
    queries = vectors[:510:7] + vectors[510:516]
    invalid_rows = [(900, None), (901, [1, None, 1, 1]), (None, [99, 99, 99, 99])]
    actual = search(
        spark, queries + queries[:2] + invalid_rows, vectors + invalid_rows, k=5
    )
    assert actual == brute_force_top_k(queries, vectors, 5)


def test_handles_fewer_than_k_or_no_vectors(spark):
    vectors = [(1, [1, 0]), (2, [-1, 0])]
    assert search(spark, vectors, vectors, k=5) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert search(spark, vectors, [], k=5) == []


def test_score_upper_bounds_hold_and_allow_early_termination():
    angles = np.random.default_rng(2).uniform(0, 2 * math.pi, 4000)
    vectors = (10**6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    annuli = Annuli(np.arange(4000), vectors, np.array([1e6, 0]), size=50)
    max_scores = (vectors[:20] @ annuli.vectors.T).reshape(20, -1, 50).max(axis=2)
    assert (
        score_bounds(vectors[:20], annuli.pivot[None], annuli.annuli) >= max_scores
    ).all()

    hits = annuli.search(np.arange(20), vectors[:20], np.full(20, -(2**62)), k=3)
    rows = list(enumerate(vectors.tolist()))
    assert hits.T.tolist() == [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_top_k(rows[:20], rows, 3)
    ]
    assert annuli.scored < 0.1 * 20 * 4000


def test_large_norm_vectors_raise_only_when_top_k_score_overflows(spark):
    large_value = 64 * 40_000_000
    vectors = list(enumerate([[64, 0], [large_value, 0], [32, 32], [0, large_value]]))
    assert search(spark, vectors[:2], vectors, k=5) == brute_force_top_k(
        vectors[:2], vectors, 5
    )
    vectors += [(4, [-(2**62), 0]), (5, [2**40, 2**40]), (6, [2**40, 1 - 2**40])]
    assert search(spark, vectors[5:], vectors[4:], k=1) == [
        (5, 1, 6, 2**40),
        (6, 1, 5, 2**40),
    ]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        search(spark, vectors[5:], vectors[4:], k=2)


def test_quantize_rounds_down_and_returns_null_only_for_null_or_non_finite_values(
    spark,
):
    def run_quantize(*embeddings: list | None) -> list:
        embeddings_df = create_local_dataframe(
            spark, enumerate(embeddings), "vec_id long, embedding array<float>"
        )
        return [
            vector
            for _, vector in collect_sorted_tuples(
                embeddings_df.select("vec_id", quantize("embedding", 64))
            )
        ]

    actual = run_quantize(
        [0.5, -0.001], [2.0**50], [1.0, None], [math.nan], [math.inf], None
    )
    assert actual == [[32, -1], [2**56], *[None] * 4]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        run_quantize([1e30])


def test_sample_matches_reference_sql(spark, sample):
    expected = run_corpus_sql(jobs_sql.NEAREST_EMBEDDINGS, sample, "embeddings")
    assert collect_sorted_tuples(
        jobs.nearest_embeddings(spark, sample)
    ) == collect_sorted_tuples(spark.createDataFrame(expected))
