from collections import Counter

import numpy as np
import pytest

from landfall.llm import jobs
from landfall.llm.clustering import Bounds, Centroids, Clustering, load_centroids
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe
from tests.llm.corpora import load_sample_vectors, sha256_hex, with_clashing_columns
from tests.support import collect_sorted_tuples


def reference_k_means(
    rows: list[tuple], k: int, iterations: int, seed: int
) -> tuple[list, list]:
    """Run brute-force k-means using exact Python integer arithmetic."""

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        squared_distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return squared_distances.index(min(squared_distances)), min(squared_distances)

    candidates = sorted(
        ("z" if vec_id is None else sha256_hex(f"{seed}:{vec_id}"), v)
        for vec_id, v in rows
    )
    centroids = [vector for _, vector in candidates[:k]]
    for _ in range(iterations):
        labels = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(rows, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ]


def fit(
    spark, rows: list[tuple], k: int, dimensions: int, iterations: int
) -> Clustering:
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id long, vector array<long>"
    ).repartition(3)
    return Clustering.fit(
        with_clashing_columns(vectors_df), k, dimensions, iterations, seed=1
    )


def assert_matches_reference(
    actual: Clustering, rows: list[tuple], k: int, iterations: int
) -> None:
    centroids, assignments = reference_k_means(rows, k, iterations, seed=1)
    assert actual.centroids.tolist() == centroids
    assert Counter(collect_sorted_tuples(actual.assignments)) == Counter(assignments)


def test_matches_reference_with_ties_duplicates_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-40, 40, (5, 3)).repeat(60, axis=0) + rng.integers(
        -3, 4, (300, 3)
    )
    rows = list(enumerate([*vectors.tolist(), *[[7, -7, 7]] * 150]))
    rows += [*rows[:3], (None, [1, 2, 3]), (-5, [0, 0, 0])]
    invalid_rows = [
        (900, None),
        (901, [1, None, 1]),
        (902, [1, 2]),
        (903, [1, 2, 3, 4]),
        (904, []),
    ]
    assert_matches_reference(
        fit(spark, rows + invalid_rows, 7, 3, iterations=5), rows, 7, 5
    )


def test_large_components_stay_exact_and_distance_overflow_raises(spark):
    rows = list(
        enumerate(
            [sign * 2**62 + offset, offset] for sign in (1, -1) for offset in range(5)
        )
    )
    assert_matches_reference(fit(spark, rows, 6, 2, iterations=2), rows, 6, 2)
    with pytest.raises(Exception, match="too large"):
        fit(spark, rows, 1, 2, iterations=0)


@pytest.mark.parametrize(
    "rows", [[], [(1, [4, 2])], [(1, [4, 2]), (2, [4, 2])]], ids=len
)
def test_fewer_vectors_than_clusters(spark, rows):
    actual = fit(spark, rows, 8, 2, iterations=3)
    assert_matches_reference(actual, rows, 8, 3)
    assert [row[2] for row in collect_sorted_tuples(actual.clusters())] == [
        len(rows),
        0,
    ][: len(rows)]


def test_saved_centroids_resume_training_and_assign_new_vectors(spark):
    rows = list(
        enumerate(np.random.default_rng(3).integers(-99, 99, (200, 2)).tolist())
    )
    new_rows = [(1, [500, 0]), (1, [500, 0]), (None, [0, -9])]
    store = Store(spark)
    fit(spark, rows, 4, 2, iterations=1).save(store)
    store.commit()
    centroids = load_centroids(Store(spark, store.location))

    def refine(input_rows: list[tuple], iterations: int) -> Clustering:
        vectors_df = create_local_dataframe(
            spark, input_rows, "vec_id long, vector array<long>"
        )
        return Clustering.refine(vectors_df, centroids, iterations)

    assert_matches_reference(refine(rows, 2), rows, 4, 3)
    actual = refine([*new_rows, (2, None), (3, [1])], 0)
    squared_distances = [
        (vec_id, np.square(centroids - vector).sum(axis=1))
        for vec_id, vector in new_rows
    ]
    assert (actual.centroids == centroids).all()
    assert Counter(collect_sorted_tuples(actual.assignments)) == Counter(
        (vec_id, distances.argmin(), distances.min())
        for vec_id, distances in squared_distances
    )
    assert [row.size for row in refine([], 1).clusters().collect()] == [0] * 4


def test_oscillating_centroids_do_not_trigger_rescan():
    vectors = np.array([[1], [99]])
    initial_centroids = np.array([[0], [100]])
    history, bounds = [], Bounds.unknown(2)
    # Cumulative movement is 570, but no centroid's net displacement ever exceeds 30.
    for shift in [0, 30] * 10:
        history.append(initial_centroids + shift)
        bounds = bounds.renewed(vectors, Centroids.after(history))
    assert bounds.cluster.tolist() == [0, 1]
    assert not bounds.lower_at.any() and not bounds.upper_at.any()


def test_bounds_track_nearest_centroid_during_random_walk():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-30, 30, (2000, 2))
    history = [rng.integers(-30, 30, (6, 2))]
    bounds, rescans = Bounds.unknown(2000), 0
    for iteration in range(40):
        bounds = bounds.renewed(vectors, Centroids.after(history))
        squared_distances = np.square(vectors[:, None] - history[-1]).sum(axis=2)
        assert (bounds.cluster == squared_distances.argmin(axis=1)).all()
        rescans += (bounds.lower_at == iteration).sum()
        history.append(history[-1] + rng.integers(-1, 2, (6, 2)))
    assert rescans < 0.3 * 40 * 2000


def test_sample_matches_reference_k_means(spark, sample):
    centroids, assignments = reference_k_means(
        load_sample_vectors(sample, 1024), 8, 10, seed=3
    )
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    assert collect_sorted_tuples(jobs.cluster_embeddings(spark, sample)) == sorted(
        (
            vec_id,
            cluster,
            distance,
            inertia[cluster],
            inertia.total(),
            sha256_hex(centroids[cluster]),
        )
        for vec_id, cluster, distance in assignments
    )
