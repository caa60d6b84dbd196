import math

import numpy as np
import pytest

from landfall.llm import block_rows, jobs
from landfall.llm.block_rows import BlockRows
from landfall.llm.whitening import Whitening, whiten, apply_whitening
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe, table_path
from tests.llm.corpora import load_sample_vectors, with_clashing_columns
from tests.support import collect_sorted_tuples


def reference_svd_whitening(
    vectors: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened rows and explained variance ratios via SVD, without a covariance matrix."""
    u, s, vt = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)
    signs = [np.sign(max(direction, key=abs)) for direction in vt]
    whitened = u * signs * math.sqrt(len(vectors))
    variance_ratios = s**2 / (s**2).sum()
    return whitened[:, :components], variance_ratios[:components]


def create_vectors_df(spark, vectors: list):
    rows = [(index, index % 3 or None, vector) for index, vector in enumerate(vectors)]
    df = create_local_dataframe(
        spark, rows, "number int, vec_id long, vector array<double>"
    )
    return with_clashing_columns(df.repartition(3))


def test_multiple_blocks_and_panels_match_local_svd(spark):
    rng = np.random.default_rng(1)
    correlated = rng.normal(size=(150, 5)) @ rng.normal(size=(5, 5)) + 10
    vectors = np.vstack([correlated, correlated[[0] * 75], [[1, 2, 0, 0, 0], [0] * 5]])
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf] * 9]
    df = create_vectors_df(
        spark, [*vectors[:-2].tolist(), [1.0, 2.0], [], *invalid_vectors]
    )
    result = whiten(df, components=4, block_values=60, panel_blocks=11)

    whitened_df, (expected, variance_ratios) = result.rows(), reference_svd_whitening(
        vectors, 4
    )
    assert whitened_df.columns == [*df.columns, "whitened"]
    assert [
        row[:-1] for row in collect_sorted_tuples(whitened_df)
    ] == collect_sorted_tuples(df.where(f"number < {len(vectors)}"))
    assert np.array(
        [row[-1] for row in collect_sorted_tuples(whitened_df)]
    ) == pytest.approx(expected, abs=1e-9)
    assert result.whitening.explained == pytest.approx(variance_ratios)
    assert result.identity_error() < 1e-10

    new_result = result.whitening.apply(
        BlockRows.of(create_vectors_df(spark, vectors[7:8].tolist()))
    )
    assert new_result.table.first().vector == pytest.approx(expected[7])


def test_saved_whitening_transforms_new_vectors_and_detects_drift(spark):
    vectors = np.random.default_rng(2).normal(5, [1, 2, 3], (60, 3))
    store = Store(spark)
    Whitening.fit(BlockRows.of(create_vectors_df(spark, vectors.tolist())), 2).save(
        store
    )
    store.commit()
    whitening = Whitening.load(Store(spark, store.location))
    expected, variance_ratios = reference_svd_whitening(vectors, 2)
    assert whitening.explained == pytest.approx(variance_ratios)

    scaled_vectors = (2 * vectors - vectors.mean(axis=0)).tolist()
    result = apply_whitening(
        create_vectors_df(spark, [*scaled_vectors, None]), whitening
    )
    assert np.array(
        [row[-1] for row in collect_sorted_tuples(result.rows())]
    ) == pytest.approx(2 * expected)
    assert result.identity_error() == pytest.approx(3)

    padded_result = (
        apply_whitening(create_vectors_df(spark, [[1.0]]), whitening).rows().first()[-1]
    )
    assert padded_result == pytest.approx(
        ([1, 0, 0] - whitening.mean) @ whitening.matrix
    )
    assert apply_whitening(create_vectors_df(spark, []), whitening).rows().isEmpty()
    with pytest.raises(ValueError, match="for 3 components, not 4"):
        apply_whitening(create_vectors_df(spark, [[1.0] * 4]), whitening)


def test_projection_and_covariance_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(block_rows, "_BLOCKS_PER_TASK", 1)
    matrix = BlockRows.of(create_vectors_df(spark, [[1.0, 2.0]] * 160), block_values=20)
    projected_df = matrix.times(np.zeros(2), np.eye(2)).table
    rows_per_file = projected_df.groupBy("_metadata.file_name").count().collect()
    assert [count for _, count in rows_per_file] == [10] * 16

    sc = spark.sparkContext
    sc.setJobGroup("scatter", "")
    assert matrix.covariance(np.zeros(2)).tolist() == [[1, 2], [2, 4]]
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = sorted(
        tracker.getJobInfo(max(tracker.getJobIdsForGroup("scatter"))).stageIds
    )
    assert tracker.getStageInfo(stage_ids[-2]).numTasks == 16


def test_matrix_products_clean_up_shuffle_data(spark):
    def get_shuffle_ids() -> set[str]:
        tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
        return set(tracker.shuffleStatuses().keySet().mkString(" ").split())

    matrix = BlockRows.of(create_vectors_df(spark, [[1.0, 2.0]] * 40), block_values=20)
    initial_shuffle_ids = get_shuffle_ids()
    matrix.covariance(np.zeros(2))
    projected_df = matrix.times(np.zeros(2), np.eye(2)).table
    assert get_shuffle_ids() <= initial_shuffle_ids
    assert [row.vector for row in projected_df.collect()] == [[1, 2]] * 40


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([[], None], [[]]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1e9, 0.0, 5.0], [1e9 + 4, 2.0, 5.0]], [[-1], [1]]),
    ],
    ids=["no rows", "no width", "equal rows", "on a line far from zero"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    result = whiten(create_vectors_df(spark, vectors), components=2)
    assert [row[-1] for row in collect_sorted_tuples(result.rows())] == list(
        map(pytest.approx, expected)
    )
    assert result.identity_error() < 1e-10


@pytest.mark.parametrize("job", [jobs.whiten_embeddings, jobs.cluster_embeddings])
def test_jobs_return_no_rows_without_valid_embeddings(spark, tmp_path, job):
    df = create_local_dataframe(
        spark, [(1, None), (2, [math.nan])], "vec_id long, embedding array<float>"
    )
    df.write.parquet(table_path(str(tmp_path), "embeddings"))
    assert job(spark, str(tmp_path)).collect() == []


def test_sample_matches_local_svd(spark, sample):
    keys, vectors = zip(*sorted(load_sample_vectors(sample, 64)))
    x, n = np.array(vectors) + 10**6, len(keys)
    whitened, variance_ratios = reference_svd_whitening(x, 32)
    deviations = np.square(n * x - x.sum(axis=0)).sum(axis=1).tolist()

    actual = collect_sorted_tuples(jobs.whiten_embeddings(spark, sample))
    assert [row[:4] for row in actual] == [
        (key, component, n, deviation)
        for key, deviation in zip(keys, deviations)
        for component in range(1, 33)
    ]
    values, explained, errors = np.array([row[4:] for row in actual]).T
    assert values == pytest.approx(whitened.ravel(), abs=1e-8)
    assert explained == pytest.approx(np.tile(variance_ratios, n))
    assert len(set(errors)) == 1 and errors[0] < 1e-10
