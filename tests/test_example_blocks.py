"""Tests that cached blocks group similar rows to reduce reads and multiplications per epoch."""

import numpy as np
import pytest

from landfall.model.blocks import ExampleBlocks
from landfall.model.inputs import Inputs
from landfall.model.network import Network


def test_block_stores_only_non_constant_features(spark):
    features = "struct(array(id / 8000, 0.5D) AS numbers, array(int(2 + id % 8)) AS indicators)"
    examples_df = spark.range(8000).selectExpr(
        "id",
        "'fit' AS subset",
        "0 AS label_index",
        "1D AS weight",
        f"{features} AS features",
    )

    def accumulate(block, acc):
        acc += len(block.labels), block.inputs.for_products(10).numbers.size

    with ExampleBlocks(examples_df) as blocks:
        row_count, value_count = blocks.total(accumulate, 2)
    assert row_count == 8000 and value_count <= 4 * row_count


def test_duplicate_vectors_share_one_forward_pass_regardless_of_label(
    spark, monkeypatch
):
    monkeypatch.setattr("landfall.model.scoring.BLOCK_ROWS", 4)
    features = (
        "struct(array(id % 5 / 4) AS numbers, array(int(1 + id % 2)) AS indicators)"
    )
    targets = "int(id % 3) AS label_index", "double(1 + id % 7) AS weight"
    examples_df = spark.range(900).selectExpr(
        "id", "'fit' subset", *targets, f"{features} features"
    )
    ids = np.arange(900)
    network = Network.random((3, 4, 3), seed=1)
    full_batch = (
        Inputs((ids % 5 / 4)[:, None], (1 + ids % 2)[:, None]),
        ids % 3,
        1.0 + ids % 7,
    )
    # The last label's probability is below the clipping floor, so only some rows of each
    # vector contribute to the gradient.
    network.layers()[-1][0, -1] = -50

    def compute_totals(*batch):
        gradient = np.zeros_like(network.parameters)
        contributing_counts = network.add_gradient(*batch, gradient)
        return [*contributing_counts, *gradient, *network.tally(*batch)]

    def accumulate(block, acc):
        acc += [
            1,
            block.inputs.for_products(3).numbers.shape[1],
            *compute_totals(*block[1:]),
        ]

    expected = compute_totals(*full_batch)
    with ExampleBlocks(examples_df) as blocks:
        block_count, vector_count, *actual = blocks.total(accumulate, 2 + len(expected))
    assert actual[:3] == [300, 300, 0] and actual == pytest.approx(expected, rel=1e-10)
    assert vector_count == 10 * blocks.tasks and block_count == 3 * blocks.tasks
