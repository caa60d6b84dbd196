"""Batch inference over a DataFrame of feature vectors."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from landfall.model.inputs import Inputs, as_lists
from landfall.model.wide import AnyNetwork, JoinedBlock, JoinedBlocks, WideNetwork

# Sized so that a block's activations fit in the CPU cache.
BLOCK_ROWS = 512


def split_into_blocks(
    batch: pa.RecordBatch, run_starts: Sequence[int] | None = None
) -> Iterator[pa.RecordBatch]:
    """Split a record batch into blocks of up to `BLOCK_ROWS` rows, one per forward pass.

    If `run_starts` gives the offset of each run of identical rows, each run counts as one row.
    """
    starts = (range(len(batch)) if run_starts is None else run_starts)[::BLOCK_ROWS]
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def with_probabilities(
    features_df: DataFrame, network: AnyNetwork, keep_cols: Sequence[str]
) -> DataFrame:
    """Score each row's `features` and return `keep_cols` plus the predicted `probabilities`.

    An in-memory network is sent to the executors, while a wide network is joined to the rows.
    Both paths give bit-identical results.
    """
    keep_cols = list(keep_cols)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(batch):
                probs = network.probabilities(Inputs.of(block["features"]))
                yield block.select(keep_cols).append_column(
                    "probabilities", as_lists(probs)
                )

    def score_joined_block(block: JoinedBlock) -> pa.Table:
        probs = block.network.probabilities(block.inputs)
        return block.rows.select(keep_cols).append_column(
            "probabilities", as_lists(probs)
        )

    keep_fields = [features_df.schema[column] for column in keep_cols]
    input_df = features_df.select(*keep_cols, "features")
    schema = StructType(
        [*keep_fields, StructField("probabilities", ArrayType(DoubleType()))]
    )
    if isinstance(network, WideNetwork):
        return JoinedBlocks.of(input_df).map(network, score_joined_block, schema)
    return input_df.mapInArrow(score_batches, schema)
