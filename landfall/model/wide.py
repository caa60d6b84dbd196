"""A distributed network for input layers too large to hold on a single node.

Nearly all weights connect a categorical level to the first layer. They are stored in a table with
one row per level. Examples are grouped into blocks, and each block is joined to the distinct levels
it uses, so even a level present in a third of all rows does not become a hot key. Each block then
runs a small in-memory network, and its gradients are aggregated by level to update the table.

Every step reads and writes materialized tables, so losing an executor only costs the current step.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import StructType

from landfall import limits
from landfall.model.adam import AdamStep
from landfall.model.inputs import Inputs, as_lists
from landfall.model.network import INIT_CHUNK_SIZE, Network, init_weight_chunk
from landfall.sources.scratch import materialize, release

# Per-level training state. Each column is an array with one value per first-layer unit.
LEVEL_STATE_COLUMNS = ("weights", "gradient_mean", "gradient_square")
JOINED_BLOCK_ROWS = 4096

# Training holds several network-sized arrays, so a network may use only part of the broadcast limit.
_BROADCAST_FRACTION = 0.25
_INIT_CHUNKS_PER_TASK = 16


def is_wide(spark: SparkSession, sizes: Sequence[int]) -> bool:
    """Return whether the first layer is too large to broadcast."""
    return 8 * sizes[0] * sizes[1] > _BROADCAST_FRACTION * limits.broadcast_bytes(spark)


def _as_matrix(lists: pa.Array | pa.ChunkedArray, units: int) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows. A null list becomes a row of zeros."""
    matrix = np.zeros((len(lists), units))
    matrix[np.asarray(pc.is_valid(lists))] = (
        pc.list_flatten(lists).to_numpy().reshape(-1, units)
    )
    return matrix


@dataclass(frozen=True, eq=False)
class WideNetwork:
    """A network split into an in-memory core and a distributed table of per-level weights.

    `parameters` describes the core, which has only the first `numbers` inputs. `levels` is a
    materialized table with the first-layer `weights` of every remaining `position`.
    """

    sizes: tuple[int, ...]
    numbers: int
    parameters: np.ndarray
    levels: DataFrame

    @classmethod
    def random(
        cls, spark: SparkSession, sizes: tuple[int, ...], numbers: int, seed: int
    ) -> Self:
        """Generate the same weights as `Network.random`, in parallel on the executors."""

        def generate_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                weights = init_weight_chunk(sizes, seed, start)
                positions = np.arange(start, start + len(weights), dtype=np.int32)
                yield pa.record_batch(
                    {"position": positions, "weights": as_lists(weights)}
                )

        num_partitions = math.ceil(sizes[0] / (INIT_CHUNK_SIZE * _INIT_CHUNKS_PER_TASK))
        chunk_starts = spark.range(0, sizes[0], INIT_CHUNK_SIZE, num_partitions)
        weights_df = chunk_starts.mapInArrow(
            generate_weights, "position int, weights array<double>"
        )
        prefix_network = Network.random(
            (min(sizes[0], numbers + INIT_CHUNK_SIZE), *sizes[1:]), seed
        )
        core = prefix_network.with_inputs(prefix_network.input_weights[:numbers])
        levels = materialize(weights_df.where(f"position >= {numbers}"))
        return cls(sizes, numbers, core.parameters, levels)

    @property
    def core(self) -> Network:
        """The in-memory part of the network."""
        return Network((self.numbers, *self.sizes[1:]), self.parameters)

    def redrawn(self, seed: int) -> Self:
        """Return a network with the same layer sizes, reinitialized from `seed`."""
        return self.random(self.levels.sparkSession, self.sizes, self.numbers, seed)

    def digest(self) -> str:
        """Return a hash of the core parameters and the per-level weights."""
        (levels_hash,) = self.levels.selectExpr(
            "bit_xor(xxhash64(position, weights))"
        ).first()
        return f"{self.core.digest()}:{levels_hash}"


type AnyNetwork = Network | WideNetwork


def init_network(
    spark: SparkSession, sizes: tuple[int, ...], numbers: int, seed: int
) -> AnyNetwork:
    """Randomly initialize a wide or in-memory network, depending on its size.

    `numbers` is the count of numeric features at the start of each vector.
    """
    if is_wide(spark, sizes):
        return WideNetwork.random(spark, sizes, numbers, seed)
    return Network.random(sizes, seed)


class JoinedBlock(NamedTuple):
    """A block of rows, with `inputs` and `network` limited to numeric features and its `levels`."""

    rows: pa.Table
    inputs: Inputs
    network: Network
    levels: np.ndarray

    def examples(self) -> tuple[Inputs, np.ndarray, np.ndarray]:
        """Return the inputs, labels and sample weights. The rows must be labelled."""
        return (
            self.inputs,
            self.rows["label_index"].to_numpy(),
            self.rows["weight"].to_numpy(),
        )


@dataclass(frozen=True)
class JoinedBlocks:
    """Materialized tables of `features` rows by block and of the levels each block uses."""

    rows: DataFrame
    needs: DataFrame

    @classmethod
    def of(cls, features_df: DataFrame) -> Self:
        """Split each partition of `features_df` into blocks."""
        block_id = expr(f"monotonically_increasing_id() div {JOINED_BLOCK_ROWS}")
        rows = materialize(features_df.withColumn("_block", block_id))
        block_levels = rows.select(
            "_block", explode("features.indicators").alias("position")
        )
        return cls(rows, materialize(block_levels.distinct()))

    def release(self) -> None:
        """Delete both materialized tables."""
        release(self.rows, self.needs)

    def map(
        self,
        network: WideNetwork,
        func: Callable[[JoinedBlock], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Join each block to its level weights, apply `func` and return the combined output."""
        core, units = network.core, network.sizes[1]

        def process_block(rows: pa.Table, level_weights: pa.Table) -> pa.Table:
            level_weights = level_weights.sort_by("position")
            levels = level_weights["position"].to_numpy()
            weights = _as_matrix(level_weights["weights"], units)
            block_network = core.with_inputs(np.vstack([core.input_weights, weights]))
            inputs = Inputs.of(rows["features"].combine_chunks())
            positions = np.concatenate([np.arange(core.sizes[0]), levels])
            return func(
                JoinedBlock(rows, inputs.narrowed(positions), block_network, levels)
            )

        # Mostly-zero weights look small on disk, so hint a shuffle join to prevent a broadcast.
        weights_df = network.levels.select("position", "weights")
        weights_by_block = weights_df.join(
            self.needs.hint("shuffle_hash"), "position"
        ).groupBy("_block")
        return (
            self.rows.groupBy("_block")
            .cogroup(weights_by_block)
            .applyInArrow(process_block, schema)
        )

    def gradient(
        self, network: WideNetwork
    ) -> tuple[np.ndarray, np.ndarray, DataFrame]:
        """Return the core gradient, active row counts per label and per-level gradients (`slopes`).

        The first two are packed into rows with negative positions, so a single aggregation
        computes all three.
        """
        num_numeric, units = network.core.sizes[:2]
        ends = np.cumsum([network.parameters.size, network.sizes[-1]])

        def compute_block_gradient(block: JoinedBlock) -> pa.Table:
            grad = Network.zeros(block.network.sizes)
            active_counts = block.network.add_gradient(
                *block.examples(), grad.parameters
            )
            core_grad = grad.with_inputs(grad.input_weights[:num_numeric]).parameters
            packed = np.pad(
                np.append(core_grad, active_counts), (0, -ends[-1] % units)
            ).reshape(-1, units)
            positions = np.append(np.arange(-len(packed), 0), block.levels).astype(
                np.int32
            )
            values = np.vstack([packed, grad.input_weights[num_numeric:]])
            return pa.table({"position": positions, "slopes": as_lists(values)})

        partials_df = self.map(
            network, compute_block_gradient, "position int, slopes array<double>"
        )
        sum_sql = ", ".join(f"sum(slopes[{unit}])" for unit in range(units))
        gradients_df = materialize(
            partials_df.groupBy("position").agg(expr(f"array({sum_sql}) AS slopes"))
        )
        packed_rows = gradients_df.where("position < 0").toArrow().sort_by("position")
        packed = (
            _as_matrix(packed_rows["slopes"], units).ravel()
            if len(packed_rows)
            else np.zeros(ends[-1])
        )
        return *np.split(packed, ends)[:2], gradients_df


def update_levels(
    network: WideNetwork, gradients_df: DataFrame, adam_step: AdamStep
) -> DataFrame:
    """Apply one Adam update to the levels and materialize them. Unused levels have gradient 0."""
    units = network.sizes[1]

    def apply_update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            updated = adam_step.apply(
                *(_as_matrix(batch[c], units) for c in (*LEVEL_STATE_COLUMNS, "slopes"))
            )
            columns = dict(zip(LEVEL_STATE_COLUMNS, map(as_lists, updated)))
            yield pa.record_batch({"position": batch["position"], **columns})

    missing_cols = set(LEVEL_STATE_COLUMNS) - set(network.levels.columns)
    state_df = network.levels.withColumns(
        dict.fromkeys(missing_cols, lit(None).cast("array<double>"))
    )
    schema = ", ".join(
        ["position int", *(f"{column} array<double>" for column in LEVEL_STATE_COLUMNS)]
    )
    return materialize(
        state_df.join(gradients_df.hint("merge"), "position", "left").mapInArrow(
            apply_update, schema
        )
    )
