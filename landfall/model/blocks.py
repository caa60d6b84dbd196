"""Training examples, serialized once into cached blocks that are aggregated in every epoch.

The loss is a sum over rows, so its gradient is the sum of the per-block gradients. Each task sums
its own blocks and the partial sums are combined by tree aggregation, so the number of vectors sent
to any one node does not grow with the data. Lost blocks are recomputed from the examples.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from landfall.model.inputs import AnyInputs, CondensedInputs, Inputs
from landfall.model.scoring import split_into_blocks
from landfall.model.wide import JoinedBlocks
from landfall.operators.sampling import FIT

# Maximum number of rows per task in an epoch.
MAX_TASK_ROWS = 2**19
# Below this row count, task startup overhead outweighs the computation.
MIN_TASK_ROWS = 5000
# Limits for each tree aggregation node: the number of partial sums, and their total element count.
FAN_IN = 128
FAN_IN_MAX_ELEMENTS = 2**24

_BLOCK_SCHEMA = "subset string, condensed boolean, arrays binary"
_SUM_SCHEMA = StructType(
    [StructField("part", LongType()), StructField("total", BinaryType())]
)


class Block(NamedTuple):
    """A batch of examples from a single subset."""

    subset: str
    inputs: AnyInputs
    labels: np.ndarray
    weights: np.ndarray


class View(NamedTuple):
    """A network's input settings: whether to use sample weights, and which features to select."""

    weighted: bool = True
    spans: tuple[range, ...] | None = None

    def of(self, block: Block) -> tuple[AnyInputs, np.ndarray, np.ndarray]:
        """Return the block's inputs, labels and sample weights with this view applied."""
        inputs = (
            block.inputs.narrowed(np.concatenate(self.spans))
            if self.spans
            else block.inputs
        )
        return (
            inputs,
            block.labels,
            block.weights if self.weighted else np.ones(len(block.labels)),
        )

    def count(self, num_features: int) -> int:
        """Count how many of the first `num_features` features are selected."""
        spans = self.spans or [range(num_features)]
        return sum(
            len(range(span.start, min(span.stop, num_features))) for span in spans
        )

    def narrowed(self, vectors_df: DataFrame) -> DataFrame:
        """Restrict the `features` column to the selected features, reindexed from 0."""
        if not self.spans:
            return vectors_df
        cases = (
            f"WHEN i >= {s.start} AND i < {s.stop} THEN i - {s.start - self.count(s.start)}"
            for s in self.spans
        )
        index_expr = f"CASE {' '.join(cases)} END"
        numeric_expr = (
            f"filter(features.numbers, (x, i) -> {index_expr} IS NOT NULL) AS numbers"
        )
        indicators_expr = f"array_compact(transform(features.indicators, i -> {index_expr})) AS indicators"
        return vectors_df.withColumn(
            "features", expr(f"struct({numeric_expr}, {indicators_expr})")
        )


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the tasks per epoch: one per core, adjusted to the per-task row limits, at least 2."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_TASK_ROWS)
    )
    return max(2, parallelism, math.ceil(rows / MAX_TASK_ROWS))


def _serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    inputs = Inputs.of(rows["features"]).condensed()
    labels = rows["label_index"].to_numpy().astype(np.int32)
    weights = rows["weight"].to_numpy().astype(np.float64)
    return pa.record_batch(
        {
            "subset": rows["subset"][:1],
            "condensed": [isinstance(inputs, CondensedInputs)],
            "arrays": [
                pickle.dumps([*inputs, labels, weights], pickle.HIGHEST_PROTOCOL)
            ],
        }
    )


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    for subset, is_condensed, arrays in zip(*batch.columns):
        *inputs, labels, weights = pickle.loads(arrays.as_buffer())
        inputs_cls = CondensedInputs if is_condensed.as_py() else Inputs
        yield Block(subset.as_py(), inputs_cls(*inputs), labels, weights)


def _sum_in_order(sums: list[tuple[int, bytes]]) -> np.ndarray:
    return np.sum([np.frombuffer(total) for _, total in sorted(sums)], axis=0)


def _sum_group(key: tuple, sums: pa.Table) -> pa.Table:
    total = _sum_in_order(
        list(zip(sums["part"].to_pylist(), sums["total"].to_pylist()))
    )
    return pa.table({"part": [key[0].as_py()], "total": [total.tobytes()]})


class ExampleBlocks:
    """Blocks of examples (`id`, `subset`, `features`, `label_index`, `weight`) for aggregation.

    Use as a context manager to persist and unpersist the blocks. Rows are partitioned by `id` and
    sorted by features and `id`, so each block holds similar rows, duplicates share one forward
    pass, and sums do not depend on the input order.
    """

    def __init__(self, examples: DataFrame, fan_in: int = FAN_IN):
        num_rows, self.fit_labels = examples.selectExpr(
            "count(*)", f"collect_set(if(subset = '{FIT}', label_index, NULL))"
        ).first()
        self._examples, self.fan_in = examples, fan_in
        self._joined: dict[tuple[str, View], JoinedBlocks] = {}
        self.tasks = task_count(examples.sparkSession, num_rows)

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for subset in batch["subset"].unique():
                    rows = batch.filter(pc.equal(batch["subset"], subset))
                    run_starts = np.flatnonzero(
                        Inputs.of(rows["features"]).run_starts()
                    )
                    yield from map(
                        _serialize_block, split_into_blocks(rows, run_starts)
                    )

        self._ordered = (
            examples.repartition(self.tasks, "id")
            .sortWithinPartitions(
                "subset", "features.indicators", "features.numbers", "id"
            )
            .select("subset", "features", "label_index", "weight")
        )
        self._blocks = self._ordered.mapInArrow(serialize_partition, _BLOCK_SCHEMA)
        self._fit_blocks = self._blocks.where(f"subset = '{FIT}'")

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()
        while self._joined:
            self._joined.popitem()[1].release()

    @cached_property
    def digest(self) -> int | None:
        """An order-independent content hash of the examples. Requires a full scan."""
        hash_expr = "bit_xor(xxhash64(id, subset, features, label_index, weight))"
        return self._examples.selectExpr(hash_expr).first()[0]

    def joined(self, subset: str, view: View) -> JoinedBlocks:
        """Return a subset as `JoinedBlocks` for a wide network, materializing it on first use."""
        if (subset, view) not in self._joined:
            subset_df = view.narrowed(self._ordered.where(col("subset") == subset))
            view_df = (
                subset_df if view.weighted else subset_df.withColumn("weight", lit(1.0))
            )
            self._joined[subset, view] = JoinedBlocks.of(view_df)
        return self._joined[subset, view]

    def total(
        self,
        accumulate: Callable[[Block, np.ndarray], None],
        size: int,
        fit_only: bool = False,
    ) -> np.ndarray:
        """Tree-aggregate all blocks, or only the fit subset, into a vector of length `size`.

        `accumulate` adds each block's contribution to a zero-initialized vector in place.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for block in _deserialize_blocks(batch):
                    accumulate(block, total)
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch({"part": [partition_id], "total": [total.tobytes()]})

        blocks_df = self._fit_blocks if fit_only else self._blocks
        partials_df = blocks_df.mapInArrow(sum_partition, _SUM_SCHEMA)
        num_partials = self.tasks
        fan_in = max(2, min(self.fan_in, FAN_IN_MAX_ELEMENTS // size))
        while num_partials > fan_in:
            group_key = expr(f"part div {fan_in} AS parent")
            partials_df = partials_df.groupBy(group_key).applyInArrow(
                _sum_group, _SUM_SCHEMA
            )
            num_partials = math.ceil(num_partials / fan_in)
        partial_sums = partials_df.collect()
        return _sum_in_order(partial_sums) if partial_sums else np.zeros(size)
