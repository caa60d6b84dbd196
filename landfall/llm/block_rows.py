"""Represent a table of vectors as MLlib block matrices laid out for parallel multiplication.

MLlib assigns each task a rectangle of result blocks. A scatter matrix is a single block, so its sum
over the rows is split across tasks instead. Multiplying the rows by a small matrix would produce a
single column of blocks, so the blocks are rearranged into a square grid and multiplied by a
block-diagonal matrix with one copy of the small matrix per block column (lane).

MLlib also collects the coordinates of all blocks in one place, so rows are processed in panels with
a bounded number of blocks. Blocks are built from a materialized table and recomputed if lost.
Executor disks hold the shuffle files of only one product of one panel at a time.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.frames import stage
from landfall.llm.vectors import as_matrix, is_finite
from landfall.sources.scratch import release
from landfall.sources.tables import create_local_dataframe

BLOCK_VALUES = 2**17
PANEL_BLOCKS = 2**16

_BLOCKS_PER_TASK = 32
_DENSE = 1
# Number of low bits in a monotonically increasing id that hold the row's position in its partition.
_PLACE_BITS = 33
_BLOCK_SCHEMA = StructType().add(
    "at", StructType().add("row", "long").add("column", "long")
)
_BLOCK_SCHEMA.add("matrix", MatrixUDT())


def _block(row: int, column: int, values: np.ndarray) -> pa.Table:
    shape = dict(zip(("numRows", "numCols"), values.shape))
    matrix = {"type": _DENSE, **shape, "values": values.ravel(), "isTransposed": True}
    return pa.table(
        {"at": [(row, column)], "matrix": [matrix]}, to_arrow_schema(_BLOCK_SCHEMA)
    )


def _values(matrix: pa.StructScalar) -> np.ndarray:
    shape = matrix["numRows"].as_py(), matrix["numCols"].as_py()
    order = "C" if matrix["isTransposed"].as_py() else "F"
    return matrix["values"].values.to_numpy().reshape(shape, order=order)


# The Python `BlockMatrix` API uses RDDs, which it converts to and from DataFrames element by element,
# and it cannot split a product's inner dimension. The next four functions call the JVM API directly.


def _to_block_matrix(
    blocks_df: DataFrame, block_shape: tuple[int, ...], shape: tuple[int, ...]
) -> BlockMatrix:
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", blocks_df, *block_shape, *shape),
        *block_shape,
    )


def _to_dataframe(matrix: BlockMatrix) -> DataFrame:
    blocks_df = callMLlibFunc(
        "getMatrixBlocks", matrix._java_matrix_wrapper._java_model
    )
    return blocks_df.toDF("at", "matrix")


def _multiply_with_splits(
    left: BlockMatrix, right: BlockMatrix, num_splits: int
) -> BlockMatrix:
    java_right = right._java_matrix_wrapper._java_model
    product = left._java_matrix_wrapper.call("multiply", java_right, num_splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _clean_shuffle_dependencies(product: BlockMatrix) -> None:
    product._java_matrix_wrapper._java_model.blocks().cleanShuffleDependencies(True)


@dataclass(frozen=True)
class BlockRows:
    """A materialized table of `count` rows, each with a 0-based `index` and a `vector` of doubles."""

    table: DataFrame
    count: int
    width: int
    block_values: int
    panel_blocks: int

    @classmethod
    def of(
        cls,
        vectors_df: DataFrame,
        block_values: int = BLOCK_VALUES,
        panel_blocks: int = PANEL_BLOCKS,
    ) -> Self:
        """Index the rows whose `vector` is entirely finite, keeping their columns in a `row` struct.

        Rows are indexed by partition and position, so duplicates cannot skew a block. The longest
        vector sets the width, and shorter vectors are treated as zero-padded.
        """
        valid_df = vectors_df.where(is_finite("vector")).select(
            struct("*").alias("row")
        )
        with_id_df = stage(valid_df.withColumn("id", monotonically_increasing_id()))
        with_partition_df = with_id_df.withColumn("part", shiftright("id", _PLACE_BITS))
        # Collects only one row per task that wrote the table.
        stats = (
            with_partition_df.groupBy("part")
            .agg(F.count("*"), F.max(F.size("row.vector")))
            .toArrow()
        )
        partition_ids, counts, widths = (
            column.to_pylist() for column in stats.sort_by("part").columns
        )
        offsets = zip(partition_ids, accumulate(counts, initial=0))
        offsets_df = create_local_dataframe(
            vectors_df.sparkSession, offsets, "part long, first long"
        )
        index_expr = f"first + id % {2**_PLACE_BITS} AS index"
        indexed_df = stage(
            with_partition_df.join(broadcast(offsets_df), "part").selectExpr(
                index_expr, "row"
            )
        )
        release(with_id_df)
        table = indexed_df.withColumn("vector", col("row.vector").cast("array<double>"))
        return cls(
            table, sum(counts), max(widths, default=0), block_values, panel_blocks
        )

    def mean(self) -> np.ndarray:
        """Return the element-wise mean of the vectors."""
        exploded_df = self.table.select(posexplode("vector"))
        sums = sorted(exploded_df.groupBy("pos").sum("col").collect())
        return np.array([total / self.count for _, total in sums])

    def covariance(self, center: np.ndarray) -> np.ndarray:
        """Return the population covariance matrix of the rows around `center`."""
        scatter = np.zeros((len(center), len(center)))
        for panel in self._panels():
            centered = self._centred(panel, center, lanes=1)
            product = _multiply_with_splits(
                centered.transpose(), centered, self._tasks(panel)
            )
            scatter += product.toLocalMatrix().toArray()
            _clean_shuffle_dependencies(product)
        return scatter / max(self.count, 1)

    def times(self, center: np.ndarray, matrix: np.ndarray) -> Self:
        """Multiply the centered rows by `matrix`, preserving their indices."""
        if matrix.size and self.count:
            panel_dfs = [
                self._panel_times(panel, center, matrix) for panel in self._panels()
            ]
            table = functools.reduce(lambda acc, df: acc.union(df), panel_dfs)
        else:
            table = self.table.selectExpr(
                "index", "CAST(array() AS array<double>) AS vector"
            )
        return replace(self, table=table, width=matrix.shape[1])

    @property
    def _height(self) -> int:
        return max(self.block_values // max(self.width, 1), 1)

    def _panels(self) -> list[range]:
        rows = range(self.count if self.width else 0)
        panel_size = self._height * self.panel_blocks
        return [rows[start : start + panel_size] for start in rows[::panel_size]]

    def _blocks(self, panel: range) -> int:
        return math.ceil(len(panel) / self._height)

    def _tasks(self, panel: range) -> int:
        num_blocks = self._blocks(panel)
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        return max(
            min(num_blocks, parallelism), math.ceil(num_blocks / _BLOCKS_PER_TASK)
        )

    def _centred(self, panel: range, center: np.ndarray, lanes: int) -> BlockMatrix:
        """Build a block matrix with `lanes` block columns from a panel's centered rows."""
        height, width = self._height, len(center)

        def build_block(key: tuple, group: pa.Table) -> pa.Table:
            rows = as_matrix(group.sort_by("index")["vector"], width)
            return _block(*divmod(key[0].as_py(), lanes), rows - center)

        panel_df = self.table.where(col("index").between(panel[0], panel[-1]))
        with_block_df = panel_df.selectExpr(
            f"(index - {panel[0]}) div {height} AS block", "index", "vector"
        )
        grouped = with_block_df.repartition(self._tasks(panel), "block").groupBy(
            "block"
        )
        num_rows = min(math.ceil(self._blocks(panel) / lanes) * height, len(panel))
        blocks_df = grouped.applyInArrow(build_block, _BLOCK_SCHEMA)
        return _to_block_matrix(blocks_df, (height, width), (num_rows, lanes * width))

    def _panel_times(
        self, panel: range, center: np.ndarray, matrix: np.ndarray
    ) -> DataFrame:
        height = self._height
        lanes = math.isqrt(self._blocks(panel))

        def build_diagonal_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lane in batch["id"].to_pylist():
                    yield from _block(lane, lane, matrix).to_batches()

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for coords, rows in zip(batch["at"], map(_values, batch["matrix"])):
                    start_index = (
                        panel[0]
                        + (coords[0].as_py() * lanes + coords[1].as_py()) * height
                    )
                    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
                    vectors = pa.ListArray.from_arrays(offsets, rows.ravel())
                    indices = start_index + np.arange(len(rows))
                    yield pa.record_batch({"index": indices, "vector": vectors})

        diagonal_df = self.table.sparkSession.range(0, lanes, 1, 1).mapInArrow(
            build_diagonal_blocks, _BLOCK_SCHEMA
        )
        diagonal = _to_block_matrix(
            diagonal_df, matrix.shape, tuple(lanes * size for size in matrix.shape)
        )
        product = self._centred(panel, center, lanes).multiply(diagonal)
        result_df = stage(
            _to_dataframe(product).mapInArrow(
                unpack_blocks, "index long, vector array<double>"
            )
        )
        _clean_shuffle_dependencies(product)
        return result_df
