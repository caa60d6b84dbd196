"""Convert networks to and from tables with one row per connection. Biases have `from_unit` -1."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.model.network import Network
from landfall.model.wide import AnyNetwork, WideNetwork, is_wide
from landfall.sources.scratch import materialize

CONNECTION_KEY = ("layer", "from_unit", "to_unit")


def build_connections_table(
    spark: SparkSession, sizes: Sequence[int], **values: np.ndarray
) -> DataFrame:
    """Build a table with one row per connection of an in-memory network.

    Each array in `values` becomes a column and must be laid out like `Network.parameters`.
    """
    grids = [
        np.mgrid[layer : layer + 1, -1:fan_in, :units].reshape(len(CONNECTION_KEY), -1)
        for layer, (fan_in, units) in enumerate(pairwise(sizes), start=1)
    ]
    keys = dict(zip(CONNECTION_KEY, np.hstack(grids).astype(np.int32)))
    return spark.createDataFrame(pa.table(keys | values))


def build_weights_table(spark: SparkSession, network: AnyNetwork) -> DataFrame:
    """Return the `weight` of every connection. In-memory and wide networks give the same table."""
    core_df = build_connections_table(
        spark, network.core.sizes, weight=network.parameters
    )
    if not isinstance(network, WideNetwork):
        return core_df
    return core_df.union(
        network.levels.selectExpr("1", "position", "posexplode(weights)")
    )


def _layer_filter_sql(layer: int, input_range: range, units: int) -> str:
    return (
        f"(layer = {layer} AND from_unit >= {input_range.start} AND from_unit < {input_range.stop}"
        f" AND to_unit >= 0 AND to_unit < {units})"
    )


def read_network(
    weights_df: DataFrame, sizes: Sequence[int], column: str = "weight"
) -> Network:
    """Collect a network with the given layer sizes to the driver. Missing connections default to 0.

    Other connections are filtered out on the executors, so only the rows needed are collected.
    """
    predicate = " OR ".join(
        _layer_filter_sql(layer, range(-1, fan_in), units)
        for layer, (fan_in, units) in enumerate(pairwise(sizes), start=1)
    )
    connections = weights_df.where(predicate).select(*CONNECTION_KEY, column).toArrow()
    layers, from_units, to_units, weights = (
        values.to_numpy() for values in connections.columns
    )

    network = Network.zeros(sizes)
    for layer, matrix in enumerate(network.layers(), start=1):
        mask = layers == layer
        matrix[from_units[mask] + 1, to_units[mask]] = weights[mask]
    return network


def load_network(
    weights_df: DataFrame, sizes: Sequence[int], numbers: int
) -> AnyNetwork:
    """Like `read_network`, but keep a wide network's per-level weights distributed.

    `numbers` is the count of leading numeric inputs, whose weights are always held in memory.
    """
    spark, (width, units, *_) = weights_df.sparkSession, sizes
    if not is_wide(spark, sizes):
        return read_network(weights_df, sizes)
    stored_df = weights_df.where(
        _layer_filter_sql(1, range(numbers, width), units)
    ).select(*CONNECTION_KEY[1:], "weight")
    all_positions = spark.range(numbers, width).selectExpr(
        "int(id) AS position", "-1 AS unit", "0D AS w"
    )
    pivot_sql = ", ".join(
        f"nvl(max(if(unit = {unit}, w, NULL)), 0D)" for unit in range(units)
    )
    levels = (
        all_positions.union(stored_df)
        .groupBy("position")
        .agg(expr(f"array({pivot_sql}) AS weights"))
    )
    core = read_network(weights_df, (numbers, *sizes[1:]))
    return WideNetwork(tuple(sizes), numbers, core.parameters, materialize(levels))
