"""Tables of sorted integer keys with integer values, range-partitioned into shards.

Each row stores a sorted run of keys and values as compressed arrays. A task emits one such row per
shard, so a shuffle costs a few bytes per key, and a hot key is sent only once per task.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from landfall.llm.arrays import pack, run_offsets, unpack

KEY_BITS = 62
RUN_SCHEMA = "shard long, keys binary, values binary"

# Sorted keys, and a matrix with one column of values per key.
Run = tuple[np.ndarray, np.ndarray]
Batches = Iterator[pa.RecordBatch]

_EMPTY_RUN = np.zeros(0, np.int64), np.zeros((1, 0), np.int64)
_MERGE_ENTRIES = 2**19
_ROWS_PER_BATCH = 16


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key, using range partitioning."""
    return (keys >> KEY_BITS // 2) * num_shards >> KEY_BITS // 2


def split_by_shard(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Yield the id of each non-empty shard and its slice of the sorted keys."""
    shard_ids = assign_shards(keys, num_shards)
    for start, stop in itertools.pairwise(run_offsets(shard_ids).tolist()):
        yield int(shard_ids[start]), slice(start, stop)


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress integer keys. The deltas are small if the keys are sorted."""
    return pack(np.diff(keys, prepend=0))


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode keys compressed by `pack_keys`."""
    return unpack(packed).cumsum()


def run_to_row(shard: int, keys: np.ndarray, values: np.ndarray) -> dict:
    """Serialize a non-empty run as a row for the given shard."""
    return {"shard": shard, "keys": pack_keys(keys), "values": pack(values.ravel())}


def partition_run(
    keys: np.ndarray, values: np.ndarray, num_shards: int
) -> Iterator[dict]:
    """Partition a run into one row per non-empty shard."""
    for shard, key_slice in split_by_shard(keys, num_shards):
        yield run_to_row(shard, keys[key_slice], values[..., key_slice])


def unpack_run(row: dict) -> Run:
    """Deserialize the run stored in a row."""
    keys = unpack_keys(row["keys"])
    return keys, unpack(row["values"]).reshape(-1, len(keys))


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield a partition's rows as dicts, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def map_to_rows(
    df: DataFrame,
    map_func: Callable[[Batches], Iterable[dict]],
    schema: str = RUN_SCHEMA,
) -> DataFrame:
    """Map each partition's batches to rows with `map_func`. Omitted fields are null."""
    fields = map(str.split, schema.split(","))
    types = [
        (name, pa.int64() if dtype == "long" else pa.binary()) for name, dtype in fields
    ]

    def map_partition(batches: Batches) -> Batches:
        for rows in itertools.batched(map_func(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), pa.schema(types))

    return df.mapInArrow(map_partition, schema)


def sum_by_key(runs: Iterable[Run], summed: int | None = None) -> Run:
    """Sum runs by key into one sorted run, using memory proportional to the distinct key count.

    If `summed` is set, only the first `summed` values are added up. The rest must be functionally
    dependent on the key.
    """

    def merge(pending_runs: list[Run]) -> Run:
        keys, values = map(np.hstack, zip(*pending_runs))
        order = np.argsort(keys, kind="stable")
        starts = run_offsets(keys[order])[:-1]
        sums = np.add.reduceat(values[:summed].take(order, axis=1), starts, axis=1)
        first_idx = order[starts]
        return keys[first_idx], np.vstack(
            [sums, values[len(sums) :].take(first_idx, axis=1)]
        )

    buffer, num_pending = [], 0
    for run in runs:
        buffer.append(run)
        num_pending += len(run[0])
        if num_pending > max(_MERGE_ENTRIES, len(buffer[0][0])):
            buffer, num_pending = [merge(buffer)], 0
    return merge(buffer) if buffer else _EMPTY_RUN


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each shard's runs into one row, summing values by key."""

    def merge_partition(batches: Batches) -> Iterator[dict]:
        for shard, rows in itertools.groupby(iter_rows(batches), itemgetter("shard")):
            yield run_to_row(shard, *sum_by_key(map(unpack_run, rows)))

    return map_to_rows(
        runs.repartition("shard").sortWithinPartitions("shard"), merge_partition
    )


def collect_run(runs: DataFrame) -> Run:
    """Collect runs to the driver and sum them by key. The number of keys must be bounded."""
    return sum_by_key(map(unpack_run, runs.collect()))


def route_to_shards(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Co-locate messages with the one row of `table` for their `shard`, as `deliveries` expects."""
    rows = table.withColumn("stored", lit(True)).unionByName(
        messages, allowMissingColumns=True
    )
    return rows.repartition("shard").sortWithinPartitions("shard", isnull("stored"))


def deliveries(batches: Batches) -> Iterator[tuple[Run, Iterator[dict]]]:
    """Yield each shard's stored run, which may be empty, and an iterator over its messages."""
    for _, rows in itertools.groupby(iter_rows(batches), itemgetter("shard")):
        first_row = next(rows)
        if first_row["stored"]:
            yield unpack_run(first_row), rows
        else:
            yield _EMPTY_RUN, itertools.chain([first_row], rows)
