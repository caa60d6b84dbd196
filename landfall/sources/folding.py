"""Size-tiered compaction for tables that grow by small appends."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import files
from landfall.sources.store import Store

# Minimum number of parts worth compacting.
FOLD_PARTS = 4


def first_to_fold(spark: SparkSession, parts: Sequence[str]) -> int | None:
    """Return the index from which `parts` (oldest first) should be compacted, or None.

    A part qualifies only once the newer parts together are at least as large. Old data is thus
    rarely rewritten, and both part count and write amplification are logarithmic in table size.
    """
    sizes = [files.size_bytes(spark, path) for path in parts]
    candidates = range(len(parts) - FOLD_PARTS + 1)
    return next(
        (start for start in candidates if sizes[start] <= sum(sizes[start + 1 :])), None
    )


def append_and_compact(
    store: Store,
    table_name: str,
    rows: DataFrame,
    fold: Callable[[DataFrame], DataFrame],
) -> None:
    """Append `rows`, then compact the newest parts with `fold` if enough have accumulated.

    `fold` merges related rows and must preserve the table's logical contents.
    """
    store.append(table_name, rows)
    paths = store.paths(table_name)
    if (start := first_to_fold(store.spark, paths)) is not None:
        store.append(
            table_name, fold(store.read(table_name, paths[start:])), keep=start
        )
