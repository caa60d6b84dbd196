"""DataFrame helpers shared by the corpus operators."""

import contextlib
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, struct, xxhash64

from landfall.sources.scratch import materialize
from landfall.sources.tables import table_path

_LOW_FOOTPRINT_SETTINGS = {
    # Otherwise shuffle files accumulate on executor disks until garbage collection cleans them up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A task holds several off-heap copies of each batch, across the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_settings_lock = threading.Lock()
_settings_ref_counts: Counter[SparkSession] = Counter()
_overridden_settings: dict[SparkSession, list[str]] = {}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, such as `documents`, from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user tunes to the corpus size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextlib.contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce executor disk and memory usage during writes.

    Settings configured by the user are left unchanged. The rest are unset on exit.
    """
    with _settings_lock:
        if not _settings_ref_counts[spark]:
            _overridden_settings[spark] = [
                n for n in _LOW_FOOTPRINT_SETTINGS if spark.conf.get(n, None) is None
            ]
            for name in _overridden_settings[spark]:
                spark.conf.set(name, _LOW_FOOTPRINT_SETTINGS[name])
        _settings_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _settings_ref_counts[spark] -= 1
            if not _settings_ref_counts[spark]:
                del _settings_ref_counts[spark]
                for name in _overridden_settings.pop(spark):
                    spark.conf.unset(name)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, so it survives executor loss, and read it back."""
    with lean_settings(df.sparkSession):
        return materialize(df)


def document_key() -> Column:
    """Return a join key that distinguishes documents sharing an id. The struct is null-safe."""
    return struct("doc_id", xxhash64("text").alias("fingerprint"))


def with_duplicate_key_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregations: Mapping[str, tuple[Callable[[str], Column], str]] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add the group size (`members`) and `aggregations` to rows with a duplicate `key`.

    Each aggregation pairs `F.sum`, `F.min` or `F.max` with a column. Rows with a unique key are
    dropped, or get nulls with `how="left"`. Groups are salted by `salt_by`, so a task sees at most
    one salt bucket of a skewed key, or one partial aggregate per bucket. `df` is read twice.
    """
    aggregations = aggregations or {}
    salt = pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    partial_totals = salted.groupBy(key, "_salt").agg(
        count("*").alias("members"),
        *(
            agg_fn(column).alias(name)
            for name, (agg_fn, column) in aggregations.items()
        ),
    )
    key_window = Window.partitionBy(key)
    key_totals = partial_totals.select(
        key,
        "_salt",
        F.sum("members").over(key_window).alias("members"),
        *(
            agg_fn(name).over(key_window).alias(name)
            for name, (agg_fn, _) in aggregations.items()
        ),
    )
    return salted.join(key_totals.where("members > 1"), [key, "_salt"], how).drop(
        "_salt"
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between a narrow per-document table and the documents.

    Hashing each partition of `df` avoids sorting the texts. It grows with the corpus but
    compresses well, so its small on-disk size must not trigger a broadcast join.
    """
    return df.hint("shuffle_hash")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Remove `excluded_docs` from `docs` with a null-safe anti join on `doc_id`."""
    ids = hint_shuffle_hash(stage(excluded_docs.select("doc_id")))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")
