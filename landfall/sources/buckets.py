"""Tables hash-bucketed by key, so that a small update rewrites only the affected buckets."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from landfall import limits
from landfall.sources.folding import first_to_fold
from landfall.sources.store import Store

MAX_BUCKETS = 2**14

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketedTable:
    """A stored table partitioned into bucket directories by a hash of `keys`.

    `Store.read` reads it in full like any other table. It starts with one bucket and is rebucketed
    whenever the average bucket reaches twice its target size, so each row moves only a few times.
    """

    name: str
    keys: Sequence[str]

    def count(self, store: Store) -> int:
        """Return the row count recorded in the store's metadata."""
        return self._size(store)["rows"] if self.name in store else 0

    def reserve(self, store: Store, expected_rows: int) -> None:
        """Pre-size a new table to hold `expected_rows` rows without rebucketing."""
        target_buckets = expected_rows / limits.get_rows_per_bucket(store.spark)
        if self.name not in store and target_buckets >= 2:
            self._size(store)["count"] = min(math.ceil(target_buckets), MAX_BUCKETS)

    def near(self, store: Store, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the keys in `keys_df` hash to, pruning the rest."""
        return store.read(self.name, self._paths_near(store, keys_df))

    def unshared(
        self, old_store: Store, new_store: Store
    ) -> tuple[DataFrame, DataFrame]:
        """Return the old and new rows of two commits, skipping the directories they share."""
        old_paths = set(self._paths(old_store))
        new_paths = set(self._paths(new_store))
        removed_paths = sorted(old_paths - new_paths)
        added_paths = sorted(new_paths - old_paths)
        return new_store.read(self.name, removed_paths), new_store.read(
            self.name, added_paths
        )

    def write(self, store: Store, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        return self._put(store, df, self._paths(store))

    def update(self, store: Store, keys_df: DataFrame, transform: Transform) -> None:
        """Rewrite the buckets that the keys in `keys_df` hash to by applying `transform`.

        `transform` may add rows, but only with keys present in `keys_df`.
        """
        paths = self._paths_near(store, keys_df)
        existing = store.read(self.name, paths)
        self._put(store, transform(existing).select(*existing.columns), paths)

    def upsert(self, store: Store, df: DataFrame) -> None:
        """Upsert `df` by key. It must be materialized and have no null keys."""
        self.update(
            store,
            df,
            lambda existing: existing.join(df, [*self.keys], "anti").unionByName(df),
        )

    def append(self, store: Store, df: DataFrame, fold: Transform) -> DataFrame:
        """Append `df` to its buckets and return the appended rows as stored.

        Once enough recent appends accumulate, they are compacted with `fold`, which merges
        related rows and must preserve the table's logical contents.
        """
        appended = self._put(store, df, [])
        paths = self._paths(store)
        batch_dirs = list(dict.fromkeys(map(dirname, paths)))
        if (start := first_to_fold(store.spark, batch_dirs)) is not None:
            paths_to_compact = [
                path for path in paths if dirname(path) in batch_dirs[start:]
            ]
            self._put(
                store, fold(store.read(self.name, paths_to_compact)), paths_to_compact
            )
        return appended

    def _size(self, store: Store) -> dict[str, int]:
        return store.facts.setdefault("buckets", {}).setdefault(
            self.name, {"count": 1, "rows": 0}
        )

    def _bucket(self, num_buckets: int) -> Column:
        return (
            pmod(xxhash64(*self.keys), lit(num_buckets)) if num_buckets > 1 else lit(0)
        )

    def _paths(self, store: Store) -> list[str]:
        return store.paths(self.name) if self.name in store else []

    def _paths_near(self, store: Store, keys_df: DataFrame) -> list[str]:
        if (num_buckets := self._size(store)["count"]) == 1:
            return self._paths(store)
        bucket_ids = set(keys_df.agg(collect_set(self._bucket(num_buckets))).first()[0])
        return [
            path
            for path in self._paths(store)
            if int(path.rpartition("=")[2]) in bucket_ids
        ]

    def _put(self, store: Store, df: DataFrame, replaced_paths: list[str]) -> DataFrame:
        stats = self._size(store)
        if replaced_paths == self._paths(store):
            stats["rows"] = 0
        elif replaced_paths:
            stats["rows"] -= store.read(self.name, replaced_paths).count()

        bucketed = df.withColumn("bucket", self._bucket(stats["count"]))
        observation = Observation()
        if stats["count"] > 1:
            # Unlike a repartition, a rebalance splits a hot key's bucket across several tasks.
            bucketed = bucketed.hint("rebalance", "bucket")
        observed = bucketed.observe(observation, F.count("*").alias("rows"))
        written = store.read(
            self.name, store.add_parts(self.name, observed, "bucket", replaced_paths)
        )
        stats["rows"] += observation.get["rows"]

        target_buckets = stats["rows"] / limits.get_rows_per_bucket(store.spark)
        if target_buckets >= 2 * stats["count"] and stats["count"] < MAX_BUCKETS:
            stats["count"] = min(math.ceil(target_buckets), MAX_BUCKETS)
            self.write(store, store.read(self.name))
        return written
