"""Track the entries a store has processed, so that ingestion is idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.sources.buckets import BucketedTable
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe

RECENT_ENTRIES = 256


@dataclass(frozen=True)
class Ledger:
    """A log of sequentially numbered entries, committed together with the store's tables.

    Recent entries live in `store.facts[name]` and can be checked without a Spark job. Older ones
    are archived to a bucketed table of the same name, where a lookup reads a single bucket. This
    keeps the commit size bounded for long-running streams.
    """

    name: str

    def enter(self, store: Store, entry: str) -> int | None:
        """Record an entry and return its 1-based sequence number, or None for a duplicate."""
        recent = store.facts.setdefault(self.name, [])
        table = BucketedTable(self.name, ["entry"])
        if entry in recent or self._is_filed(store, table, entry):
            return None
        if len(recent) >= RECENT_ENTRIES:
            table.append(store, self._recent(store, table).coalesce(1), lambda df: df)
            recent.clear()
        recent.append(entry)
        return table.count(store) + len(recent)

    def entries(self, store: Store) -> DataFrame:
        """Return every recent and archived `entry` with its sequence `number`."""
        recent_df = self._recent(store, BucketedTable(self.name, ["entry"]))
        return (
            recent_df.unionByName(store.read(self.name))
            if self.name in store
            else recent_df
        )

    def _recent(self, store: Store, table: BucketedTable) -> DataFrame:
        rows = enumerate(store.facts.get(self.name, []), table.count(store) + 1)
        return create_local_dataframe(store.spark, rows, "number long, entry string")

    def _is_filed(self, store: Store, table: BucketedTable, entry: str) -> bool:
        if self.name not in store:
            return False
        bucket_df = table.near(
            store, create_local_dataframe(store.spark, [(entry,)], "entry string")
        )
        return not bucket_df.where(col("entry") == entry).isEmpty()
