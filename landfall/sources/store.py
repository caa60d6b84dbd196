"""Versioned job output: data folders, plus a commit file that lists the current ones.

    <location>/_commits/00000002.json
    <location>/summary/00000002-5f0c9d1e/part-...parquet

Data is always written to a new folder before the commit file is published. Nothing is overwritten,
so a job that fails midway leaves the previous output intact.

CSV output is for consumers that do not read commit files, so it has the fixed path
`<location>/<name>`. After the commit file is published, the previous folder moves to
`<location>/_earlier` and the staged one replaces it. The commit records both moves, so an
interrupted swap is completed the next time the store is opened.

Earlier versions can be read and restored as long as their folders are retained.
"""

import contextlib
import copy
import json
import logging
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.sources import files
from landfall.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Marks a CSV folder as managed by the store.
_MARKER_FILE = "_landfall.json"


class Store:
    """A single-writer set of versioned tables at one location, opened at the latest commit.

    Writes are visible to this instance immediately, and to other readers after `commit`. `facts`
    holds small JSON metadata values that are committed together with the tables. Without a
    location, the store is temporary and lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_scratch_path(spark)).rstrip("/")
        if re.search(r"[][*?{}\\]", self.location):
            raise ValueError(
                f"Spark would read {self.location} as a pattern; choose a plain path"
            )
        # Maps each folder written by this instance to the last version that referenced it.
        self._own: dict[str, int | None] = {}
        self.reload()

    def reload(self) -> None:
        """Load the latest commit, discarding this instance's uncommitted changes."""
        latest_path = files.find_last_match(
            self.spark, f"{self.location}/_commits/*.json"
        )
        commit = files.read_json(self.spark, latest_path) if latest_path else {}
        self._adopt(commit)
        self._swap_in(commit.get("swaps", {}))

    def as_of(self, version: int) -> Self:
        """Return a snapshot for reading `version`, resolving CSV outputs to their current paths."""
        if not files.exists(self.spark, path := self._commit_path(version)):
            raise FileNotFoundError(f"{self.location} has no version {version}")
        snapshot = copy.copy(self)
        snapshot._own = {}
        snapshot._adopt(files.read_json(self.spark, path))
        for name, csv_version in snapshot._editions.items():
            del snapshot._folders[name]
            if folder := self._find_edition(name, csv_version):
                snapshot._folders[name] = [folder]
        return snapshot

    def restore(self, version: int) -> None:
        """Stage the tables, `facts` and CSV outputs of an earlier version for the next `commit`.

        No data is copied or deleted, so a restore is reversible. Raises `FileNotFoundError` if a
        folder of that version is missing, or if the version lacks a currently published CSV output.
        The checkpoint of a stream that writes to this store is not rolled back.
        """
        snapshot = self.as_of(version)
        for name in sorted({*snapshot._folders, *snapshot._editions, *self._editions}):
            if name not in snapshot or not all(
                files.exists(self.spark, p) for p in snapshot.paths(name)
            ):
                raise FileNotFoundError(
                    f"'{name}' of version {version} is not in {self.location}"
                )
        self.facts, self._schemas, self._editions = (
            snapshot.facts,
            snapshot._schemas,
            snapshot._editions,
        )
        csv_folders = {name: snapshot._folders[name][0] for name in self._editions}
        self._drafts = {
            name: folder for name, folder in csv_folders.items() if folder != name
        }
        self._folders = snapshot._folders | {name: [name] for name in self._editions}

    @property
    def has_changes(self) -> bool:
        """Whether there are uncommitted changes."""
        return self._state() != self._committed

    def __contains__(self, name: str) -> bool:
        return name in self._folders

    def paths(self, name: str) -> list[str]:
        """Return the paths of the folders that make up an output."""
        if name not in self:
            raise FileNotFoundError(f"{self.location} holds no complete '{name}'")
        return [f"{self.location}/{folder}" for folder in self._folders[name]]

    def read(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its `paths`. Later writes do not affect the result."""
        paths = self.paths(name) if paths is None else paths
        return self.spark.read.schema(StructType.fromJson(self._schemas[name])).parquet(
            *paths
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: Any,
    ) -> DataFrame:
        """Create or replace a Parquet table with `rows`, and return the written table."""
        folder = self._new_folder(name)
        rows.write.options(**options).parquet(
            f"{self.location}/{folder}", None, partition_by
        )
        self._folders[name] = [folder]
        self._schemas[name] = rows.schema.jsonValue()
        return self.read(name)

    def append(self, name: str, rows: DataFrame, keep: int | None = None) -> DataFrame:
        """Append `rows` to a table, or to only its first `keep` parts, and return the new part."""
        retained_folders = self._folders.get(name, [])[:keep]
        appended_df = self.write(name, rows)
        self._folders[name] = retained_folders + self._folders[name]
        return appended_df

    def add_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        replaced_paths: Collection[str],
    ) -> list[str]:
        """Add `rows` to a table in place of `replaced_paths`, and return the new partition paths.

        Each value of the `partition_by` column gets a folder whose name ends with that value.
        """
        folder = self._new_folder(name)
        replaced = set(replaced_paths)
        rows.write.partitionBy(partition_by).parquet(f"{self.location}/{folder}")
        partitions = files.list_matching_names(
            self.spark, f"{self.location}/{folder}/{partition_by}=*"
        )
        added = [f"{folder}/{partition}" for partition in partitions]
        retained = [
            old
            for old in self._folders.get(name, [])
            if f"{self.location}/{old}" not in replaced
        ]
        self._own.update(dict.fromkeys(added))
        self._folders[name], self._schemas[name] = (
            retained + added,
            rows.drop(partition_by).schema.jsonValue(),
        )
        return [f"{self.location}/{partition}" for partition in added]

    def route(
        self,
        rows: DataFrame,
        target_table: Column,
        table_columns: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Write `rows` to multiple tables in a single pass.

        `target_table` names each row's table, and `table_columns` maps each table to its columns.
        """
        folder = self._new_folder("-".join(table_columns))
        routed_df = rows.withColumn("table", target_table)
        routed_df.write.partitionBy("table").parquet(f"{self.location}/{folder}")
        for name, columns in table_columns.items():
            partition = f"{folder}/table={name}"
            added = (
                [partition]
                if files.exists(self.spark, f"{self.location}/{partition}")
                else []
            )
            self._folders[name] = (
                self._folders.get(name, []) if append else []
            ) + added
            self._schemas[name] = StructType(
                [rows.schema[c] for c in columns]
            ).jsonValue()

    def write_csv(self, name: str, rows: DataFrame, **options: Any) -> str:
        """Stage `rows` as CSV files, and return the path where `commit` will publish them."""
        path = f"{self.location}/{name}"
        if files.exists(self.spark, path) and not files.exists(
            self.spark, f"{path}/{_MARKER_FILE}"
        ):
            raise FileExistsError(
                f"{path} was not written by this store, and is left alone"
            )
        draft = self._new_folder(f"_drafts/{name}")
        rows.write.options(**options).csv(f"{self.location}/{draft}")
        csv_version = self.version + 1
        files.publish_json(
            self.spark,
            f"{self.location}/{draft}/{_MARKER_FILE}",
            {"version": csv_version},
        )
        self._folders[name], self._drafts[name], self._editions[name] = (
            [name],
            draft,
            csv_version,
        )
        return path

    def commit(self) -> None:
        """Publish all pending writes. If another writer committed first, nothing is published."""
        version, swaps = self.version + 1, {}
        for name, draft in self._drafts.items():
            target_exists = files.exists(self.spark, f"{self.location}/{name}")
            swaps[name] = draft, (
                self._unused(f"_earlier/{name}") if target_exists else None
            )
        commit = {
            "version": version,
            "folders": self._folders,
            "facts": self.facts,
            "schemas": self._schemas,
            "editions": self._editions,
            "swaps": swaps,
        }
        files.publish_json(self.spark, self._commit_path(version), commit)
        self.version = version
        self._own.update(dict.fromkeys(self._in_use() & self._own.keys(), version))
        self._swap_in(swaps)
        self._drafts = {}
        self._committed = self._state()
        log.info(
            "committed version %d of %s: %s",
            version,
            self.location,
            ", ".join(self._folders),
        )

    def superseded(self) -> list[str]:
        """List folders from any run that no current table references, without deleting them."""
        in_use = self._in_use()
        names = {folder.partition("/")[0] for folder in in_use} | self._folders.keys()
        existing_folders = {
            f"{parent}/{child}"
            for parent in (
                prefix + name
                for prefix in ("", "_drafts/", "_earlier/")
                for name in names
            )
            for child in files.list_matching_names(
                self.spark, f"{self.location}/{parent}/[0-9]*-*"
            )
        }
        return sorted(
            f"{self.location}/{folder}" for folder in existing_folders - in_use
        )

    def expire(self, keep: int = 1) -> None:
        """Delete folders written by this instance that the last `keep` commits do not reference.

        This invalidates DataFrames read from older commits. Folders from other runs are retained.
        """
        for folder in self._own.keys() - self._in_use():
            if self._own[folder] is None or self._own[folder] <= self.version - max(
                keep, 1
            ):
                files.delete_owned_path(self.spark, f"{self.location}/{folder}")
                del self._own[folder]

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:08d}.json"

    def _adopt(self, commit: Mapping[str, Any]) -> None:
        self.version: int = commit.get("version", 0)
        self.facts: dict[str, Any] = commit.get("facts", {})
        self._folders: dict[str, list[str]] = commit.get("folders", {})
        self._schemas: dict[str, dict] = commit.get("schemas", {})
        # Maps each CSV output to the version that wrote it, as also recorded in its marker file.
        self._editions: dict[str, int | None] = {
            name: commit.get("editions", {}).get(name)
            for name, folders in self._folders.items()
            if folders == [name]
        }
        self._drafts: dict[str, str] = {}
        self._committed = self._state()

    def _find_edition(self, name: str, csv_version: int | None) -> str | None:
        archived = files.list_matching_names(
            self.spark, f"{self.location}/_earlier/{name}/[0-9]*-*"
        )
        for folder in [
            name,
            *(f"_earlier/{name}/{child}" for child in reversed(archived)),
        ]:
            marker_path = f"{self.location}/{folder}/{_MARKER_FILE}"
            if files.exists(self.spark, marker_path):
                if files.read_json(self.spark, marker_path)["version"] == csv_version:
                    return folder
        return None

    def _state(self) -> str:
        return json.dumps([self._folders, self.facts, self._drafts], sort_keys=True)

    def _in_use(self) -> set[str]:
        referenced = {
            folder for folders in self._folders.values() for folder in folders
        }
        parents = {folder.rpartition("/")[0] for folder in referenced if "/" in folder}
        return referenced | parents | set(self._drafts.values())

    def _swap_in(self, swaps: Mapping[str, Sequence[str | None]]) -> None:
        """Move committed CSV drafts into place, tolerating concurrent or interrupted swaps."""
        for name, (draft, archive_folder) in swaps.items():
            path = f"{self.location}/{name}"
            draft_path = f"{self.location}/{draft}"
            moves = (
                [(path, f"{self.location}/{archive_folder}")] if archive_folder else []
            )
            for source, target in [*moves, (draft_path, path)]:
                if files.exists(self.spark, draft_path) and files.exists(
                    self.spark, source
                ):
                    with contextlib.suppress(FileExistsError):
                        files.move(self.spark, source, target)
            if files.exists(self.spark, draft_path):
                raise FileExistsError(
                    f"{path} is in the way of the committed {draft_path}"
                )

    def _unused(self, name: str) -> str:
        return f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _new_folder(self, name: str) -> str:
        folder = self._unused(name)
        self._own[folder] = None
        return folder


def publish(name: str, rows: DataFrame, location: str | None) -> DataFrame:
    """Write and commit a single table, and return the stored table."""
    store = Store(rows.sparkSession, location)
    stored_df = store.write(name, rows)
    store.commit()
    return stored_df
