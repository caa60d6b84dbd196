"""Scratch tables for intermediate results, stored in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of downstream DataFrames, and
gives the query planner accurate size statistics.
"""

import contextlib
import functools
import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "landfall.scratch.scope"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the warehouse, without modifying the session.

    On a cluster, raises `RuntimeError` if the fallback is a node-local path.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not warehouse_dir.startswith("file:"):
        return warehouse_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    # The default warehouse is under the working directory, which may be read-only.
    if files.make_folder(spark, warehouse_dir):
        return warehouse_dir
    return sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


@functools.lru_cache(maxsize=16)
def _create_scratch_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when its scope or the application ends."""
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return f"{scope or _create_scratch_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created by the block and its concurrent steps.

    This prevents long-running jobs that repeat a step from filling the shared folder.
    """
    sc = spark.sparkContext
    folder = new_scratch_path(spark)
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        files.delete_owned_path(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that it is computed only once."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed, without waiting for application exit.

    Only the exact DataFrame objects returned by `materialize` are affected. Others are ignored.
    """
    for df in dfs:
        if path := _folders.pop(df, None):
            files.delete_owned_path(df.sparkSession, path)
