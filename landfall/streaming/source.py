"""Read a stored table as a stream."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.sources import files
from landfall.sources.schemas import TABLES
from landfall.sources.store import Store
from landfall.sources.tables import read_table, table_path

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1000
_SPLITS_PER_BATCH = 4


def _read_file_stream(
    spark: SparkSession, table_name: str, path: str, file_count: int
) -> DataFrame:
    files_per_batch = min(
        max(math.ceil(file_count / MIN_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def _split_input_files(store: Store, table_name: str, paths: list[str]) -> None:
    df = store.spark.read.schema(TABLES[table_name]).parquet(*paths)
    rows_per_split = math.ceil(df.count() / (MIN_BATCHES * _SPLITS_PER_BATCH))
    store.write(table_name, df, maxRecordsPerFile=rows_per_split)
    store.facts["cut"] = [path.rpartition("/")[2] for path in paths]


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, location: str
) -> DataFrame:
    """Stream all rows of a table in multiple micro-batches, using its declared schema.

    New files in the table directory are picked up while the query runs or after a restart. File
    streams read whole files, so if there are too few initially, they are split once into smaller
    files under `location`. Either way, files are tracked by name and processed once, even if they
    are later modified or deleted. Reusing a `location` for a different table raises ValueError.
    """
    path = table_path(data_dir, table_name)
    store = Store(spark, f"{location}/source")
    input_files = [
        unquote(file) for file in read_table(spark, data_dir, table_name).inputFiles()
    ]
    if not store.version:
        if 0 < len(input_files) < MIN_BATCHES:
            _split_input_files(store, table_name, input_files)
        store.facts["table"] = files.qualify_path(spark, path)
        store.commit()
    if store.facts["table"] != files.qualify_path(spark, path):
        raise ValueError(
            f"{path} is not the table that the stream at {location} began with"
        )
    if table_name not in store:
        return _read_file_stream(spark, table_name, path, len(input_files))

    split_stream = _read_file_stream(
        spark,
        table_name,
        *store.paths(table_name),
        len(store.read(table_name).inputFiles()),
    )
    if not files.is_folder(spark, path):
        return split_stream
    source_stream = _read_file_stream(spark, table_name, path, len(input_files))
    file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    return split_stream.union(source_stream.where(~file_name.isin(store.facts["cut"])))
