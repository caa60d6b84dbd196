"""Readers for the input tables."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    from_csv,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.csv_fields import split_fields
from landfall.functions.scalars import nan_to_null
from landfall.operators.multiline import (
    has_unbalanced_quotes,
    merge_multiline_records,
    read_numbered_lines,
)
from landfall.sources import files
from landfall.sources.schemas import TABLES, SchemaMismatch, require_columns
from landfall.sources.scratch import materialize

log = logging.getLogger(__name__)

_CSV_OPTIONS = {"escape": '"', "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, so missing values have a single representation."""
    return df.withColumns(
        {c: nan_to_null(c) for c, dtype in df.dtypes if dtype == "double"}
    )


def union_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test users, adding a `split` column and replacing NaN with null."""
    train_users = train.selectExpr("'train' AS split", "*")
    test_users = test.selectExpr("'test' AS split", "*")
    return replace_nan_with_null(
        train_users.unionByName(test_users, allowMissingColumns=True)
    )


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test users from `data_dir` into one DataFrame."""
    return union_users(
        read_table(spark, data_dir, "train_users"),
        read_table(spark, data_dir, "test_users"),
    )


def _is_csv(spark: SparkSession, path: str) -> bool:
    extensions = ".csv", ".csv.gz"
    return path.endswith(extensions) or any(
        files.find_last_match(spark, f"{path}/*{e}") for e in extensions
    )


def open_with_schema_check(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Open Parquet, or CSV with one record per line, and validate its columns against `schema`.

    Only the CSV header or Parquet footer is read, so this can also be used to fail fast.
    """
    if _is_csv(spark, path):
        types = {field.name: field.dataType for field in schema}
        header = spark.read.csv(path, header=True, **_CSV_OPTIONS).columns
        file_schema = StructType(
            [StructField(name, types.get(name, StringType())) for name in header]
        )
        df = spark.read.csv(
            path, file_schema, header=True, enforceSchema=False, **_CSV_OPTIONS
        )
    else:
        df = spark.read.parquet(path)
    require_columns(df.schema, schema, path)
    return df


def _read_multiline_csv(
    spark: SparkSession, path: str, file_schema: StructType
) -> DataFrame:
    """Read multiline CSV in parallel. Spark's `multiLine` option would use one task per file."""

    def strip_trailing_cr(lines: DataFrame) -> DataFrame:
        return lines.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))

    def filter_well_formed(records: DataFrame) -> DataFrame:
        return strip_trailing_cr(records).where(
            array_size(split_fields("line_text")) == len(file_schema)
        )

    lines = read_numbered_lines(spark, path)
    if (
        strip_trailing_cr(lines.where("line_no = 1"))
        .select(split_fields("line_text"))
        .distinct()
        .count()
        > 1
    ):
        raise SchemaMismatch(f"{path}: the files have different headers")
    records = strip_trailing_cr(
        merge_multiline_records(lines, len(file_schema), filter_well_formed)
    ).where("trim(line_text) != ''")
    parsed_df = records.select(
        from_csv("line_text", file_schema.toDDL(), _CSV_OPTIONS).alias("row")
    )
    return materialize(parsed_df).select("row.*")


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from Parquet or CSV with a header, failing on a mismatch.

    Columns are matched by name, and extra ones are ignored. CSV is detected from the extension of
    the file, or of the files in the folder. It is scanned once up front for quoted line breaks, and
    large files are split across tasks either way. A malformed value fails the job that reads it;
    use `landfall.plans.ingestion` for exports that are known to contain bad records.
    """
    df = open_with_schema_check(spark, path, schema)
    if _is_csv(spark, path) and has_unbalanced_quotes(spark, path):
        df = _read_multiline_csv(spark, path, df.schema)
    if extra_columns := [name for name in df.columns if name not in schema.names]:
        log.warning(
            "%s: the undeclared columns %s are not read", path, ", ".join(extra_columns)
        )
    return df.select(*schema.names)


def fingerprint(spark: SparkSession, path: str | list[str]) -> str:
    """Hash the metadata of the files under `path` to detect changes without reading content."""
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    metadata_hash = xxhash64("path", "length", "modificationTime")
    count, digest = listing.agg(F.count("*"), bit_xor(metadata_hash)).first()
    return f"{count}:{digest}"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as a fitted vocabulary.

    The rows are transferred via Arrow, so reading the DataFrame does not start a Python worker.
    """
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([list(c) for c in columns], struct.names), struct
    )
