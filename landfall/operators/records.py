"""Read and parse tables of raw CSV lines with `file_name`, `line_no` and `line_text` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by
from pyspark.sql.types import StructType

from landfall.functions.csv_fields import (
    TYPE_PATTERNS,
    is_blank_sql,
    matches_sql,
    split_fields,
    strict_cast_sql,
)
from landfall.functions.literals import text_sql
from landfall.operators.lookup import Lookup
from landfall.operators.ranking import with_rank

# Headers and empty lines are not data records.
IS_HEADER_OR_BLANK = "(line_no = 1 OR line_text = '')"
PARSE_STATUSES = ("skipped", "bad_shape", "bad_value", "accepted")


def read_lines(spark: SparkSession, path: str, first_line_id: int = 1) -> DataFrame:
    """Read uniquely named text files into one row per line. Large files are read in splits.

    `line_id` increments from `first_line_id` across files, oldest file first.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_modification_time AS written",
        "_metadata.file_name",
        "_metadata.file_block_start AS part",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    ranked_df = with_rank(lines, ["written", "file_name", "part", "place"])
    file_offsets = ranked_df.groupBy("file_name").agg(
        expr("min(rank) AS first"), expr("count(*) AS n")
    )
    joined_df = Lookup.build(file_offsets, ["file_name"], demand="n").join(ranked_df)
    return joined_df.selectExpr(
        f"rank + {first_line_id - 1} AS line_id",
        "file_name",
        "int(rank - first + 1) AS line_no",
        "line_text",
    )


def _validate_lines(
    split_df: DataFrame,
    schema: StructType,
    field_exprs: Sequence[str],
    field_count_sql: str,
) -> DataFrame:
    """Cast and validate lines with `_fields`, given SQL for each raw field and the field count."""
    typed_columns, error_cases = {}, []
    for field, field_sql in zip(schema, field_exprs):
        type_name = field.dataType.simpleString()
        typed_columns[field.name] = expr(strict_cast_sql(field_sql, type_name))
        null_allowed = is_blank_sql(field_sql, type_name) if field.nullable else "false"
        error_cases.append(
            f"WHEN `{field.name}` IS NULL AND NOT {null_allowed} THEN 'no valid {field.name}'"
        )

    value_error = expr(f"CASE {' '.join(error_cases)} END")
    structure_error = expr(
        f"CASE WHEN {field_count_sql} IS NULL THEN 'no usable header'"
        " WHEN _fields IS NULL THEN 'broken quoting'"
        f" WHEN size(_fields) != {field_count_sql} THEN size(_fields) || ' fields instead of ' || {field_count_sql} END"
    )
    status = expr(
        f"CASE WHEN {IS_HEADER_OR_BLANK} THEN 'skipped' WHEN _shape_fault IS NOT NULL THEN 'bad_shape'"
        " WHEN _value_fault IS NOT NULL THEN 'bad_value' ELSE 'accepted' END"
    )
    reason = expr(
        f"if({IS_HEADER_OR_BLANK}, NULL, coalesce(_shape_fault, _value_fault))"
    )
    return (
        split_df.withColumns(typed_columns)
        .withColumns({"_shape_fault": structure_error, "_value_fault": value_error})
        .withColumns({"verdict": status, "reason": reason})
        .drop("_fields", "_shape_fault", "_value_fault")
    )


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of `schema`, a `verdict` and, for rejected lines, a `reason`.

    Each line gets exactly one of `PARSE_STATUSES`. Non-nullable columns must have a value.
    """
    split_df = lines.withColumn("_fields", split_fields("line_text"))
    return _validate_lines(
        split_df,
        schema,
        [f"get(_fields, {i})" for i in range(len(schema))],
        str(len(schema)),
    )


def parse_file_headers(lines: DataFrame) -> Lookup:
    """Return each file's column `names`; null unless its header parses to unique, non-empty names."""
    header = expr("min_by(line_text, if(line_no = 1, line_id, NULL)) AS header")
    files = lines.groupBy("file_name").agg(header, expr("count(*) AS n"))
    is_valid = "size(array_distinct(array_remove(names, ''))) = array_size(names)"
    parsed_df = files.withColumn("names", split_fields("header"))
    headers = parsed_df.selectExpr(
        "file_name", "n", f"if({is_valid}, names, NULL) AS names"
    )
    return Lookup.build(headers, ["file_name"], demand="n")


def parse_headed_records(
    lines: DataFrame, schema: StructType, headers: Lookup
) -> DataFrame:
    """Parse like `parse_records`, using each file's columns and order from `parse_file_headers`.

    `record` maps every column name, in the schema or not, to its raw text. Schema columns missing
    from a file are treated as blank. All records in a file without a valid header are rejected.
    """
    joined_df = headers.join(lines, columns={"names": "_names"})
    split_df = joined_df.withColumn("_fields", split_fields("line_text")).selectExpr(
        "*",
        "if(size(_fields) = array_size(_names), map_from_arrays(_names, _fields), NULL) AS record",
    )
    field_exprs = [f"nvl(record[{text_sql(name)}], '')" for name in schema.names]
    return _validate_lines(split_df, schema, field_exprs, "array_size(_names)").drop(
        "_names"
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer the name, narrowest compatible type and missing count of each column in each file.

    Scans every line rather than sampling. Values are pre-aggregated by file and field count, so
    each header is joined to a few summary rows instead of every line in its file.
    """
    split_df = lines.where("line_text != ''").withColumn(
        "fields", split_fields("line_text")
    )
    select_exprs = [
        "file_name",
        "size(fields) AS width",
        "posexplode_outer(fields) AS (index, text)",
    ]
    join_keys = ["file_name", "width", "index"]

    first_lines = split_df.where("line_no = 1").groupBy("file_name")
    headers = first_lines.agg(min_by("fields", "line_id").alias("fields"))
    column_names = headers.where("fields IS NOT NULL").selectExpr(*select_exprs)

    is_blank = is_blank_sql("text", "double")
    is_integer, is_decimal = (
        matches_sql("text", TYPE_PATTERNS[name]) for name in ("bigint", "double")
    )
    column_stats = (
        split_df.where("line_no != 1")
        .selectExpr(*select_exprs)
        .groupBy(*join_keys)
        .agg(
            expr(f"count_if({is_blank}) AS missing"),
            expr(f"bool_and({is_integer}) AS all_whole"),
            expr(f"bool_and({is_blank} OR {is_decimal}) AS all_decimal"),
        )
    )
    return column_names.join(column_stats, join_keys, "left").selectExpr(
        "file_name",
        "index + 1 AS position",
        "text AS column_name",
        "CASE WHEN all_whole THEN 'bigint' WHEN NOT all_decimal THEN 'string' ELSE 'double' END"
        " AS inferred_type",
        "coalesce(missing, 0) AS missing_count",
    )
