"""Reassembly of multiline CSV records (quoted fields with line feeds) across file splits.

A sequential parser tries to parse a record starting at the current line. If it is malformed, the
parser skips only that line and retries at the next. This module gets the same result in parallel:

1. A multiline record starts at a line with an odd number of quotes and ends at the next such line.
2. Each candidate span is validated independently. Only lines with an unpaired quote affect
   validity, and a valid record has few of them, so the text between two stray quotes is never
   collected.
3. Adjacent spans share a line, so in a run of valid spans only every other one is selected.

All other lines are single-line records and pass through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    inline,
    sort_array,
    struct,
)

from landfall.functions.csv_fields import CLOSING_LINE, OPENING_LINE, matches_sql
from landfall.operators.lookup import Lookup
from landfall.operators.ranking import with_rank
from landfall.sources.scratch import materialize

_ODD_QUOTES = (
    """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
)
_UNPAIRED_QUOTE = """contains(replace(line_text, '""'), '"')"""
# Bin size, in lines, for the range join between lines and the spans that cover them.
_BLOCK_LINES = 64
_BLOCKS_PER_CHUNK = 2**16
# `turn` is the rank of the span's first line among the file's lines with an odd number of quotes.
_SPAN_COLUMNS = ("file", "turn", "first_line", "last_line")


def has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an odd number of quotes, which may mean a multiline record."""
    return (
        spark.read.text(path)
        .selectExpr("value AS line_text")
        .where(_ODD_QUOTES)
        .count()
        > 0
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` as rows of `file`, 1-based `line_no` and `line_text`.

    Only a line feed ends a line. Lines are numbered within each file split by the task that reads
    it, then offset by the number of lines in the preceding splits.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS part",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    split_keys = ["file", "part"]
    splits_df = lines_df.groupBy(split_keys).agg(
        expr("max(place) AS last"), expr("count(*) AS n")
    )
    cumulative_lines = F.sum("n").over(Window.partitionBy("file").orderBy("part"))
    offset_lookup = Lookup.build(
        splits_df.withColumn("shift", cumulative_lines - col("last")),
        split_keys,
        demand="n",
    )
    return offset_lookup.join(lines_df).selectExpr(
        "file", "place + shift AS line_no", "line_text"
    )


def _find_candidate_spans(lines_df: DataFrame) -> DataFrame:
    unbalanced_df = lines_df.where(_ODD_QUOTES).selectExpr(
        "file",
        "line_no",
        f"{matches_sql('line_text', OPENING_LINE)} AS opens",
        f"{matches_sql('line_text', CLOSING_LINE)} AS closes",
    )
    ranked_df = with_rank(materialize(unbalanced_df), ["line_no"], ["file"])
    starts_df = ranked_df.where("opens").selectExpr(
        "file", "rank AS turn", "line_no AS first_line"
    )
    ends_df = ranked_df.where("closes").selectExpr(
        "file", "rank - 1 AS turn", "line_no AS last_line"
    )
    return starts_df.join(ends_df, ["file", "turn"])


def _with_spans(lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add a `spans` column listing the spans that cover each line (at most two)."""
    first_block, last_block = (
        f"{bound}_line div {_BLOCK_LINES}" for bound in ("first", "last")
    )
    chunks_df = spans_df.selectExpr(
        "*",
        f"explode(sequence({first_block}, {last_block}, {_BLOCKS_PER_CHUNK})) AS start",
    )
    blocks_sql = f"explode(sequence(start, least(start + {_BLOCKS_PER_CHUNK - 1}, {last_block}))) AS block"
    grouped = chunks_df.selectExpr("*", blocks_sql).groupBy("file", "block")
    block_spans_df = materialize(
        grouped.agg(collect_list(struct(*_SPAN_COLUMNS[1:])).alias("spans"))
    )
    binned_df = lines_df.selectExpr("*", f"line_no div {_BLOCK_LINES} AS block")
    covering_spans = expr(
        "filter(spans, span -> line_no BETWEEN span.first_line AND span.last_line)"
    )
    return binned_df.join(block_spans_df, ["file", "block"], "left").withColumn(
        "spans", covering_spans
    )


def _explode_spans(annotated_df: DataFrame) -> DataFrame:
    return annotated_df.select("file", inline("spans"), "line_no", "line_text")


def _assemble_records(span_lines_df: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    records_df = span_lines_df.groupBy(*_SPAN_COLUMNS).agg(
        array_join(sorted_lines, "\n").alias("line_text")
    )
    return records_df.withColumn("line_no", col("first_line"))


def _drop_field_interior_lines(
    lines_df: DataFrame, spans_df: DataFrame, max_fields: int
) -> DataFrame:
    """Assemble each span, omitting lines that lie entirely within one field.

    Every remaining line between a span's first and last must start a new field, so spans with too
    many lines for `max_fields` are dropped.
    """
    boundary_lines_df = materialize(
        _explode_spans(_with_spans(lines_df.where(_UNPAIRED_QUOTE), spans_df))
    )
    oversized_df = (
        boundary_lines_df.groupBy("file", "turn")
        .count()
        .where(f"count > {max_fields + 1}")
    )
    return _assemble_records(
        Lookup.build(oversized_df, ["file", "turn"], "count").join(
            boundary_lines_df, "left_anti"
        )
    )


def _select_alternating_spans(valid_spans_df: DataFrame) -> DataFrame:
    ranked_df = with_rank(
        materialize(valid_spans_df.select(*_SPAN_COLUMNS)), ["turn"], ["file"]
    )
    spans_df = ranked_df.selectExpr(*_SPAN_COLUMNS, "turn - rank AS run")
    runs_df = spans_df.groupBy("file", "run").agg(
        expr("min(turn) AS first"), expr("count(*) AS n")
    )
    joined_df = Lookup.build(runs_df, ["file", "run"], demand="n").join(spans_df)
    return joined_df.where("(turn - first) % 2 = 0").select(*_SPAN_COLUMNS)


def merge_multiline_records(
    lines_df: DataFrame, max_fields: int, filter_valid: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge each valid multiline record from `read_numbered_lines` into one row, skipping headers.

    Each output row covers `line_no` to `last_line`, and every non-header line belongs to exactly
    one row. `filter_valid` must keep only rows whose `line_text` is a valid record, which can have
    at most `max_fields` fields.
    """
    body_df = lines_df.where("line_no > 1")
    selected_spans_df = _select_alternating_spans(
        filter_valid(
            _drop_field_interior_lines(
                body_df, _find_candidate_spans(body_df), max_fields
            )
        )
    )
    annotated_df = _with_spans(body_df, selected_spans_df)
    single_line_df = annotated_df.where("spans IS NULL OR size(spans) = 0").selectExpr(
        "*", "line_no AS last_line"
    )
    columns = "file", "line_no", "last_line", "line_text"
    return single_line_df.select(*columns).union(
        _assemble_records(_explode_spans(annotated_df)).select(*columns)
    )
