"""Remove repeated passages from a corpus using content-defined chunking of lines.

Chunk boundaries depend only on the surrounding lines, never on their position, so a passage is
chunked the same way wherever it appears. A chunk ends

- at a line not seen earlier in the corpus, since it cannot be part of a duplicate, and
- where the rolling hash of two adjacent lines is a strict local minimum.

Local minima cannot be adjacent, so they produce chunks of at least two lines, three on average.

The first occurrence of a passage consists of unseen lines, so it produces no chunks itself. Instead,
each later chunk is projected back onto the position where its lines first appeared.
Hashes only select candidate spans. Duplicates are confirmed by comparing their bytes.

This module uses only built-in DataFrame functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    flatten,
    inline,
    inline_outer,
    lead,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from landfall.llm.frames import (
    hint_shuffle_hash,
    document_key,
    stage,
    with_duplicate_key_totals,
)

_ROLLING_BASE = 1_103_515_245
_ROLLING_MODULUS = 2**31 - 1


def _with_lines(text_col: str, func: Callable[[Column], Column]) -> Column:
    """Bind the split text to a lambda variable so that loops in `func` do not split it again."""
    return transform(array(split(text_col, "\n")), func)[0]


def _lines_between(lines: Column, start: Column, stop: Column) -> Column:
    return F.slice(lines, start + 1, stop - start)


def _is_passage(line: Column, passage_words: int | None) -> Column:
    if passage_words is None:
        return lit(False)
    return (octet_length(line) > 2 * passage_words) & line.rlike(
        rf"^\s*+(?:\S++\s++){{{passage_words}}}\S"
    )


def _hash_lines(docs: DataFrame, passage_words: int | None) -> DataFrame:
    """Hash each non-blank line. `place` indexes non-blank lines and `number` indexes all lines."""

    def to_line_struct(line: Column, index: Column) -> Column:
        is_passage = _is_passage(line, passage_words)
        fields = (
            index.alias("number"),
            xxhash64(line).alias("hash"),
            is_passage.alias("passage"),
        )
        return when(btrim(line, lit(" \t\v\f\r")) != "", struct(*fields))

    line_structs = array_compact(transform(split("text", "\n"), to_line_struct))
    lines = docs.select(
        document_key().alias("doc"), line_structs.alias("lines")
    ).select("doc", posexplode_outer("lines").alias("place", "line"))
    return lines.where("place IS NOT NULL").select("doc", "place", "line.*")


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return repeated lines with their `origin`: the first occurrence's `doc` and line `shift`."""
    with_position = lines.withColumn("spot", struct("doc", "number"))
    duplicates = with_duplicate_key_totals(
        with_position, "hash", "doc", {"first": (F.min, "spot")}
    )
    origin = struct("first.doc", (col("first.number") - col("number")).alias("shift"))
    repeated_lines = duplicates.where("first < spot").select(
        *lines.columns, origin.alias("origin")
    )
    return repeated_lines.repartition("doc").distinct()


def _build_chunks(repeated_lines: DataFrame) -> DataFrame:
    """Return each chunk's line `span` and its `origins`, the candidates for its first occurrence.

    A group of lines cannot occur before all of them have appeared. The candidates are therefore the
    latest line origin in the chunk and the latest in the enclosing run of repeated lines.
    """
    doc_window = Window.partitionBy("doc").orderBy("place")

    def reduced_hash(offset: int) -> Column:
        return pmod(lead("hash", offset).over(doc_window), lit(_ROLLING_MODULUS))

    def rolling_hash(offset: int) -> Column:
        return (
            reduced_hash(offset - 1) * _ROLLING_BASE + reduced_hash(offset)
        ) % _ROLLING_MODULUS

    def is_contiguous(offset: int) -> Column:
        return lead("place", offset).over(doc_window).eqNullSafe(col("place") + offset)

    def max_over(column: str, partition_col: str) -> Column:
        return F.max(column).over(Window.partitionBy("doc", partition_col))

    def build_chunk(last_line_col: str, *origin_cols: str) -> Column:
        span = struct(
            col("number").alias("start"), (col(last_line_col) + 1).alias("stop")
        )
        return struct(
            span.alias("span"), array_distinct(array(*origin_cols)).alias("origins")
        )

    is_local_min = (rolling_hash(0) < rolling_hash(-1)) & (
        rolling_hash(0) < rolling_hash(1)
    )
    with_boundaries = repeated_lines.withColumns(
        {
            "opens": ~is_contiguous(-1),
            "starts": ~is_contiguous(-1)
            | (is_contiguous(-2) & is_contiguous(1) & is_local_min),
        }
    )
    with_ids = with_boundaries.withColumns(
        {
            "run": count_if("opens").over(doc_window),
            "chunk": count_if("starts").over(doc_window),
        }
    )
    with_origins = with_ids.withColumns(
        {
            "last": max_over("number", "chunk"),
            "chunk_origin": max_over("origin", "chunk"),
            "run_origin": max_over("origin", "run"),
        }
    )
    multi_line = when(
        expr("starts AND last > number"),
        build_chunk("last", "chunk_origin", "run_origin"),
    )
    single_line = when(col("passage"), build_chunk("number", "origin"))
    return with_origins.select(
        "doc", inline(array_compact(array(multi_line, single_line)))
    )


def _with_origin_spans(chunks: DataFrame) -> DataFrame:
    """Return the distinct union of chunk spans and the corresponding spans at their origins."""

    def shift_to_origin(origin: Column) -> Column:
        bounds = (
            (col("span")[field] + origin["shift"]).alias(field)
            for field in ("start", "stop")
        )
        return struct(origin["doc"].alias("doc"), struct(*bounds).alias("span"))

    spans = concat(array(struct("doc", "span")), transform("origins", shift_to_origin))
    return chunks.select(inline(spans)).where("span.start >= 0").distinct()


def _drop_nested_chunks(chunks: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("doc").orderBy("span.start", desc("span.stop"))
    prev_max_stop = F.max("span.stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunks.withColumn("reach", prev_max_stop).where(
        "reach IS NULL OR reach < span.stop"
    )


def _spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("doc").agg(sort_array(collect_list("span")).alias("spans"))


def _first_occurrences(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the first chunk for each distinct byte content, using map-side partial aggregation."""

    def extract_chunks(lines: Column) -> Column:
        def extract_chunk(span: Column) -> Column:
            text = array_join(_lines_between(lines, span["start"], span["stop"]), "\n")
            return struct(span.alias("span"), text.cast("binary").alias("content"))

        return transform("spans", extract_chunk)

    spans = hint_shuffle_hash(_spans_by_document(chunks))
    texts = docs.select(document_key().alias("doc"), "text").join(spans, "doc")
    with_content = texts.select(
        "doc", inline_outer(_with_lines("text", extract_chunks))
    )
    first_chunks = with_content.groupBy("content").agg(
        F.min(struct("doc", "span")).alias("first")
    )
    return first_chunks.select("first.*")


def _remaining_text(lines: Column) -> Column:
    starts = array_prepend(col("spans.stop"), 0)
    stops = array_append(col("spans.start"), size(lines))
    retained = zip_with(
        starts, stops, lambda start, stop: _lines_between(lines, start, stop)
    )
    return array_join(flatten(retained), "\n")


def remove_repeated_chunks(
    docs: DataFrame, passage_words: int | None = None, report: str | None = None
) -> DataFrame:
    """Return every row of `docs`, removing chunks of `text` that occur earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position in the text. An isolated repeated line is
    kept unless `passage_words` is set and the line has more words than that, which suits texts with
    one paragraph per line. Blank lines are removed only inside a removed chunk, and the first
    occurrence of a non-blank line is always kept. If set, `report` names an output column listing
    the `start` and `stop` line of each removed span.

    Null text stays null, and text with all lines removed becomes empty. Rows with the same id and
    text count as one document and get the same result. Null ids sort first. All other columns pass
    through regardless of name. Text length is not limited. Empty input produces empty output.
    """
    chunks = stage(
        _build_chunks(_find_repeated_lines(stage(_hash_lines(docs, passage_words))))
    )
    first_chunks = _first_occurrences(docs, _with_origin_spans(chunks))
    duplicate_chunks = chunks.join(first_chunks, ["doc", "span"], "left_anti")
    removals = hint_shuffle_hash(
        stage(_spans_by_document(_drop_nested_chunks(duplicate_chunks)))
    )

    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    is_unchanged = col("spans").isNull()
    text = when(is_unchanged, col("row.text")).otherwise(
        _with_lines("row.text", _remaining_text)
    )
    cleaned = col("row").withField("text", text)
    if report:
        cleaned = cleaned.withField(report, coalesce("spans", array()))
    return (
        keyed_docs.join(removals, "doc", "left")
        .select(cleaned.alias("row"))
        .select("row.*")
    )
