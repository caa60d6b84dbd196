"""SentencePiece encoding via a lookup table of distinct chunks, plus decoding.

SentencePiece replaces each space with a marker. If markers only appear at the start of pieces, no
merge crosses a word boundary, so a text's token ids are the concatenation of its chunks' ids.

1. Count the chunks across all texts and tokenize each distinct chunk once.
2. Broadcast a size-bounded set of frequent chunks. Reduce each text to an `outline`: the ranks of
   its frequent chunks, with a placeholder (`_GAP`) for each rare chunk.
3. Join the rare chunks with the table and merge their ids back into the outline by position.

This avoids shuffling the texts and keeps frequent words out of the join keys. The table can be
saved and extended incrementally, so a later crawl only tokenizes previously unseen chunks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, sort_array, struct
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from landfall import limits
from landfall.llm.arrays import (
    to_binary_array,
    from_varints,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    iter_text_blocks,
    to_varints,
    to_utf8_buffer,
)
from landfall.llm.frames import hint_shuffle_hash, document_key, stage
from landfall.llm.pre_tokens import get_or_build_per_worker, read_tokenizer
from landfall.llm.words import hash_spans
from landfall.operators.lookup import Lookup
from landfall.sources.scratch import release
from landfall.sources.store import Store

# Broadcast chunks with a frequency of at least 1 in N, most frequent first, up to the byte budget.
FREQUENT_ONE_IN = 2**23
FREQUENT_BYTES = 2**25

_MARK = "▁"
# Protobuf fields appended to a model to disable its character map, dummy prefix and trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_ENTRY_BYTES = "octet_length(chunk) + octet_length(ids) + 16"
_LARGEST_FREQUENT_ENTRY = 1024
_COUNTED_BYTES_AT_ONCE = 2**23
_IDS_AT_ONCE = 2**18
_GAP = 0


class _SentencePieceModel:
    """A SentencePiece model and the boundaries at which its normalized text can be safely split."""

    def __init__(self, definition: bytes):
        self.whole = SentencePieceProcessor(model_proto=definition)
        self.marked = SentencePieceProcessor(model_proto=definition + _NO_NORMALIZATION)
        ids = list(range(len(self.whole)))
        pieces = self.whole.id_to_piece(ids)
        # BPE scores are integer ranks. Never split for unigram: rounding depends on the whole text.
        is_bpe = all(self.whole.get_score(piece_id).is_integer() for piece_id in ids)
        marker_is_prefix = _MARK in pieces and not any(
            _MARK in p.lstrip(_MARK) for p in pieces
        )
        self.cuts_at_marks = is_bpe and marker_is_prefix
        self.cuts_at_lines = (
            is_bpe and "<0x0A>" in pieces and "\n" not in "".join(pieces)
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts, returning the chunks and each text's offset into them."""
        normalized = self.whole.normalize(
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        data, text_offsets = to_utf8_buffer(pa.array(normalized, pa.large_binary()))
        is_boundary = (data == ord("\n")) & self.cuts_at_lines
        if self.cuts_at_marks:
            first, second, third = _MARK.encode()
            markers = np.flatnonzero(data == first)
            markers = markers[
                (data[markers + 1] == second) & (data[markers + 2] == third)
            ]
            is_boundary[markers[np.diff(markers, prepend=-4) > 3]] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).cast(pa.binary()), np.searchsorted(
            boundaries, text_offsets
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Tokenize each normalized chunk into varint-encoded ids."""
        encoded = self.marked.encode(chunks.to_pylist(), num_threads=1)
        ids = pa.array(encoded, pa.large_list(pa.uint32()))
        return to_varints(ids.values.to_numpy(), ids.offsets.to_numpy())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ends = ids.value_lengths().fill_null(0).to_numpy().cumsum()
        id_lists = np.split(ids.flatten().to_numpy(), ends)[:-1]
        return pa.array(
            [self.whole.decode(row_ids.tolist()) for row_ids in id_lists], pa.string()
        )


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(chunks)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


class _FrequentChunks:
    """Hash index over the broadcast part of the chunk table. Ranks are 1-based."""

    def __init__(self, chunks: pa.Array, ids: pa.Array):
        hashes = _hash_chunks(chunks)
        self.chunks = chunks
        self.by_hash = np.argsort(hashes)
        self.hashes = np.sort(hashes)
        self.ids, self.offsets = from_varints(ids)

    def ranks(self, chunks: pa.Array) -> np.ndarray:
        """Look up each chunk's rank, or `_GAP`. Compares bytes to rule out hash collisions."""
        if not len(self.chunks):
            return np.full(len(chunks), _GAP)
        encoded = chunks.dictionary_encode()
        positions = np.searchsorted(self.hashes, _hash_chunks(encoded.dictionary))
        entries = self.by_hash.take(positions, mode="clip")
        is_match = pc.equal(self.chunks.take(entries), encoded.dictionary)
        return np.where(is_match, entries + 1, _GAP).astype(np.uint32)[encoded.indices]

    def fill(self, outlines: pa.Array, rare_chunk_ids: pa.ListArray) -> pa.ListArray:
        """Expand outlines to token ids, replacing placeholders with `rare_chunk_ids` in order."""
        ranks, text_offsets = from_varints(outlines)
        rare_ids, rare_offsets = from_varints(rare_chunk_ids.flatten())
        entries = ranks.astype(np.int64) - 1
        gaps = np.flatnonzero(ranks == _GAP)
        if len(gaps) != len(rare_offsets) - 1:
            raise ValueError("a text holds a chunk that the table was not built from")
        entries[gaps] = len(self.chunks) + np.arange(len(gaps))
        starts = np.append(self.offsets[:-1], len(self.ids) + rare_offsets)
        sizes = starts[entries + 1] - starts[entries]
        ids = np.append(self.ids, rare_ids)[
            concat_ranges(starts[entries], sizes)
        ].astype(np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes)[text_offsets].astype(np.int32), ids
        )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    if not path.endswith(".model"):
        raise ValueError(f"{path} is not a SentencePiece .model file")
    return spark.sparkContext.broadcast({"definition": read_tokenizer(path)})


def _model_digest(model: Broadcast) -> str:
    return hashlib.sha256(model.value["definition"]).hexdigest()


def _count_chunks(docs: DataFrame, model: Broadcast) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = get_or_build_per_worker(model, _SentencePieceModel).cut
        for block in iter_text_blocks(batches, _COUNTED_BYTES_AT_ONCE):
            chunks = pa.chunked_array(
                split(part["text"])[0] for part in iter_text_blocks([block])
            )
            yield pa.record_batch(chunks.value_counts().flatten(), ["chunk", "count"])

    partial_counts = docs.select("text").mapInArrow(
        count_batches, "chunk binary, count long"
    )
    return partial_counts.groupBy("chunk").agg(F.sum("count").alias("count"))


def _segmented(distinct: DataFrame, model: Broadcast) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "ids",
                get_or_build_per_worker(model, _SentencePieceModel).segment(
                    batch["chunk"]
                ),
            )

    return distinct.mapInArrow(tokenize_batches, "chunk binary, count long, ids binary")


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Select `text` and a join key, `doc`. Uses only `doc_id` if unique, to reduce shuffle size."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    is_unique = texts.groupBy("doc_id").count().where("count > 1").isEmpty()
    return texts.select(
        (struct("doc_id") if is_unique else document_key()).alias("doc"), "text"
    )


def _broadcast_condition(entries: DataFrame, one_in: int, byte_budget: int) -> str:
    """Build the SQL predicate for entries to broadcast, using at most 512 frequency buckets."""
    size_filter = f"{_ENTRY_BYTES} <= {_LARGEST_FREQUENT_ENTRY}"
    buckets = entries.where(size_filter).groupBy(expr("floor(8 * log2(count)) AS band"))
    agg_exprs = (
        "min(count) AS least",
        "sum(count) AS chunks",
        f"sum({_ENTRY_BYTES}) AS size",
    )
    histogram = sorted(buckets.agg(*map(expr, agg_exprs)).collect(), reverse=True)
    min_count = max(sum(bucket.chunks for bucket in histogram) / one_in, 2)
    condition = "false"
    for bucket in histogram:
        if bucket.least < min_count or (byte_budget := byte_budget - bucket.size) < 0:
            break
        condition = f"(count >= {bucket.least} AND {size_filter})"
    return condition


@dataclass(frozen=True)
class ChunkTable:
    """Materialized `entries` with the `count` and token `ids` of each distinct corpus `chunk`."""

    model: Broadcast
    entries: DataFrame
    frequent: Broadcast
    rare: Lookup

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        model_path: str,
        frequent_one_in: int = FREQUENT_ONE_IN,
        frequent_bytes: int = FREQUENT_BYTES,
    ) -> Self:
        """Count the chunks in each full `text` and tokenize each distinct chunk once.

        A newline also starts a chunk if no piece contains one. For unigram models and models whose
        pieces can span whitespace markers, chunks are lines or whole texts: still exact, but no
        faster. The two limits only control which entries are broadcast.
        """
        model = _broadcast_model(docs.sparkSession, model_path)
        entries = stage(_segmented(_count_chunks(docs, model), model))
        return cls._over(model, entries, frequent_one_in, frequent_bytes)

    @classmethod
    def load(cls, store: Store, model_path: str, **frequent_limits: int) -> Self:
        """Load a saved table. Raises ValueError if it was built with a different model."""
        model = _broadcast_model(store.spark, model_path)
        if _model_digest(model) != store.facts["model_sha256"]:
            raise ValueError(
                f"the chunks in {store.location} were not segmented by {model_path}"
            )
        return cls._over(model, store.read("chunks"), **frequent_limits)

    def save(self, store: Store) -> None:
        """Write the entries to the `chunks` table."""
        store.write("chunks", self.entries)
        store.facts["model_sha256"] = _model_digest(self.model)

    def extended(self, docs: DataFrame, **frequent_limits: int) -> Self:
        """Return a table incrementally updated with `docs`, equivalent to a full rebuild."""
        new_counts = _count_chunks(docs, self.model).withColumnRenamed("count", "more")
        joined = self.entries.join(new_counts, "chunk", "full")
        merged = stage(
            joined.selectExpr("chunk", "nvl(count, 0) + nvl(more, 0) AS count", "ids")
        )
        new_entries = _segmented(merged.where("ids IS NULL").drop("ids"), self.model)
        entries = stage(merged.where("ids IS NOT NULL").union(new_entries))
        release(merged)
        return self._over(self.model, entries, **frequent_limits)

    @classmethod
    def _over(
        cls,
        model: Broadcast,
        entries: DataFrame,
        frequent_one_in: int = FREQUENT_ONE_IN,
        frequent_bytes: int = FREQUENT_BYTES,
    ) -> Self:
        spark = entries.sparkSession
        is_frequent = _broadcast_condition(entries, frequent_one_in, frequent_bytes)
        top_entries = (
            entries.where(is_frequent).toArrow().sort_by([("count", "descending")])
        )
        frequent = {
            "chunks": top_entries["chunk"].combine_chunks(),
            "ids": top_entries["ids"].combine_chunks(),
        }
        # A chunk that is too long to broadcast can still be a skewed join key.
        hot_keys = entries.where(
            f"NOT {is_frequent} AND count > {limits.get_skew_threshold(spark)}"
        )
        rare = Lookup.unbounded(entries.drop("count"), ["chunk"]).asked_by(
            hot_keys, "count"
        )
        return cls(model, entries, spark.sparkContext.broadcast(frequent), rare)

    def encode(self, docs: DataFrame, and_decode: bool = False) -> DataFrame:
        """Return `doc_id` and `ids` for documents the table was built from. See `encode_texts`."""
        model, frequent = self.model, self.frequent

        def rank_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for block in iter_text_blocks(batches):
                chunks, offsets = get_or_build_per_worker(
                    model, _SentencePieceModel
                ).cut(block["text"])
                yield block["doc"], chunks, get_or_build_per_worker(
                    frequent, _FrequentChunks
                ).ranks(chunks), offsets

        def extract_rare_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, chunks, ranks, offsets in rank_chunks(batches):
                gaps = np.flatnonzero(ranks == _GAP)
                doc_indices = np.searchsorted(offsets, gaps, "right") - 1
                columns = [
                    keys.take(doc_indices),
                    gaps - offsets[doc_indices],
                    chunks.take(gaps),
                ]
                yield pa.record_batch(columns, ["doc", "position", "chunk"])

        def build_outlines(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, _, ranks, offsets in rank_chunks(batches):
                yield pa.record_batch(
                    {"doc": keys, "outline": to_varints(ranks, offsets)}
                )

        def expand_outlines(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = pc.binary_length(batch["outline"]).to_numpy()
                for block in (
                    batch[rows] for rows in slice_by_weight(sizes, _IDS_AT_ONCE)
                ):
                    ids = get_or_build_per_worker(frequent, _FrequentChunks).fill(
                        block["outline"], block["fillings"]
                    )
                    text = (
                        {
                            "text": get_or_build_per_worker(
                                model, _SentencePieceModel
                            ).decode(ids)
                        }
                        if and_decode
                        else {}
                    )
                    yield pa.record_batch(
                        {"doc_id": block["doc_id"], "ids": ids, **text}
                    )

        texts = _with_document_key(docs)
        key_ddl = f"doc {texts.schema['doc'].dataType.simpleString()}"
        rare_chunks = texts.mapInArrow(
            extract_rare_chunks, f"{key_ddl}, position long, chunk binary"
        )
        rare_ids = stage(self.rare.join(rare_chunks, "inner").drop("chunk"))
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_ids_by_doc = stage(
            rare_ids.groupBy("doc").agg(ordered_ids.alias("fillings"))
        )
        release(rare_ids)
        outlines = texts.mapInArrow(build_outlines, f"{key_ddl}, outline binary")
        joined = outlines.join(hint_shuffle_hash(rare_ids_by_doc), "doc", "left")
        projected = joined.select("doc.doc_id", "outline", "fillings")
        schema = "doc_id long, ids array<int>"
        return projected.mapInArrow(
            expand_outlines, f"{schema}, text string" if and_decode else schema
        )


def encode_texts(
    docs: DataFrame, model_path: str, and_decode: bool = False
) -> DataFrame:
    """Return `doc_id` and the SentencePiece `ids` of each full `text`, without BOS or EOS tokens.

    `and_decode` adds the `text` that `decode_ids` would return, without a separate pass.

    Null or empty texts produce no ids, and long texts are never truncated. Tied merges are applied
    leftmost first. Each input row produces one output row, even with a null or duplicate id, so
    empty input gives empty output. Other columns are ignored.
    """
    table = ChunkTable.build(docs, model_path)
    encoded = table.encode(docs, and_decode)
    release(table.entries)
    return encoded


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace each row's `ids` with the `text` decoded by SentencePiece.

    Empty or null `ids` decode to an empty string, and an out-of-vocabulary id fails the job. Other
    columns are preserved, except for an existing `text`. Empty input gives empty output.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for block in (batch[rows] for rows in slice_by_weight(sizes, _IDS_AT_ONCE)):
                texts = get_or_build_per_worker(model, _SentencePieceModel).decode(
                    block["ids"]
                )
                yield block.append_column("text", texts).drop_columns("ids")

    input_df = encoded.drop("text")
    # Spark cannot pass column names containing dots to Python, so rename columns by position.
    renamed = input_df.toDF(
        *(c if c == "ids" else f"_{i}" for i, c in enumerate(input_df.columns))
    )
    schema = StructType(list(renamed.drop("ids").schema)).add("text", "string")
    return renamed.mapInArrow(decode_batches, schema).toDF(
        *input_df.drop("ids").columns, "text"
    )
