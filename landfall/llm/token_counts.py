"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for the corpus's most frequent pre-tokens.
The second is a cache in each Python worker. Only pre-tokens that miss both tiers are encoded. Both
have a fixed size, and neither texts nor pre-tokens are shuffled.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landfall.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_offsets,
    iter_text_blocks,
    unpack,
)
from landfall.llm.pre_tokens import (
    KEY_LIMBS,
    PieceTable,
    is_complete_key,
    hash_keys,
    decode_keys,
    get_or_build_per_worker,
    piece_encoder,
    read_tokenizer,
)

FREQUENT_PRE_TOKENS = 2**15
CACHE_SLOTS = 2**21

# Pre-token keys and their frequencies.
_Summary = tuple[np.ndarray, np.ndarray]


def _merge_top_counts(first: _Summary, second: _Summary, entries: int) -> _Summary:
    keys, counts = (np.concatenate(parts, axis=-1) for parts in zip(first, second))
    hashes = hash_keys(keys)
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    totals = np.diff(lengths_to_offsets(counts[order])[offsets])
    top_indices = np.argsort(-totals)[:entries]
    return keys[:, order[offsets[top_indices]]], totals[top_indices]


def build_frequent_length_table(
    docs: DataFrame, tokenizer: str, entries: int = FREQUENT_PRE_TOKENS
) -> PieceTable:
    """Build the first-tier table of token counts for the top `entries` pre-tokens in `docs`.

    Each task reduces its texts to a frequency summary of at most that size, and tree aggregation
    merges the summaries. The table takes 100 bytes per entry. It affects only performance, never
    the resulting counts.
    """
    definition = read_tokenizer(tokenizer)
    broadcast_args = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    merge = functools.partial(_merge_top_counts, entries=entries)
    empty_summary = np.zeros((KEY_LIMBS, 0), np.uint64), np.zeros(0, np.int64)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = empty_summary
        for block in iter_text_blocks(batches):
            keys = (
                get_or_build_per_worker(broadcast_args, piece_encoder)
                .cut(block["text"])
                .keys
            )
            summary = merge(summary, (keys, is_complete_key(keys).astype(np.int64)))
        yield pa.record_batch(
            {"keys": [pack(summary[0].ravel())], "counts": [pack(summary[1])]}
        )

    def merge_row(summary: _Summary, row: tuple[bytes, bytes]) -> _Summary:
        keys, counts = map(unpack, row)
        return merge(summary, (keys.view(np.uint64).reshape(KEY_LIMBS, -1), counts))

    summaries = docs.select("text").mapInArrow(
        summarize_batches, "keys binary, counts binary"
    )
    keys, _ = summaries.rdd.treeAggregate(empty_summary, merge_row, merge, depth=3)
    keys = keys[:, is_complete_key(keys)]
    encoded = piece_encoder(definition).encode(decode_keys(keys))
    table = PieceTable.empty((4 * entries,), np.uint8)
    table.put(keys, np.fromiter(map(len, encoded), np.int64))
    return table


class _TokenCounter:
    def __init__(
        self,
        definition: str | bytes,
        keys: np.ndarray,
        lengths: np.ndarray,
        cache_slots: int,
    ):
        self.encoder = piece_encoder(definition)
        self.frequent = PieceTable(keys, lengths)
        self.recent = PieceTable.empty((cache_slots,), np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces = self.encoder.cut(texts)
        table_lengths, table_misses = self.frequent.get(pieces.keys)
        lengths = table_lengths.astype(np.int64)
        lengths[table_misses], cache_misses = self.recent.get(
            pieces.keys[:, table_misses]
        )
        distinct_pieces, keys, inverse_indices = pieces.distinct(
            table_misses[cache_misses]
        )
        encoded_lengths = np.fromiter(
            map(len, self.encoder.encode(distinct_pieces)), np.int64
        )
        self.recent.put(keys, encoded_lengths)
        lengths[table_misses[cache_misses]] = encoded_lengths[inverse_indices]
        return np.diff(lengths_to_offsets(lengths)[pieces.offsets])


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    frequent_table: PieceTable | None = None,
    cache_slots: int = CACHE_SLOTS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, matching the tokenizer library's counts.

    No BOS or EOS token is added, and special token strings in a text are treated as special tokens.
    Pass a `frequent_table` from an earlier corpus to save a pass over this one.

    Null texts count as empty. Null ids and duplicate rows are passed through, and other columns
    are ignored. Texts are never truncated, and empty input returns no rows.
    """
    if frequent_table is None:
        frequent_table = build_frequent_length_table(docs, tokenizer)
    broadcast_args = docs.sparkSession.sparkContext.broadcast(
        {
            "definition": read_tokenizer(tokenizer),
            "keys": frequent_table.keys,
            "lengths": frequent_table.values,
            "cache_slots": cache_slots,
        }
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].cast(pa.int64()),
                    "n_bytes": pc.binary_length(block["text"])
                    .fill_null(0)
                    .cast(pa.int64()),
                    "n_tokens": get_or_build_per_worker(
                        broadcast_args, _TokenCounter
                    ).count(block["text"]),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
