"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with exactly g free slots. Each piece is placed to minimize
the sum of N(g) squared (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
This keeps a wide range of gap sizes available, so that later pieces can find an exact fit.
"""

from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from landfall.llm.arrays import lengths_to_offsets, concat_ranges, iter_text_blocks
from landfall.llm.frames import stage
from landfall.llm.pre_tokens import (
    PieceTable,
    get_or_build_per_worker,
    piece_encoder,
    read_tokenizer,
)

SEQUENCE_TOKENS = 2048
# Approximate number of pieces per task. Each task leaves about one partially filled sequence.
GROUP_PIECES = 2**14

_CACHE_SLOTS = 2**20
_CACHED_IDS = 11
_NO_FIT = 2**40


class _Tokenizer:
    """Batch tokenizer with a pre-token cache. Each entry holds an id count followed by the ids."""

    def __init__(self, definition: str | bytes):
        self.encoder = piece_encoder(definition)
        id_type = np.min_scalar_type(self.encoder.largest_id)
        self.cache = PieceTable.empty((_CACHE_SLOTS, 1 + _CACHED_IDS), id_type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pre_tokens = self.encoder.cut(texts)
        cached, misses = self.cache.get(pre_tokens.keys)
        distinct, keys, codes = pre_tokens.distinct(misses)
        encoded = pa.array(self.encoder.encode(distinct), pa.large_list(pa.uint32()))
        new_ids = encoded.values.to_numpy()
        new_offsets = encoded.offsets.to_numpy()
        self._remember(keys, new_ids, new_offsets)

        id_buffer = np.concatenate([cached.ravel(), new_ids.astype(cached.dtype)])
        starts = np.arange(1, cached.size, 1 + _CACHED_IDS)
        counts = cached[:, 0].astype(np.int64)
        starts[misses] = cached.size + new_offsets[codes]
        counts[misses] = np.diff(new_offsets)[codes]
        return (
            id_buffer[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[pre_tokens.offsets],
        )

    def _remember(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        cacheable = np.flatnonzero(np.diff(offsets) <= _CACHED_IDS)
        counts = np.diff(offsets)[cacheable]
        entries = np.zeros((len(cacheable), 1 + _CACHED_IDS), self.cache.values.dtype)
        entries[:, 0] = counts
        id_mask = np.arange(_CACHED_IDS) < counts[:, None]
        entries[:, 1:][id_mask] = ids[concat_ranges(offsets[cacheable], counts)]
        self.cache.put(keys[:, cacheable], entries)


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian unsigned 32-bit integers). Null or empty text produces only the EOS token.
    Null ids pass through, duplicate rows are each processed, and other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer)}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids, offsets = get_or_build_per_worker(
                tokenizer_broadcast, _Tokenizer
            ).encode(block["text"])
            ids_with_eos = np.insert(ids.astype("<u4"), offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(block)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(doc_lengths), piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(lengths)),
                pa.py_buffer(ids_with_eos),
            ]
            token_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].cast(pa.int64()).take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": token_ids.cast(pa.binary()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def sum_of_squares_placement(
    lengths: np.ndarray, capacity: int, duplicate_indices: Container[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's sequence index and offset.

    Ties go to the smallest gap. A new sequence is opened only when no open one has room: the whole
    input is known, so there is no need to reserve gaps for future pieces. `duplicate_indices` marks
    items that duplicate the previous item; duplicates are never placed in the same sequence.
    """
    open_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in open_counts]
    placements = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    deferred: list[tuple[int, int]] = []
    for index, length in enumerate(lengths.tolist()):
        while deferred and index not in duplicate_indices:
            sequence, gap = deferred.pop()
            sequences_by_gap[gap].append(sequence)
            open_counts[gap] += 1
        old_gap_counts = open_counts[length:]
        new_gap_counts = open_counts[: capacity + 1 - length]
        cost_delta = 2 * (new_gap_counts - old_gap_counts) + 2
        cost_delta[0] -= 1  # A sequence that becomes full is no longer counted.
        cost_delta[old_gap_counts == 0] = _NO_FIT
        gap = length + int(cost_delta.argmin())
        if sequences_by_gap[gap]:
            sequence = sequences_by_gap[gap].pop()
            open_counts[gap] -= 1
        else:
            sequence = num_sequences
            gap = capacity
            num_sequences = num_sequences + 1
        placements[:, index] = sequence, capacity - gap
        if gap > length:
            deferred.append((sequence, gap - length))
    return placements[0], placements[1]


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length` columns.

    Pieces are hash-partitioned into groups of about `group_pieces`, regardless of source, and each
    group is packed longest first. Ties are broken by `doc_id` and `piece` for deterministic output.

    Every row is placed exactly once. Rows with a non-null id that match on all three columns are
    duplicates and never share a sequence. Existing `sequence_id` and `offset` columns are replaced;
    other columns pass through. A length that is null or outside 1 to `capacity` fails the job.
    Empty input produces empty output.
    """
    staged = stage(pieces.drop("sequence_id", "offset"))
    num_groups = max(1, -(-staged.count() // group_pieces))
    group_id = pmod(xxhash64("doc_id", "piece", "length"), lit(num_groups))
    bucketed = staged.withColumn("sequence_id", group_id)
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by(sort_keys)
        lengths = ordered["length"].fill_null(0).to_numpy()
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"every piece must have from 1 to {capacity} tokens")
        equals_prev = [
            pc.equal(ordered[c][1:], ordered[c][:-1]).fill_null(False)
            for c, _ in sort_keys
        ]
        duplicate_indices = set(np.flatnonzero(np.all(equals_prev, axis=0)) + 1)
        sequences, offsets = sum_of_squares_placement(
            lengths, capacity, duplicate_indices
        )
        sequence_ids = pc.add(ordered["sequence_id"], pa.array(sequences * num_groups))
        packed = ordered.set_column(
            ordered.num_columns - 1, "sequence_id", sequence_ids
        )
        return packed.append_column("offset", pa.array(offsets))

    schema = StructType(list(bucketed.schema)).add("offset", "long").toNullable()
    return bucketed.groupBy("sequence_id").applyInArrow(pack_group, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token `ids` and each piece's doc and offset."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
