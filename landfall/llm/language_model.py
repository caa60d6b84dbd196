"""A word bigram model with modified Kneser-Ney smoothing, trained and applied with Spark.

Unigrams and bigrams are stored with their counts and costs as shards of sorted hashes. Both grow
with the corpus, so no task holds more than one shard. Documents are scored by routing n-gram
lookups to the shards, except for frequent n-grams, which are bounded in number and broadcast.

Counting and scoring process half of the shards per pass. This reads the input twice but halves the
peak shuffle size on the executors' disks.
"""

import functools
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landfall.llm.arrays import mix64, pack, run_offsets, iter_text_blocks, unpack
from landfall.llm.frames import get_shuffle_partitions, stage
from landfall.llm.kneser_ney import (
    SUMMARY_LENGTH,
    UNITS_PER_BIT,
    Smoothing,
    summarize,
    tally,
)
from landfall.llm.pair_counts import (
    ALONE,
    BLOCK_BYTES,
    PASSES,
    Codebook,
    broadcast_frequent_words,
    count_pairs,
    indices_for_pass,
    hash_pairs,
    extract_pairs,
)
from landfall.llm.shards import (
    KEY_BITS,
    RUN_SCHEMA,
    Batches,
    Run,
    sum_by_key,
    split_by_shard,
    collect_run,
    partition_run,
    route_to_shards,
    deliveries,
    map_to_rows,
    merge_runs,
    pack_keys,
    iter_rows,
    run_to_row,
    unpack_keys,
    unpack_run,
)
from landfall.sources.scratch import release
from landfall.sources.store import Store

# An n-gram is frequent if it occurs at least once per this many tokens, which bounds their number.
FREQUENT_ONE_IN = 2**21
# Approximate maximum number of input words per shard, used to choose the shard count.
SHARD_WORDS = 2**21

# Lookup requests keep this many hash bits beyond those needed to index the model's entries. This
# holds the collision rate at about one lookup in a million, regardless of model size.
_GUARD_BITS = 20
_REQUEST_SCHEMA = f"{RUN_SCHEMA}, owners binary, doc_ids binary"
_METADATA_FIELDS = "shards", "tokens", "entries", "unknown_cost"


def _unpack_entries(values: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return a shard's sorted word keys and its n-gram arrays for `tally` and `Smoothing.costs`."""
    word_keys, (prev_ids, word_ids) = np.unique(values[1:], return_inverse=True)
    return word_keys, (prev_ids, word_ids, values[0], values[1] == ALONE)


def _reduced_shard_count(shards: int) -> int:
    """Return the shard count for words or documents, which are far fewer than bigrams."""
    return -(-shards // 8)


def _run_in_passes(run_pass: Callable[[int], DataFrame]) -> list[DataFrame]:
    """Call `run_pass` for each pass, materializing its result before the next pass starts."""
    return [stage(run_pass(pass_index)) for pass_index in range(PASSES)]


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda acc, df: acc.union(df), dfs)


def _partial_word_stats(
    counts: DataFrame, codes: Broadcast, word_shards: int
) -> DataFrame:
    """Compute partial word statistics per count shard, recording the source shard as `sender`."""

    def emit_partial_stats(batches: Batches) -> Iterator[dict]:
        codebook = Codebook(codes.value)
        for row in iter_rows(batches):
            word_keys, entries = _unpack_entries(codebook.run(unpack_run(row))[1])
            for message in partition_run(
                word_keys, tally(*entries, len(word_keys)), word_shards
            ):
                yield message | {"sender": row["shard"]}

    return map_to_rows(counts, emit_partial_stats, f"{RUN_SCHEMA}, sender long")


def _fit_smoothing(word_stats: DataFrame, leave_one_out: bool) -> Smoothing:
    """Aggregate word statistics into smoothing parameters, collecting only 12 values per shard."""

    def summarize_shards(batches: Batches) -> Iterator[dict]:
        for row in iter_rows(batches):
            yield run_to_row(
                0, np.arange(SUMMARY_LENGTH), summarize(unpack_run(row)[1])
            )

    indices, (sums,) = collect_run(map_to_rows(word_stats, summarize_shards))
    summary = np.zeros(SUMMARY_LENGTH, np.int64)
    summary[indices] = sums
    return Smoothing.of(summary, leave_one_out)


def _with_costs(
    counts: DataFrame,
    codes: Broadcast,
    partial_stats: DataFrame,
    word_stats: DataFrame,
    smoothing: Smoothing,
    shards: int,
) -> DataFrame:
    """Send each count shard the merged statistics for its words and compute its n-gram costs."""

    def look_up_word_stats(batches: Batches) -> Iterator[dict]:
        for (word_keys, merged_stats), messages in deliveries(batches):
            for message in messages:
                requested_keys = unpack_keys(message["keys"])
                yield run_to_row(
                    message["sender"],
                    requested_keys,
                    merged_stats[:, np.searchsorted(word_keys, requested_keys)],
                )

    def compute_costs(batches: Batches) -> Iterator[dict]:
        codebook = Codebook(codes.value)
        for packed, replies in deliveries(batches):
            hashes, values = codebook.run(packed)
            _, entries = _unpack_entries(values)
            _, merged_stats = sum_by_key(map(unpack_run, replies))
            costs = smoothing.costs(*entries, merged_stats)
            yield from partition_run(hashes, np.vstack([costs, values[0]]), shards)

    replies = map_to_rows(
        route_to_shards(partial_stats.drop("values"), word_stats), look_up_word_stats
    )
    return map_to_rows(route_to_shards(replies, counts), compute_costs)


@dataclass(frozen=True)
class LanguageModel:
    """A stored n-gram table (one row of sorted hashes, costs and counts per shard) and metadata."""

    ngrams: DataFrame
    shards: int
    tokens: int
    entries: int
    unknown_cost: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        leave_one_out: bool = False,
        shards: int | None = None,
        words: int | None = None,
    ) -> Self:
        """Fit the model on all unigrams and bigrams in `text`. Null text is treated as empty.

        A `leave_one_out` model is only valid for scoring its training documents. It excludes each
        occurrence from the counts when scoring it, so gibberish cannot improve its own score.
        Singleton bigrams are then effectively unseen and need not be stored.

        A task holds one shard at a time. By default `shards` is derived from the corpus word count
        `words`, which is estimated from the text size in bytes if omitted.
        """
        spark = docs.sparkSession
        if words is None:
            (words,) = docs.selectExpr("nvl(sum(octet_length(text)), 0) div 5").first()
        shards = shards or max(
            PASSES * get_shuffle_partitions(spark), -(-words // SHARD_WORDS)
        )
        codes = broadcast_frequent_words(docs, words)
        pass_counts = _run_in_passes(
            lambda pass_index: count_pairs(
                docs, codes, shards, pass_index, 1 + leave_one_out
            )
        )
        counts = _union_all(pass_counts)
        partial_stats = _partial_word_stats(counts, codes, _reduced_shard_count(shards))
        word_stats = stage(merge_runs(partial_stats))
        smoothing = _fit_smoothing(word_stats, leave_one_out)
        ngrams = stage(
            _with_costs(counts, codes, partial_stats, word_stats, smoothing, shards)
        )
        release(*pass_counts, word_stats)
        return cls(
            ngrams, shards, smoothing.tokens, smoothing.entries, smoothing.unknown_cost
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a model written by `save`."""
        return cls(
            store.read("ngrams"),
            **{name: store.facts[name] for name in _METADATA_FIELDS},
        )

    def save(self, store: Store) -> None:
        """Save the model, so that one trained on trusted text can score other corpora later."""
        store.write("ngrams", self.ngrams)
        store.facts.update({name: getattr(self, name) for name in _METADATA_FIELDS})

    def surprisal(
        self, docs: DataFrame, frequent_one_in: int = FREQUENT_ONE_IN
    ) -> DataFrame:
        """Return `doc_id` and `bits`, the negative log2 probability of the document's full text.

        Frequent n-grams are scored map-side from a broadcast, so hot keys never reach a shard.
        Rows with the same id are summed. Rows with a null id or no words are dropped.
        """
        sc = docs.sparkSession.sparkContext
        frequent_costs = sc.broadcast(
            self._costs_of_frequent(self.tokens / frequent_one_in)
        )

        def sum_document_costs(batches: Batches) -> Batches:
            doc_ids, (costs,) = sum_by_key(map(unpack_run, iter_rows(batches)))
            yield pa.record_batch({"doc_id": doc_ids, "bits": costs / UNITS_PER_BIT})

        valid_docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
        partial_costs = _union_all(
            _run_in_passes(
                lambda pass_index: self._charge(valid_docs, frequent_costs, pass_index)
            )
        )
        return partial_costs.repartition("shard").mapInArrow(
            sum_document_costs, "doc_id long, bits double"
        )

    def _charge(
        self, docs: DataFrame, frequent_costs: Broadcast, pass_index: int
    ) -> DataFrame:
        """Compute partial document costs for one pass. The first pass adds each token's base cost."""
        shards = self.shards
        base_cost = 0 if pass_index else self.unknown_cost
        dropped_bits = max(KEY_BITS - self.entries.bit_length() - _GUARD_BITS, 0)

        def emit_costs_and_requests(batches: Batches) -> Iterator[dict]:
            for block in iter_text_blocks(batches, BLOCK_BYTES):
                doc_ids = block["doc_id"].to_numpy().astype(np.int64)
                token_counts, local_costs, hashes, row_indices = _score_frequent_ngrams(
                    block, frequent_costs.value, shards, pass_index
                )
                has_tokens = token_counts > 0
                yield from _shard_document_costs(
                    doc_ids[has_tokens],
                    (local_costs + base_cost * token_counts)[has_tokens],
                    shards,
                )
                for shard, part in split_by_shard(hashes, shards):
                    yield _build_lookup_request(
                        shard, hashes[part] >> dropped_bits, doc_ids[row_indices[part]]
                    )

        def resolve_requests(batches: Batches) -> Iterator[dict]:
            doc_ids, (costs,) = sum_by_key(
                _resolve_lookup_requests(batches, dropped_bits)
            )
            return _shard_document_costs(doc_ids, costs, shards)

        pass_ngrams = self.ngrams.where(f"shard % {PASSES} = {pass_index}")
        return map_to_rows(
            route_to_shards(
                map_to_rows(docs, emit_costs_and_requests, _REQUEST_SCHEMA), pass_ngrams
            ),
            resolve_requests,
        )

    def _costs_of_frequent(self, min_count: float) -> Run:
        def filter_frequent(batches: Batches) -> Iterator[dict]:
            for hashes, (costs, counts) in map(unpack_run, iter_rows(batches)):
                yield from partition_run(
                    hashes[counts >= min_count], costs[counts >= min_count], 1
                )

        return collect_run(map_to_rows(self.ngrams, filter_frequent))


def _look_up_costs(
    cost_table: Run, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost of each query hash and a mask of the missing hashes, which cost 0."""
    hashes, (costs, *_) = cost_table
    if not len(hashes):
        return np.zeros_like(query_hashes), np.ones(len(query_hashes), bool)
    indices = np.searchsorted(hashes, query_hashes).clip(max=len(hashes) - 1)
    is_missing = hashes[indices] != query_hashes
    return np.where(is_missing, 0, costs[indices]), is_missing


def _score_frequent_ngrams(
    block: pa.RecordBatch, frequent_costs: Run, shards: int, pass_index: int
) -> tuple[np.ndarray, ...]:
    """Return per-row token counts and frequent n-gram costs, plus rare hashes and their rows."""
    results, row_offset = [], 0
    for chunk in iter_text_blocks([block]):
        pairs, token_counts = extract_pairs(chunk["text"])
        order = indices_for_pass(pass_index, hashes := hash_pairs(pairs), shards)
        hashes = hashes[order]
        row_indices = np.repeat(np.arange(len(chunk)), 2 * token_counts)[order]
        costs, is_rare = _look_up_costs(frequent_costs, hashes)
        local_costs = np.bincount(row_indices, costs, len(chunk)).astype(np.int64)
        results.append(
            (
                token_counts,
                local_costs,
                hashes[is_rare],
                (row_offset + row_indices[is_rare]).astype(np.int32),
            )
        )
        row_offset += len(chunk)
    token_counts, local_costs, hashes, row_indices = map(np.concatenate, zip(*results))
    order = np.argsort(hashes, kind="stable")
    return token_counts, local_costs, hashes[order], row_indices[order]


def _build_lookup_request(shard: int, hashes: np.ndarray, doc_ids: np.ndarray) -> dict:
    """Build a request row with the hashes to look up in a shard and the document of each hash."""
    unique_doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    packed = {
        "keys": pack_keys(hashes),
        "owners": pack(doc_indices),
        "doc_ids": pack_keys(unique_doc_ids),
    }
    return {"shard": shard, **packed}


def _resolve_lookup_requests(batches: Batches, dropped_bits: int) -> Iterator[Run]:
    """Yield document ids and costs for each request. Precomputed costs pass through unchanged."""
    for (hashes, values), messages in deliveries(batches):
        cost_table = hashes >> dropped_bits, values
        for message in messages:
            if message["owners"] is None:
                yield unpack_run(message)
            else:
                costs, _ = _look_up_costs(cost_table, unpack_keys(message["keys"]))
                doc_costs = np.bincount(unpack(message["owners"]), costs).astype(
                    np.int64
                )
                yield unpack_keys(message["doc_ids"]), doc_costs[None]


def _shard_document_costs(
    doc_ids: np.ndarray, costs: np.ndarray, shards: int
) -> Iterator[dict]:
    """Hash-partition document costs by id alone, so task retries are deterministic."""
    shard_ids = mix64(doc_ids.view(np.uint64)) % _reduced_shard_count(shards)
    order = np.argsort(shard_ids, kind="stable")
    for start, stop in itertools.pairwise(run_offsets(shard_ids[order]).tolist()):
        indices = order[start:stop]
        yield run_to_row(int(shard_ids[indices[0]]), doc_ids[indices], costs[indices])
