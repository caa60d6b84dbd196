"""Count the unigrams and bigrams in a corpus, sharded by hash.

Each word is identified by a `KEY_BITS`-bit hash, and each entry by a pair of words. Smoothing needs
both words of every entry, which would take sixteen bytes. To reduce shuffle size, frequent words
are dictionary-encoded, and the hash used as the sort key is recomputed where needed.
"""

import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from landfall.llm.arrays import mix64, iter_text_blocks
from landfall.llm.shards import (
    KEY_BITS,
    Batches,
    Run,
    sum_by_key,
    split_by_shard,
    map_to_rows,
    iter_rows,
    run_to_row,
    assign_shards,
    unpack_run,
)
from landfall.llm.words import WordHashes

# Reserved keys: BORDER marks the start and end of a text, and ALONE is a unigram's empty context.
BORDER, ALONE = range(2)
# Shards are split across this many passes over the texts, which are read in blocks of this size.
PASSES = 2
BLOCK_BYTES = 10 * 2**20
# Codes are assigned to the most frequent words in a sample of about this size. Counts are unaffected.
CODE_SAMPLE_WORDS = 2**22
CODED_WORDS = 2**17

_CODE_SLOTS = 2**20
_HASH_MULTIPLIER = 0x278DDE6E5FD29F05


def extract_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a unigram pair and a bigram pair for each token, and the token count of each text.

    A text's tokens are its words, followed by an end marker if it has at least one word.
    """
    words = WordHashes.of(texts)
    keys = np.maximum(words.hashes >> (64 - KEY_BITS), ALONE + 1).view(np.int64)
    tokens = np.insert(keys, words.offsets[1:][words.counts > 0], BORDER)
    pairs = np.empty((2, len(tokens), 2), np.int64)
    pairs[0, :, 0], pairs[0, :, 1], pairs[1] = (
        ALONE,
        np.roll(tokens, 1),
        tokens[:, None],
    )
    return pairs.reshape(2, -1), words.counts + (words.counts > 0)


def hash_pairs(pairs: np.ndarray) -> np.ndarray:
    """Hash each pair of words to a single key."""
    context, word = pairs.view(np.uint64)
    return (mix64(context * _HASH_MULTIPLIER + word) >> (64 - KEY_BITS)).view(np.int64)


def indices_for_pass(
    pass_index: int, hashes: np.ndarray, num_shards: int
) -> np.ndarray:
    """Return the indices of the hashes whose shards belong to this pass, sorted by hash."""
    indices = np.flatnonzero(assign_shards(hashes, num_shards) % PASSES == pass_index)
    return indices[np.argsort(hashes[indices])]


class Codebook:
    """Dictionary-encodes pair counts as rows. Each run entry holds a count and the two words."""

    def __init__(self, commonest: np.ndarray):
        self.words = np.append([BORDER, ALONE], commonest)
        slots, codes = np.unique(self.words & (_CODE_SLOTS - 1), return_index=True)
        self.codes = np.zeros(_CODE_SLOTS, np.int32)
        self.codes[slots] = codes

    def row(self, shard: int, values: np.ndarray) -> dict:
        """Encode a run's values as a row for the given shard."""
        pairs = values[1:]
        codes = self.codes[pairs & (_CODE_SLOTS - 1)]
        context, word = np.where(
            self.words[codes] == pairs, codes, pairs + len(self.words)
        )
        order = np.argsort(context)
        return run_to_row(
            shard, context[order], np.stack([word[order], values[0, order]])
        )

    def run(self, packed: Run) -> Run:
        """Decode the original run from the result of calling `unpack_run` on an encoded `row`."""
        context, (word, counts) = packed
        encoded = np.stack([context, word])
        num_codes = len(self.words)
        pairs = np.where(
            encoded < num_codes,
            self.words.take(encoded, mode="clip"),
            encoded - num_codes,
        )
        order = np.argsort(hashes := hash_pairs(pairs))
        return hashes[order], np.vstack([counts, pairs]).take(order, axis=1)


def broadcast_frequent_words(docs: DataFrame, total_words: int) -> Broadcast:
    """Sample a corpus of about `total_words` words and broadcast its top words for a `Codebook`."""

    def count_words(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            word_counts = np.unique_counts(extract_pairs(block["text"])[0][1, ::2])
            yield pa.record_batch(list(word_counts), ["word", "count"])

    sample = docs.select("text").sample(
        min(CODE_SAMPLE_WORDS / max(total_words, 1), 1.0), seed=0
    )
    counts = (
        sample.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .sum("count")
    )
    top_words = counts.orderBy(desc("sum(count)")).limit(CODED_WORDS).select("word")
    return docs.sparkSession.sparkContext.broadcast(
        top_words.toArrow()["word"].to_numpy()
    )


def count_pairs(
    docs: DataFrame,
    frequent_words: Broadcast,
    num_shards: int,
    pass_index: int,
    min_count: int,
) -> DataFrame:
    """Return a row per shard in this pass, with all unigrams and the bigrams meeting `min_count`."""

    def extract_occurrences(texts: pa.Array) -> Run:
        pairs, _ = extract_pairs(texts)
        indices = indices_for_pass(pass_index, hashes := hash_pairs(pairs), num_shards)
        return hashes[indices], np.vstack(
            [np.ones_like(indices), pairs.take(indices, axis=1)]
        )

    def count_partition(batches: Batches) -> Iterator[dict]:
        codebook = Codebook(frequent_words.value)
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            runs = (
                extract_occurrences(sub_block["text"])
                for sub_block in iter_text_blocks([block])
            )
            hashes, values = sum_by_key(runs, summed=1)
            for shard, shard_slice in split_by_shard(hashes, num_shards):
                yield codebook.row(shard, values[:, shard_slice])

    def merge_counts(batches: Batches) -> Iterator[dict]:
        codebook = Codebook(frequent_words.value)
        for shard, rows in itertools.groupby(iter_rows(batches), itemgetter("shard")):
            _, values = sum_by_key(
                (codebook.run(unpack_run(row)) for row in rows), summed=1
            )
            if (keep_mask := (values[0] >= min_count) | (values[1] == ALONE)).any():
                yield codebook.row(shard, values[:, keep_mask])

    partial_counts = map_to_rows(docs.select("text"), count_partition)
    return map_to_rows(
        partial_counts.repartition("shard").sortWithinPartitions("shard"), merge_counts
    )
