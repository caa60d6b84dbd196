"""Shingling, MinHash signatures and vectorized pairwise comparison within a task."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import mix64, lengths_to_offsets, run_offsets
from landfall.llm.words import WordHashes

# Each LSH band packs four 16-bit MinHash values into one 64-bit integer.
BANDS = 32
VALUES_PER_BAND = 4
BANDS_PER_ROUND = 4

# Multiplying by an odd number permutes the 32-bit integers.
_SEEDS = np.arange(1, BANDS * VALUES_PER_BAND + 1, dtype=np.uint64)
_PERMUTATIONS = mix64(_SEEDS).astype(np.uint32) | 1
_BITMAP_COLUMNS = 4096
_BITMAP_PAIRS = 8192


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingle_size`-word shingles."""
    windows = WordHashes.of(texts).windows(shingle_size)
    sorted_hashes = map(np.sort, np.split(windows.hashes, windows.offsets[1:-1]))
    return [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_hashes]


def compute_signatures(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute MinHash signatures as one row of bands per set. Sets must be non-empty."""
    hashes = np.concatenate(shingle_sets).astype(np.uint32) | 1
    starts = lengths_to_offsets(np.fromiter(map(len, shingle_sets), np.int64))[:-1]
    permuted = np.empty_like(hashes)
    minhashes = np.empty((len(shingle_sets), len(_PERMUTATIONS)), np.uint32)
    for column, factor in enumerate(_PERMUTATIONS):
        minhashes[:, column] = np.minimum.reduceat(
            np.multiply(hashes, factor, permuted), starts
        )
    return (minhashes >> 1).astype(np.uint16).view(np.int64)


def posterior(matches: int, num_compared: int, threshold: float) -> float:
    """Return P(similarity >= `threshold`) given the number of matching MinHash values.

    With a uniform prior, the posterior is a beta distribution whose tail is a binomial sum.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def min_matches_per_round(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum cumulative matches per round for the posterior to reach `tolerance`."""
    step = BANDS_PER_ROUND * VALUES_PER_BAND
    return [
        next(
            (
                m
                for m in range(num_compared)
                if posterior(m, num_compared, threshold) >= tolerance
            ),
            num_compared,
        )
        for num_compared in range(step, BANDS * VALUES_PER_BAND + 1, step)
    ]


def prune_candidate_pairs(
    bands: np.ndarray,
    bucket_bands: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signature pairs in rounds, pruning those below each round's `min_matches`.

    `bucket_bands` holds the band index of each row's LSH bucket. Pairs that also collide in an
    earlier band are dropped too, since they are evaluated in that band's bucket.
    """
    matches = np.zeros(len(left), np.uint8)
    for first_band, required_matches in zip(
        range(0, BANDS, BANDS_PER_ROUND), min_matches
    ):
        has_earlier_collision = np.zeros(len(left), bool)
        pair_bands = bucket_bands[left]
        for band in range(first_band, first_band + BANDS_PER_ROUND):
            difference = bands[band].take(left) ^ bands[band].take(right)
            matches += np.bitwise_count(
                (difference.view(np.uint16) == 0).view(np.uint32)
            )
            has_earlier_collision |= (difference == 0) & (band < pair_bands)
        keep_idx = np.flatnonzero(
            (matches >= required_matches) & ~has_earlier_collision
        )
        left = left[keep_idx]
        right = right[keep_idx]
        matches = matches[keep_idx]
    return left, right


def jaccard(
    shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarity per pair, using bitmaps of shingles in two or more sets."""
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_offsets(shingles[order]))
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    intersection_sizes = np.zeros(len(left), np.int64)
    for start in range(0, len(doc_freqs), _BITMAP_COLUMNS):
        counts = doc_freqs[start : start + _BITMAP_COLUMNS]
        membership = np.zeros((len(shingle_sets), -(-len(counts) // 64) * 64), bool)
        rows = set_indices[offsets[start] : offsets[start + len(counts)]]
        membership[rows, np.repeat(np.arange(len(counts)), counts)] = True
        bitmaps = np.packbits(membership, axis=1).view(np.uint64)
        for batch_start in range(0, len(left), _BITMAP_PAIRS):
            batch = slice(batch_start, batch_start + _BITMAP_PAIRS)
            intersection = bitmaps[left[batch]] & bitmaps[right[batch]]
            intersection_sizes[batch] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
