"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), expressed as additive costs.

The cost of an unseen bigram is the back-off cost of its first word plus the lower-order cost of its
second. Each unigram therefore carries both, and a stored bigram carries the difference to its true
cost. A text's cost is the sum over its unigrams and bigrams, which can be looked up independently.

Word statistics (`word_stats`) are a matrix with one column per word. The rows are the word's count,
its number of distinct left contexts, and how many words follow it 1, 2, 3, 4 and 5+ times.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Costs are fixed-point integers, so their sum does not depend on the order of addition.
UNITS_PER_BIT = 1024
# The base distribution is uniform over the vocabulary plus this many unknown words.
UNKNOWN_WORDS = 2**20

_COUNT_LEVELS = np.arange(1, 6)
_TOTAL = 0
_CONTEXTS = 1
_FOLLOWERS = slice(2, 2 + len(_COUNT_LEVELS))
_MIN_PROBABILITY = 2.0**-256

SUMMARY_LENGTH = _FOLLOWERS.stop + len(_COUNT_LEVELS)


def tally(
    prev_ids: np.ndarray,
    word_ids: np.ndarray,
    counts: np.ndarray,
    is_unigram: np.ndarray,
    vocab_size: int,
) -> np.ndarray:
    """Compute the contribution of a set of unigram and bigram counts to the word statistics.

    Each unigram count is first assumed to consist of singleton bigrams, and each bigram then
    corrects that assumption. The statistics are therefore exact even if singletons are pruned.
    """
    unigram_counts = counts * is_unigram
    bigram_counts = counts * ~is_unigram
    totals = np.bincount(word_ids, unigram_counts, vocab_size)
    contexts = totals - np.bincount(word_ids, (bigram_counts - 1).clip(0), vocab_size)
    followers = [
        np.bincount(
            prev_ids, bigram_counts.clip(max=_COUNT_LEVELS[-1]) == n, vocab_size
        )
        for n in _COUNT_LEVELS
    ]
    followers[0] += totals - np.bincount(prev_ids, bigram_counts, vocab_size)
    return np.array([totals, contexts, *followers], np.int64)


def summarize(word_stats: np.ndarray) -> np.ndarray:
    """Sum fully merged word statistics and append how many words have 1, 2, 3, 4 and 5+ contexts."""
    by_contexts = (
        word_stats[_CONTEXTS].clip(max=_COUNT_LEVELS[-1]) == _COUNT_LEVELS[:, None]
    )
    return np.append(word_stats.sum(axis=1), by_contexts.sum(axis=1))


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 0 to 4 times.

    Falls back to 0.5, 1 and 1.5 if the corpus is too small or too regular for a valid estimate.
    """
    observed = count_of_counts[1:5].astype(float)
    counts = np.arange(1, 4)
    if observed.all():
        estimates = (
            counts
            - (counts + 1)
            * observed[0]
            / (observed[0] + 2 * observed[1])
            * observed[1:]
            / observed[:-1]
        )
        if (estimates > 0).all():
            return np.insert(estimates, 0, 0)
    return np.array([0, 0.5, 1, 1.5])


def _interpolate(
    counts: np.ndarray | int,
    held_out: int,
    totals: np.ndarray | int,
    count_of_counts: np.ndarray,
    discounts: np.ndarray,
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Compute smoothed probabilities for one n-gram order, excluding `held_out` occurrences."""
    adjusted_counts = counts - held_out
    totals = totals - held_out
    applied_discounts = discounts.take(adjusted_counts, mode="clip")
    backoff_mass = discounts.take(_COUNT_LEVELS, mode="clip") @ count_of_counts
    backoff_mass = (
        backoff_mass - discounts.take(counts, mode="clip") + applied_discounts
    )
    smoothed = (
        adjusted_counts - applied_discounts + backoff_mass * lower_order_probs
    ) / np.maximum(totals, 1)
    return np.where(totals > 0, smoothed, lower_order_probs)


def _quantized_surprisal(probabilities: np.ndarray) -> np.ndarray:
    bits = -np.log2(probabilities.clip(_MIN_PROBABILITY))
    return np.rint(bits * UNITS_PER_BIT).astype(np.int64)


@dataclass(frozen=True)
class Smoothing:
    """Corpus-level smoothing parameters. `own` is 1 for leave-one-out scoring and 0 otherwise."""

    tokens: int
    bigrams_by_count: np.ndarray
    words_by_contexts: np.ndarray
    own: int

    @classmethod
    def of(cls, summary: np.ndarray, leave_one_out: bool) -> Self:
        """Build the parameters from the output of `summarize`, summed over the whole vocabulary."""
        by_contexts = summary[_FOLLOWERS.stop :]
        return cls(
            int(summary[_TOTAL]), summary[_FOLLOWERS], by_contexts, int(leave_one_out)
        )

    @property
    def entries(self) -> int:
        """The number of unigrams and bigrams with a stored cost."""
        return int(
            self.words_by_contexts.sum() + self.bigrams_by_count[self.own :].sum()
        )

    @property
    def unknown_cost(self) -> int:
        """The cost of an out-of-vocabulary word."""
        word_stats = self.own * np.append([1, 1], _COUNT_LEVELS == 1)
        return int(
            self._backing_off(word_stats)
            + _quantized_surprisal(self._lower_order(word_stats, self.own))
        )

    def costs(
        self,
        prev_ids: np.ndarray,
        word_ids: np.ndarray,
        counts: np.ndarray,
        is_unigram: np.ndarray,
        word_stats: np.ndarray,
    ) -> np.ndarray:
        """Return costs relative to an unknown word for unigrams, or to backing off for bigrams."""
        backoff_costs = self._backing_off(word_stats)
        lower_order_costs = _quantized_surprisal(
            self._lower_order(word_stats, self.own)
        )
        lower_order_probs = self._lower_order(word_stats, 0)[word_ids]
        bigram_costs = _quantized_surprisal(
            self._higher_order(counts, word_stats[:, prev_ids], lower_order_probs)
        )
        unigram_deltas = (backoff_costs + lower_order_costs - self.unknown_cost)[
            word_ids
        ]
        return np.where(
            is_unigram,
            unigram_deltas,
            bigram_costs - backoff_costs[prev_ids] - lower_order_costs[word_ids],
        )

    def _backing_off(self, word_stats: np.ndarray) -> np.ndarray:
        return _quantized_surprisal(self._higher_order(self.own, word_stats, 1.0))

    def _higher_order(
        self,
        counts: np.ndarray | int,
        context_stats: np.ndarray,
        lower_order_probs: np.ndarray | float,
    ) -> np.ndarray:
        discounts = estimate_discounts(np.insert(self.bigrams_by_count, 0, 0))
        return _interpolate(
            counts,
            self.own,
            context_stats[_TOTAL],
            context_stats[_FOLLOWERS],
            discounts,
            lower_order_probs,
        )

    def _lower_order(self, word_stats: np.ndarray, held_out: int) -> np.ndarray:
        count_of_counts = self.words_by_contexts
        num_bigrams = self.bigrams_by_count.sum()
        discounts = estimate_discounts(np.insert(count_of_counts, 0, 0))
        uniform_prob = 1 / (count_of_counts.sum() + UNKNOWN_WORDS)
        return _interpolate(
            word_stats[_CONTEXTS],
            held_out,
            num_bigrams,
            count_of_counts,
            discounts,
            uniform_prob,
        )
