"""Tokenize a batch of texts on ASCII whitespace and hash each word to 64 bits."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from landfall.llm.arrays import (
    read_limbs,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)

_SHORT_WORD_BYTES = 32
_WINDOW_BASE = 0x9E3779B97F4A7C15


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span in a padded byte buffer."""
    hashes = mix64(
        read_limbs(data, starts, lengths) + lengths.astype(np.uint64) * _WINDOW_BASE
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] ^ read_limbs(data, starts[pending] + offset, bytes_left)
        )
        pending = pending[bytes_left > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


@dataclass(frozen=True)
class WordHashes:
    """A ragged array of hashes, where text `i` maps to `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize and hash full texts, preserving case and punctuation. Nulls yield no words."""
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b"\n"
        )
        data, text_offsets = to_utf8_buffer(terminated_texts)
        boundaries = np.flatnonzero(
            np.diff(is_whitespace(data[: text_offsets[-1]]), prepend=True)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(
            hash_spans(data, starts, ends - starts),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.offsets)

    def windows(self, ngram_size: int) -> Self:
        """Hash every word n-gram. A non-empty text shorter than `ngram_size` yields one hash."""
        counts = self.counts
        # Zero-pad each text so that n-grams do not cross text boundaries.
        padded = np.insert(self.hashes, np.repeat(self.offsets[1:], ngram_size), 0)
        rolling_hashes = padded.copy()
        for shift in range(1, ngram_size):
            rolling_hashes *= _WINDOW_BASE
            rolling_hashes[:-shift] += padded[shift:]
        ngram_counts = np.maximum(counts - ngram_size + 1, np.minimum(counts, 1))
        starts = self.offsets[:-1] + ngram_size * np.arange(len(counts))
        return type(self)(
            mix64(rolling_hashes[concat_ranges(starts, ngram_counts)]),
            lengths_to_offsets(ngram_counts),
        )
