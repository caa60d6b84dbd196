"""Exact tokenization that encodes each distinct pre-token once, rather than each occurrence.

A BPE tokenizer first splits text into pre-tokens, roughly words, and never merges across them.
This module splits texts only where two adjacent bytes guarantee a pre-token boundary. Elsewhere,
several pre-tokens remain in one piece, which the tokenizer then splits itself.
"""

import abc
import itertools
import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfall.llm.arrays import read_limbs, to_utf8_buffer

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
# A key is three 64-bit integers: the bytes of a piece, and its length in the last byte.
KEY_LIMBS = 3
MAX_KEY_BYTES = 8 * KEY_LIMBS - 1

# Pre-tokenizer configurations for which the split rules are known to be correct.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDS = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_KNOWN_PRE_TOKENIZERS = (
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORDS, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
)

_BEFORE, _BETWEEN = 1, 2
_CONTROL_WHITESPACE = b"\t\n\v\f\r"
# Every Unicode whitespace character starts with one of these bytes in UTF-8.
_POSSIBLE_WHITESPACE_BYTES = _CONTROL_WHITESPACE + b" \x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_LATIN_GREEK_CYRILLIC = range(0x500)
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"


def read_tokenizer(path: str) -> str | bytes:
    """Read a SentencePiece `.model` file as bytes, or a `tokenizers` file as text.

    Relative paths are resolved against `TOKENIZER_DIR`, if it is set.
    """
    file = Path(os.environ.get(TOKENIZER_FOLDER_VARIABLE, ""), path)
    return (
        file.read_bytes()
        if file.suffix == ".model"
        else file.read_text(encoding="utf-8")
    )


def get_or_build_per_worker[T](broadcast: Broadcast, factory: Callable[..., T]) -> T:
    """Call `factory` with the broadcast dict as kwargs, caching the result per Python worker."""
    if "built" not in broadcast.value:
        broadcast.value["built"] = factory(**broadcast.value)
    return broadcast.value["built"]


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash each key to an integer whose high bits depend on every byte of the key."""
    hashes = np.zeros(keys.shape[1], np.uint64)
    for limb in keys:
        hashes ^= hashes >> 32
        hashes += limb
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def decode_keys(keys: np.ndarray) -> list[bytes]:
    """Decode each key back into the bytes of its piece."""
    return [
        key[: key[-1]].tobytes() for key in np.ascontiguousarray(keys.T).view(np.uint8)
    ]


def is_complete_key(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that hold an untruncated piece. Only these can be cached."""
    return keys[-1] >> 56 <= MAX_KEY_BYTES


@dataclass(frozen=True)
class PieceTable:
    """A fixed-size hash table with one entry per slot. Keys are compared in full."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, shape: tuple[int, ...], dtype: Any) -> Self:
        """Create an empty table with `shape[0]` slots and values of shape `shape[1:]`."""
        return cls(np.zeros((shape[0], KEY_LIMBS), np.uint64), np.zeros(shape, dtype))

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value in each key's slot and the indices of the cache misses."""
        slots = self._slots(keys)
        differs = self.keys.take(slots, axis=0).T != keys
        return self.values.take(slots, axis=0), np.flatnonzero(
            differs[0] | differs[1] | differs[2]
        )

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store entries, evicting those in their slots. If new keys collide, keep the first."""
        complete = np.flatnonzero(is_complete_key(keys))
        slots, first = np.unique(self._slots(keys[:, complete]), return_index=True)
        self.keys[slots], self.values[slots] = (
            keys[:, complete[first]].T,
            values[complete[first]],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((hash_keys(keys) >> 32) * len(self.keys) >> 32).view(np.int64)


@dataclass(frozen=True)
class Pieces:
    """A block of texts split into pieces. Text `i` spans pieces `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    borders: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray

    def distinct(
        self, indices: np.ndarray
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return the distinct pieces at `indices`, their keys and each input's dictionary code."""
        all_pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(self.borders) - 1,
            [None, pa.py_buffer(self.borders), pa.py_buffer(self.data)],
        )
        encoded = all_pieces.take(indices).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.int64)
        distinct_indices[codes] = indices
        return encoded.dictionary.to_pylist(), self.keys[:, distinct_indices], codes


def _splits_predictably(definition: dict) -> bool:
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        definition["normalizer"],
        definition["pre_tokenizer"],
    ) in _KNOWN_PRE_TOKENIZERS and all(
        re.fullmatch(r"<\S+>", token["content"])
        and not any(token[name] for name in options)
        for token in definition["added_tokens"]
    )


def _build_split_rules(added_tokens: list[dict]) -> np.ndarray:
    """Build a `[second, first]` table of pre-token boundaries before or between two bytes."""
    rules = np.zeros((256, 256), np.uint8)
    # Whitespace before an added token is split as if the text ended there, so exclude "<" too.
    non_whitespace = [
        byte for byte in range(256) if byte not in _POSSIBLE_WHITESPACE_BYTES + b"<"
    ]
    alphanumeric = (string.ascii_letters + string.digits).encode()
    rules[non_whitespace, ord(" ")] = _BEFORE
    rules[np.ix_(non_whitespace, list(_CONTROL_WHITESPACE))] = _BEFORE | _BETWEEN
    rules[np.ix_(list(string.punctuation.encode()), list(alphanumeric))] = _BETWEEN
    for token in added_tokens:
        for first, second in itertools.pairwise(token["content"].encode()):
            rules[second, first] = 0
    return rules


class PieceEncoder(abc.ABC):
    """Splits texts and encodes the pieces. Texts stay whole if the split rules are unknown."""

    def __init__(self, largest_id: int):
        self.largest_id = largest_id
        self._rules = np.zeros((256, 256), np.uint8)

    @abc.abstractmethod
    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Return the token ids of each piece."""

    def cut(self, texts: pa.Array) -> Pieces:
        """Split texts into pieces whose concatenated tokens equal the tokens of the full texts."""
        data, text_offsets = to_utf8_buffer(texts)
        size = text_offsets[-1]
        rules = self._rules.take(np.ndarray(size + 1, "<u2", data, strides=1))
        rules[text_offsets - 1] = 0
        is_boundary = (rules & _BEFORE).view(bool)
        is_boundary[1:] |= rules[:-1] >= _BETWEEN
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        keys = np.zeros((KEY_LIMBS, len(starts)), np.uint64)
        keys[0] = read_limbs(data, starts, lengths)
        for limb in range(1, KEY_LIMBS):
            longer = np.flatnonzero(lengths > 8 * limb)
            keys[limb, longer] = read_limbs(
                data, starts[longer] + 8 * limb, lengths[longer] - 8 * limb
            )
        keys[-1] |= np.minimum(lengths, MAX_KEY_BYTES + 1).view(np.uint64) << 56
        return Pieces(data, boundaries, np.searchsorted(boundaries, text_offsets), keys)


class _TokenizersEncoder(PieceEncoder):
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        super().__init__(max(self.tokenizer.get_vocab().values()))
        self._symbols: dict[int, str] = {}
        self._plain_word = re.compile("(?!)")
        if _splits_predictably(config := json.loads(definition)):
            self._rules = _build_split_rules(config["added_tokens"])
            self._learn_letters()

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Return the token ids of each piece. Plain words are passed directly to the BPE model."""
        tokenize = self.tokenizer.model.tokenize
        is_plain_word = self._plain_word.fullmatch
        return [
            (
                [token.id for token in tokenize(text.translate(self._symbols))]
                if is_plain_word(text := piece.decode(errors="replace"))
                else self.tokenizer.encode(text, add_special_tokens=False).ids
            )
            for piece in pieces
        ]

    def _pre_tokens(self, text: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [
            symbols
            for symbols, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _learn_letters(self) -> None:
        """Probe the tokenizer for the symbols of each mid-word letter and of a leading space."""
        for letter in filter(str.isalpha, map(chr, _LATIN_GREEK_CYRILLIC)):
            if len(pre_tokens := self._pre_tokens(f"a{letter}a")) == 1:
                self._symbols[ord(letter)] = pre_tokens[0][1:-1]
        self._plain_word = re.compile(f" ?[{''.join(map(chr, self._symbols))}]+")
        self._symbols[ord(" ")] = self._pre_tokens(" a")[0][:-1]


class _SentencePieceEncoder(PieceEncoder):
    """Splits before each run of spaces. Adds the model's leading space per text, not per piece."""

    def __init__(self, definition: bytes):
        self.model = SentencePieceProcessor(model_proto=definition)
        super().__init__(len(self.model) - 1)
        self._prefix = b""
        if self._keeps_words_apart():
            self._prefix = b" "
            self._rules[ord(" ")] = _BETWEEN
            self._rules[ord(" "), [ord(" "), _SPACE_MARK.encode()[-1]]] = 0

    def cut(self, texts: pa.Array) -> Pieces:
        """Split texts into pieces. No leading space is added to empty texts."""
        raw = texts.cast(pa.large_binary())
        prefixed = pc.binary_replace_slice(raw, 0, 0, self._prefix)
        return super().cut(
            pc.if_else(pc.equal(pc.binary_length(raw), 0), raw, prefixed)
        )

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Encode each piece. The model restores the stripped space unless the rest is empty."""
        space_ids = [self.model.piece_to_id(_SPACE_MARK)]
        texts = (
            piece.removeprefix(self._prefix).decode(errors="replace")
            for piece in pieces
        )
        return [self.model.encode(text) if text else space_ids for text in texts]

    def _keeps_words_apart(self) -> bool:
        """Check for a BPE model that only escapes spaces and never merges across words."""
        ids = list(range(len(self.model)))
        probe = "".join(map(chr, range(1, 0xD800))) + "  "
        return (
            self.model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
            and all(self.model.get_score(token_id).is_integer() for token_id in ids)
            and not any(
                _SPACE_MARK in p.lstrip(_SPACE_MARK)
                for p in self.model.id_to_piece(ids)
            )
        )


def piece_encoder(definition: str | bytes) -> PieceEncoder:
    """Create the encoder for a tokenizer definition returned by `read_tokenizer`."""
    encoder_cls = (
        _SentencePieceEncoder if isinstance(definition, bytes) else _TokenizersEncoder
    )
    return encoder_cls(definition)
