"""Array helpers for code that runs inside tasks, on one block of rows at a time."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per block, chosen so that the derived arrays fit in the CPU cache.
BLOCK_BYTES = 2**20

_PADDING = 32
_VARINT_BYTES = 5
_LIMB_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most `max_weight`. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with about `block_bytes` of `text`. A longer text gets its own block."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes + 1, block_bytes):
            yield batch[row_slice]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes, padded for `read_limbs`, and their offsets. Nulls count as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, np.zeros(_PADDING, np.uint8)]), offsets - offsets[0]


def read_limbs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read the first eight bytes of each span of `data` as a zero-padded little-endian uint64."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return uint64_view[starts] & _LIMB_MASKS.take(lengths, mode="clip")


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, so small values take little space."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    compressed = [
        pa.compress(plane, "zstd", asbytes=True) if plane.any() else b""
        for plane in planes
    ]
    return b"".join(
        [np.array([values.size, *map(len, compressed)], "<u4").tobytes(), *compressed]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into signed 64-bit integers."""
    header = np.frombuffer(packed, "<u4", 9)
    (count, *sizes), start = header.tolist(), header.nbytes
    values = np.zeros((count, 8), np.uint8)
    for byte_index, size in enumerate(sizes):
        if size:
            plane = pa.decompress(packed[start : start + size], count, "zstd")
            values[:, byte_index] = np.frombuffer(plane, np.uint8)
        start += size
    return values.view("<i8").ravel()


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` as a zero-copy Arrow binary array with elements delimited by `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode runs of uint32 values as base-128 varints. The high bit marks a value's last byte."""
    sizes = 1 + sum(values >= 128**byte_index for byte_index in range(1, _VARINT_BYTES))
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    for byte_index in range(_VARINT_BYTES):
        indices = np.flatnonzero(sizes > byte_index)
        data[starts[indices] + byte_index] = values[indices] >> 7 * byte_index & 127
    data[starts[1:] - 1] |= 128
    return to_binary_array(data, starts[offsets]).cast(pa.binary())


def from_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_varints` into the original values and offsets."""
    data, byte_offsets = to_utf8_buffer(packed)
    starts = np.append(0, np.flatnonzero(data >= 128) + 1)
    sizes = np.diff(starts)
    values = (data[starts[:-1]] & 127).astype(np.uint32)
    for byte_index in range(1, _VARINT_BYTES):
        indices = np.flatnonzero(sizes > byte_index)
        values[indices] |= (data[starts[indices] + byte_index] & 127).astype(
            np.uint32
        ) << 7 * byte_index
    return values, np.searchsorted(starts, byte_offsets)
