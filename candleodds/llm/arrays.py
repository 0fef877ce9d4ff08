"""NumPy helpers for executor-side code. Ragged arrays are stored as a flat array plus ``offsets``, as in Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 if it is empty. Rounding errors do not carry across segments."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def segment_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the segments of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = segment_offsets(sorted_values)
    sorted_values = sorted_values[offsets[:-1]]
    return sorted_values, offsets[1:] - offsets[:-1]


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each value, using half the memory of ``np.unique``."""
    order = np.argsort(values)
    sorted_values = values[order]
    ranks = np.zeros(len(values), np.min_scalar_type(len(values)))
    ranks[1:] = sorted_values[1:] != sorted_values[:-1]
    del sorted_values
    ranks[order] = np.cumsum(ranks, dtype=ranks.dtype)
    return ranks


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (keys & 0xFFFFFFFF).view(np.int64)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
