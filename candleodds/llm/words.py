"""Vectorized word splitting and hashing for batches of texts.

Words and n-grams are identified by 64-bit hashes that are deterministic across tasks and runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candleodds.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    bounded_slices,
    uint64_windows,
    to_bytes_and_offsets,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Shingles are hashed for about this many words at a time, which keeps the intermediate arrays small.
_SLICE_WORDS = 1 << 16


class WordSpans(NamedTuple):
    """Words as byte spans of ``data``. Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed eight bytes at a time."""
        windows = uint64_windows(self.data)

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix(
                (windows[positions] << 8 * (8 - np.minimum(remaining, 8)))
                + remaining * GOLDEN_GAMMA
            )

        lengths = self.stops - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) >> 3
        positions = np.repeat(
            self.starts[long_words], extra_chunks
        ) + 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        tail_hashes = hash_chunks(
            positions, np.repeat(self.stops[long_words], extra_chunks) - positions
        )
        hashes[long_words] = mix(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(extra_chunks)[:-1])
        )
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        lengths = self.stops[indices] - self.starts[indices]
        return binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> WordSpans:
    """Split texts into maximal runs of bytes not in ``separators``, lowercasing A-Z if ``lower`` is set."""
    data, offsets = to_bytes_and_offsets(texts)
    # Insert a separator before, between and after the texts so that starts and stops alternate.
    joined = np.insert(data, offsets, separators[0]).tobytes()
    is_word_byte = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    starts, stops = (
        (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
        .reshape(-1, 2)
        .T.copy()
    )
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    return WordSpans(
        data, starts, stops, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash for each sliding window of ``size`` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = np.full(count, size, np.uint64)
    for shift in range(size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + count]
    return mix(ngrams)


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``size``-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    counts = np.maximum(lengths + padding - size + 1, 0)
    shingle_offsets = lengths_to_offsets(counts)
    shingles = np.empty(shingle_offsets[-1], np.uint64)
    for row_slice in bounded_slices(lengths, _SLICE_WORDS):
        word_hashes = hashes[offsets[row_slice.start] : offsets[row_slice.stop]]
        padded = np.insert(
            word_hashes, np.repeat(np.cumsum(lengths[row_slice]), padding[row_slice]), 0
        )
        valid_starts = concat_ranges(
            lengths_to_offsets(lengths[row_slice] + padding[row_slice])[:-1],
            counts[row_slice],
        )
        shingles[shingle_offsets[row_slice.start] : shingle_offsets[row_slice.stop]] = (
            ngram_hashes(padded, size)[valid_starts]
        )
    return shingles, shingle_offsets
