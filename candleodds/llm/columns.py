"""Executor-side helpers for compressing numeric columns before a shuffle and grouping rows by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from candleodds.llm.arrays import segment_offsets

_HEADER = np.dtype([("length", "<i8"), ("width", "u1"), ("is_dictionary", "?")])


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress columns of 64-bit integers or low-cardinality doubles. Column lengths may differ.

    Doubles are dictionary-encoded. Values are split into byte planes, and all-zero high-order planes are omitted.
    """
    compressor = zstandard.ZstdCompressor(1).compressobj()
    chunks = []

    def write_array(values: np.ndarray, is_dictionary: bool = False) -> None:
        values = np.ascontiguousarray(values).view(np.uint64)
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        chunks.append(
            compressor.compress(
                np.array((len(values), width, is_dictionary), _HEADER).tobytes()
            )
        )
        for byte in range(width):
            chunks.append(compressor.compress(values.view(np.uint8)[byte::8].copy()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))

    for column in columns:
        if column.dtype == np.float64:
            encoded = pa.array(column).dictionary_encode()
            write_array(encoded.dictionary.to_numpy(), is_dictionary=True)
            column = encoded.indices.to_numpy().astype(np.int64)
        write_array(column)
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: pa.Scalar) -> list[np.ndarray]:
    """Decompress columns written by :func:`pack_columns`."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packed.as_buffer()),
        np.uint8,
    )
    columns, dictionary = [], None
    while len(data):
        length, width, is_dictionary = data[: _HEADER.itemsize].view(_HEADER)[0].item()
        planes, data = np.split(data[_HEADER.itemsize :], [length * width])
        values = np.zeros(length, np.int64)
        for byte, plane in enumerate(planes.reshape(width, length)):
            values.view(np.uint8)[byte::8] = plane
        if not is_dictionary:
            columns.append(values if dictionary is None else dictionary[values])
        dictionary = values.view(np.float64) if is_dictionary else None
    return columns


class RowGroups:
    """Rows grouped by integer ``keys``, with groups sorted in ascending unsigned key order.

    ``order`` holds the stable sort indices, ``firsts`` each group's first row index, and ``sizes`` its row count.
    """

    def __init__(self, *keys: np.ndarray):
        # NumPy's sort is several times faster than argsort, so use a radix sort that packs each digit
        # and its row index into one uint64. Digits take all the bits that the index does not need.
        row_indices = np.arange(len(keys[0]), dtype=np.uint64)
        index_bits = len(row_indices).bit_length()
        order, sorted_digits = None, []
        for digit in _radix_digits(keys, 64 - index_bits):
            packed = (digit if order is None else digit[order]) << index_bits
            packed |= row_indices
            packed.sort()
            permutation = (packed & (1 << index_bits) - 1).view(np.int64)
            order = permutation if order is None else order[permutation]
            sorted_digits = [
                *(prev_digit[permutation] for prev_digit in sorted_digits),
                packed >> index_bits,
            ]
        self.order = order
        self._starts = segment_offsets(*sorted_digits)[:-1]
        self.firsts, self.sizes = order[self._starts], np.diff(
            self._starts, append=len(order)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` within each group."""
        return np.add.reduceat(values[self.order], self._starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Expand one value per group to one value per row, in the original row order."""
        row_values = np.empty(len(self.order), group_values.dtype)
        row_values[self.order] = np.repeat(group_values, self.sizes)
        return row_values


def _radix_digits(keys: tuple[np.ndarray, ...], width: int) -> Iterator[np.ndarray]:
    """Yield the keys' significant bits as ``width``-bit digits, starting from the last key's least significant bit."""
    digit = np.zeros(len(keys[0]), np.uint64)
    offset = 0
    for key in reversed(keys):
        key = key.view(np.uint64)
        bits_left = int(key.max(initial=0)).bit_length()
        while bits_left > width - offset:
            yield digit | (key & (1 << width - offset) - 1) << offset
            key = key >> width - offset
            bits_left = bits_left - (width - offset)
            digit = np.zeros_like(digit)
            offset = 0
        digit |= key << offset
        offset += bits_left
    yield digit
