"""Count n-grams over a corpus and join the counts back to its documents.

A corpus has about as many distinct n-grams as words, so one Spark row per n-gram would shuffle several
times the size of the text. Instead, texts are tokenised into *chunks*, and each chunk reduces its n-grams
to distinct 64-bit keys, which are shuffled as one compressed row per key-range partition (``part``). A
frequent n-gram adds only one entry per chunk to its partition, so there are no hot keys. Spark groups the
rows by partition to sum or look up values, and by chunk to join the results back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_columns, literal, project
from candleodds.llm.arrays import (
    dense_ranks,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    segment_offsets,
    unique_counts,
)
from candleodds.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_TYPE,
    TEXT,
    checkpoint,
    map_slices,
    on_all_cores,
    text_slices,
)
from candleodds.llm.memory import release_freed_memory, releasing_memory
from candleodds.llm.words import split_words
from candleodds.session import SMALL_ARROW_BATCHES, in_force

# Bytes of text per chunk. A task needs about ten times this much memory. Larger chunks reduce shuffle size.
CHUNK_BYTES = 10 << 20

TABLE_SCHEMA = "n bigint, part bigint, keys binary, values binary"

# Arrays keyed by n-gram length.
ArraysByLength = Mapping[int, np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values. Bytes are grouped by significance first, so small numbers compress best."""
    byte_planes = (
        np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, 8).T
    )
    return zstandard.compress(byte_planes.ravel(), 1)


def unpack(packed: pa.Scalar, dtype: type) -> np.ndarray:
    """Decompress values encoded by :func:`pack`."""
    byte_planes = np.frombuffer(
        zstandard.decompress(packed.as_buffer()), np.uint8
    ).reshape(8, -1)
    return np.stack(byte_planes, axis=1).reshape(-1).view(dtype)


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and compress integers. Works best when consecutive values are close."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_deltas(packed: pa.Scalar, dtype: type) -> np.ndarray:
    """Decompress integers encoded by :func:`pack_deltas`."""
    return np.cumsum(unpack(packed, dtype))


class Chunk(NamedTuple):
    """A batch of whole documents as word hashes. ``docs[i]`` spans ``words[offsets[i]:offsets[i + 1]]``."""

    number: int
    docs: pa.Array
    words: np.ndarray
    offsets: np.ndarray


class NgramTable(NamedTuple):
    """Values keyed by n-gram. ``rows`` has one row per length ``n`` and partition, with keys in ascending order."""

    rows: DataFrame
    parts: int


class LookupResults(NamedTuple):
    """Lookup results for one chunk: value blocks in partition order, keyed by topic and n-gram length."""

    blocks: Mapping[tuple[str, int], list[pa.Scalar]]

    def values(
        self, topic: str, n: int, keys: np.ndarray, dtype: type = np.int64
    ) -> np.ndarray:
        """Return the value for each key. ``keys`` must be exactly the keys that were looked up."""
        ranks = dense_ranks(keys)
        blocks = self.blocks.get((topic, n), [])
        return np.concatenate(
            [np.empty(0, dtype), *(unpack(block, dtype) for block in blocks)]
        )[ranks]


class TokenisedCorpus:
    """A checkpoint of tokenised documents. Text is split on ASCII whitespace, and A-Z is lowercased."""

    def __init__(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES):
        self._chunk_bytes = chunk_bytes
        schema = f"docs array<{DOCUMENT_KEY_TYPE}>, n_bytes bigint, lengths binary, vocabulary binary, words binary"
        chunks_df = map_slices(
            on_all_cores(project(docs, doc=DOCUMENT_KEY, text=TEXT)),
            _tokenise_chunk,
            schema,
            chunk_bytes,
        )
        # A batch sent to Python is held in three off-heap copies, and a default-sized batch may span many chunks.
        with in_force(docs.sparkSession, *SMALL_ARROW_BATCHES):
            self.rows = checkpoint(
                add_columns(chunks_df, chunk="monotonically_increasing_id()"),
                packed=True,
            )

    def count(
        self, key_fn: Callable[[Chunk], ArraysByLength], at_least: int = 1
    ) -> NgramTable:
        """Count each key across the corpus, dropping keys with fewer than ``at_least`` occurrences."""
        # Use enough partitions that none is larger than a chunk, and at least one per core.
        n_bytes = self.rows.groupBy().sum("n_bytes").first()[0] or 0
        parts = max(
            math.ceil(n_bytes / self._chunk_bytes),
            self.rows.sparkSession.sparkContext.defaultParallelism,
        )

        def count_per_chunk(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _decode_chunks(batches):
                for n, keys in key_fn(chunk).items():
                    yield to_table_rows(n, *unique_counts(keys), parts)

        def filter_by_min_count(
            keys: np.ndarray, sums: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            is_frequent = sums[:, 0] >= at_least
            return keys[is_frequent], sums[is_frequent, 0]

        return merge_partial_tables(
            self.rows.mapInArrow(count_per_chunk, TABLE_SCHEMA),
            parts,
            np.int64,
            filter_by_min_count,
        )

    def look_up(
        self, key_fn: Callable[[Chunk], ArraysByLength], table: NgramTable, topic: str
    ) -> DataFrame:
        """Look up each chunk's keys in ``table`` and checkpoint the results for :meth:`apply`. Missing keys get 0."""
        parts = table.parts

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _decode_chunks(batches):
                for n, keys in key_fn(chunk).items():
                    rows = to_table_rows(n, unique_counts(keys)[0], None, parts)
                    yield rows.append_column(
                        "chunk", pa.array(np.full(len(rows), chunk.number))
                    )

        requests_df = self.rows.mapInArrow(
            build_requests, "n bigint, part bigint, keys binary, chunk bigint"
        )
        cogrouped = requests_df.groupBy("n", "part").cogroup(
            table.rows.groupBy("n", "part")
        )
        results_df = cogrouped.applyInArrow(
            _look_up_partition, "chunk bigint, n bigint, part bigint, values binary"
        )
        return checkpoint(add_columns(results_df, topic=literal(topic)), packed=True)

    def apply(
        self,
        results_df: DataFrame,
        kernel: Callable[[Chunk, LookupResults], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``kernel`` on each chunk, with the results of one or more lookups."""

        def apply_kernel(rows: pa.Table, results: pa.Table) -> pa.Table:
            results, blocks = results.sort_by("part"), {}
            for topic, n, block in zip(
                results["topic"], results["n"], results["values"], strict=True
            ):
                blocks.setdefault((topic.as_py(), n.as_py()), []).append(block)
            with releasing_memory():
                return kernel(
                    next(_decode_chunks(rows.to_batches())), LookupResults(blocks)
                )

        return (
            self.rows.groupBy("chunk")
            .cogroup(results_df.groupBy("chunk"))
            .applyInArrow(apply_kernel, schema)
        )


def to_table_rows(
    n: int, keys: np.ndarray, values: np.ndarray | None, parts: int
) -> pa.RecordBatch:
    """Pack ``keys`` and optional ``values`` into one row per partition. Keys must be distinct and ascending."""
    partition_ids = keys >> 32
    partition_ids *= np.uint64(parts)
    partition_ids >>= 32
    offsets = segment_offsets(partition_ids)
    segments = [slice(start, stop) for start, stop in pairwise(offsets)]
    columns = {
        "n": np.full(len(segments), n),
        "part": partition_ids[offsets[:-1]].view(np.int64),
        "keys": pa.array(
            [pack_deltas(keys[segment]) for segment in segments], pa.binary()
        ),
    }
    if values is not None:
        columns["values"] = pa.array(
            [pack(values[segment]) for segment in segments], pa.binary()
        )
    return pa.record_batch(columns)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the ``values`` rows for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    values = values[order]
    del order
    starts = segment_offsets(keys)[:-1]
    keys = keys[starts]
    return keys, np.add.reduceat(values, starts)


def merge_partial_tables(
    partial_df: DataFrame,
    parts: int,
    dtype: type,
    finalise_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> NgramTable:
    """Sum rows from :func:`to_table_rows` by key. ``finalise_fn`` maps keys and sums to the entries to store."""

    def merge_partition(rows: pa.Table) -> pa.Table:
        release_freed_memory()
        keys = np.concatenate(
            [unpack_deltas(block, np.uint64) for block in rows["keys"]]
        )
        values = np.concatenate([unpack(block, dtype) for block in rows["values"]])
        entries = finalise_fn(*sum_by_key(keys, values.reshape(len(keys), -1)))
        return pa.table(to_table_rows(rows["n"][0].as_py(), *entries, parts))

    return NgramTable(
        checkpoint(
            partial_df.groupBy("n", "part").applyInArrow(merge_partition, TABLE_SCHEMA),
            packed=True,
        ),
        parts,
    )


def _tokenise_chunk(rows: pa.RecordBatch) -> dict:
    """Tokenise and dictionary-encode one chunk, with the vocabulary sorted by descending frequency."""
    release_freed_memory()
    slice_vocabs, slice_indices, lengths = [], [], []
    for text_slice in text_slices(rows["text"]):
        words = split_words(rows["text"][text_slice])
        encoded = pa.array(words.hashes()).dictionary_encode()
        slice_vocabs.append(encoded.dictionary.to_numpy().copy())
        slice_indices.append(encoded.indices.to_numpy().copy())
        lengths.append(np.diff(words.offsets))
    encoded = pa.array(np.concatenate(slice_vocabs)).dictionary_encode()
    index_maps = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(vocab) for vocab in slice_vocabs[:-1]], dtype=int),
    )
    counts = np.zeros(len(encoded.dictionary), np.int64)
    for index_map, indices in zip(index_maps, slice_indices, strict=True):
        counts[index_map] += np.bincount(indices)
    frequency_order = np.argsort(-counts, kind="stable")
    ranks = np.argsort(frequency_order).astype(np.int32)
    word_ids = np.concatenate(
        [
            ranks[index_map][indices]
            for index_map, indices in zip(index_maps, slice_indices)
        ],
        dtype=np.int64,
    )
    return {
        "docs": list_array(rows["doc"], np.array([0, len(rows)])),
        "n_bytes": [len(to_bytes_and_offsets(rows["text"])[0]) + len(rows)],
        "lengths": [pack(np.concatenate(lengths))],
        "vocabulary": [pack(encoded.dictionary.to_numpy()[frequency_order])],
        "words": [pack(word_ids)],
    }


def _decode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for i in range(len(batch)):
            release_freed_memory()
            words = unpack(batch["vocabulary"][i], np.uint64)[
                unpack(batch["words"][i], np.int64)
            ]
            offsets = lengths_to_offsets(unpack(batch["lengths"][i], np.int64))
            yield Chunk(
                batch["chunk"][i].as_py(), batch["docs"][i].values, words, offsets
            )


def _look_up_partition(questions: pa.Table, entries: pa.Table) -> pa.Table:
    """Look up the keys that each chunk requested from one partition."""
    release_freed_memory()
    # Append a sentinel (maximum key, value 0) so that searchsorted always returns a valid index.
    keys = np.concatenate(
        [
            *(unpack_deltas(block, np.uint64) for block in entries["keys"]),
            [~np.uint64(0)],
        ]
    )
    raw_values = np.concatenate(
        [*(unpack(block, np.int64) for block in entries["values"]), [0]]
    )
    result_blocks = []
    for block in questions["keys"]:
        requested_keys = unpack_deltas(block, np.uint64)
        indices = np.searchsorted(keys, requested_keys)
        result_blocks.append(
            pack(np.where(keys[indices] == requested_keys, raw_values[indices], 0))
        )
    return questions.select(["chunk", "n", "part"]).append_column(
        "values", pa.array(result_blocks, pa.binary())
    )
