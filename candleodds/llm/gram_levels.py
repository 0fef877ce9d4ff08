"""Build n-gram count tables and join them back to the texts, one level (n-gram order) at a time.

Texts are tokenised once, into *chunks*. At each level, a chunk deduplicates its n-grams and sends them as one
compressed request row to each table partition (``part``), whose response is merged back into the chunk. The
first level also assigns word ids, lowest for frequent words, which makes all longer n-grams cheap to shuffle.

N-grams are partitioned by context, so a partition can aggregate over a context's words locally. Only a
*hot* context, identified from the previous level's counts, is salted by word across several partitions.

The numbers of chunks and partitions both grow with the corpus, so request rows would shrink to single n-grams.
The fan-out of each sender is therefore capped. Above the cap, a row targets a range of partitions through
*relays*, which merge requests from many senders, split them into smaller ranges, and route the responses back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_columns, apply_in_arrow, project
from candleodds.llm.arrays import list_array, mix, lengths_to_offsets, segment_offsets
from candleodds.llm.columns import RowGroups, pack_columns, unpack
from candleodds.llm.corpus import (
    TEXT,
    checkpoint,
    map_slices,
    on_all_cores,
    text_slices,
)
from candleodds.llm.words import split_words
from candleodds.sources.scratch import release_materialized

# Counts at or above this value share the last class of the frequency spectrum.
SPECTRUM_CLASSES = 7

# Upper bound on the number of hot contexts per level.
MAX_HOT_CONTEXTS = 1 << 20

# Maximum rows sent by a chunk or relay. Each power of this in the partition count adds one relay stage.
FAN_OUT = 512

# Two word ids are reserved: one for out-of-vocabulary words and one for the start of a text.
_UNKNOWN, _START, _FIRST_WORD = range(3)
_END_HASH = mix(np.ones(1, np.uint64))[0]

_BYTES_PER_TOKEN = 6
_CHUNK_SCHEMA = "doc_ids array<bigint>, n_tokens bigint, tokens binary, vocabulary binary, levels array<binary>"
_BLOCK_SCHEMA = "part bigint, chunk bigint, block binary"
_HOT_CONTEXT_TYPE = pa.struct(
    [
        ("context", pa.int64()),
        ("seen", pa.int64()),
        ("grams", pa.int64()),
        ("lower", pa.float64()),
    ]
)
_SUMMARY_SCHEMA = "spectrum array<bigint>, hot array<struct<context: bigint, seen: bigint, grams: bigint, lower: double>>"

# Maps an array of counts to the discount subtracted from each.
DiscountFn = Callable[[np.ndarray], np.ndarray]


class PartitionLayout(NamedTuple):
    """Table partitioning for a given number of ``texts`` and ``tokens``. ``radix`` is odd and exceeds every word id."""

    texts: int
    tokens: int
    parts: int
    hot_count: int
    fan_out: int
    radix: int = 0

    @classmethod
    def of(cls, chunks: DataFrame, chunk_bytes: int) -> PartitionLayout:
        """Build a layout of roughly chunk-sized partitions, where one context fills at most a quarter of a partition."""
        n_texts, n_tokens = chunks.selectExpr(
            "coalesce(sum(size(doc_ids)), 0)", "coalesce(sum(n_tokens), 0)"
        ).first()
        partition_tokens = math.ceil(chunk_bytes / _BYTES_PER_TOKEN)
        n_partitions = max(
            math.ceil(n_tokens / partition_tokens),
            chunks.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            n_texts,
            n_tokens,
            n_partitions,
            math.ceil(max(partition_tokens / 4, n_tokens / MAX_HOT_CONTEXTS)),
            FAN_OUT,
        )

    @property
    def first_span(self) -> int:
        """The number of partitions targeted by each request row from a chunk."""
        return next(
            self.fan_out**depth
            for depth in count()
            if self.fan_out ** (depth + 1) >= self.parts
        )


class _NgramCounts(NamedTuple):
    """N-grams with their counts, their suffix counts, and the number of salt buckets for their context (``lanes``)."""

    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    suffix_counts: np.ndarray
    lanes: np.ndarray


class _NgramRequests:
    """The n-grams of a chunk or relay, grouped for deduplication and ordered by target partition."""

    def __init__(self, grams: _NgramCounts, layout: PartitionLayout):
        hashes = mix(grams.contexts.view(np.uint64))
        hot_indices = np.flatnonzero(grams.lanes > 1)
        hashes[hot_indices] = mix(
            hashes[hot_indices]
            + (grams.words[hot_indices] % grams.lanes[hot_indices]).view(np.uint64)
        )
        self._grams = grams
        self._parts = (hashes >> 32).view(np.int64) * layout.parts >> 32
        self._groups = RowGroups(self._parts, grams.contexts, grams.words)

    def questions(self, sender_id: pa.Scalar, span: int) -> pa.RecordBatch:
        """Pack the distinct n-grams into one request row per range of ``span`` partitions."""
        distinct = _aggregate_ngrams(self._grams, self._groups)
        partition_ids = self._parts[self._groups.firsts] // span * span
        offsets = segment_offsets(partition_ids)
        blocks = [
            _pack_ngrams(*(column[start:stop] for column in distinct))
            for start, stop in pairwise(offsets)
        ]
        return pa.record_batch(
            {
                "part": partition_ids[offsets[:-1]],
                "chunk": pa.repeat(sender_id, len(blocks)),
                "block": blocks,
            }
        )

    def replies(self, responses: pa.Table) -> list[np.ndarray]:
        """Unpack the responses to :meth:`questions` into columns in the original n-gram order."""
        columns = zip(*map(unpack, responses.sort_by("part")["block"]), strict=True)
        return [self._groups.spread(np.concatenate(column)) for column in columns]


class Chunk:
    """Tokenised texts, each followed by an end token, with per-token statistics from the levels processed so far.

    ``counts[n]`` is the count of the n-gram ending at each token. Where that is 0, ``masses[n]`` holds two sums
    over the words seen after its context: their discounts, and their discounted lower-order counts.
    """

    def __init__(self, row: pa.RecordBatch, layout: PartitionLayout):
        self.row, self._layout = row, layout
        lengths, self._places = unpack(row["tokens"][0])
        self.offsets = lengths_to_offsets(lengths)
        (self._vocabulary,) = unpack(row["vocabulary"][0])
        self.counts, self.masses = {}, {}
        for level in row["levels"][0]:
            self._note(*unpack(level))

    def contexts(self, n: int) -> np.ndarray:
        """Encode each token's ``n - 1`` predecessors as a base-``radix`` integer, which wraps to a hash beyond 64 bits."""
        word_ids = self._vocabulary[self._places]
        contexts = self._preceding(word_ids, _START)
        for _ in range(n - 2):
            contexts = self._preceding(contexts * self._layout.radix + word_ids, _START)
        return contexts

    def context_counts(self, n: int) -> np.ndarray:
        """Return the count of each token's context of ``n - 1`` words."""
        if n == 1:
            return np.broadcast_to(self._layout.tokens, self.offsets[-1])
        return self._preceding(self.counts[n - 1], self._layout.texts)

    def questions(self) -> pa.RecordBatch:
        """Build request rows for the distinct n-grams of the next level."""
        return self._next_level().questions(
            self.row["chunk"][0], self._layout.first_span
        )

    def learn(self, responses: pa.Table) -> list[np.ndarray]:
        """Record the responses to :meth:`questions` and return their columns in this chunk's order."""
        level = self._next_level().replies(responses)
        if not self.counts:
            self._vocabulary = level.pop()
        self._note(*level)
        return level

    def extended(self, responses: pa.Table) -> pa.Table:
        """Record ``responses`` and return this chunk's row with the new level appended."""
        levels = [*self.row["levels"][0].as_py(), pack_columns(*self.learn(responses))]
        columns = dict(zip(self.row.column_names, self.row.columns, strict=True))
        return pa.table(
            columns
            | {"vocabulary": [pack_columns(self._vocabulary)], "levels": [levels]}
        )

    def _note(self, counts: np.ndarray, *masses: np.ndarray) -> None:
        n = len(self.counts) + 1
        self.counts[n], self.masses[n] = (
            counts[self._places] if n == 1 else counts
        ), masses

    def _preceding(self, values: np.ndarray, start_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = start_value
        return shifted

    def _next_level(self) -> _NgramRequests:
        """Build the n-gram requests for the next level. The unigram level is keyed by word hash."""
        if n := len(self.counts):
            word_ids = self._vocabulary[self._places]
            salt_buckets = (
                np.maximum(self.context_counts(n + 1) - 1, 0) // self._layout.hot_count
                + 1
            )
            grams = _NgramCounts(
                self.contexts(n + 1),
                word_ids,
                np.broadcast_to(1, len(word_ids)),
                self.counts[n],
                salt_buckets,
            )
        else:
            zeros = np.zeros_like(self._vocabulary)
            grams = _NgramCounts(
                self._vocabulary, zeros, np.bincount(self._places), zeros, zeros + 1
            )
        return _NgramRequests(grams, self._layout)


def tokenise(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Tokenise the documents into checkpointed chunks. Words are split on ASCII whitespace, and A-Z are lowercased."""
    chunks = map_slices(
        on_all_cores(project(docs, doc_id="bigint(doc_id)", text=TEXT)),
        _tokenise_chunk,
        _CHUNK_SCHEMA,
        chunk_bytes,
    )
    return checkpoint(
        add_columns(chunks, chunk="monotonically_increasing_id()"), packed=True
    )


def count_ngram_level(
    chunks: DataFrame, layout: PartitionLayout, lower_discount: DiscountFn | None
) -> tuple[DataFrame, DataFrame]:
    """Count the next level's n-grams and return the count table and the responses for ``chunks``, both checkpointed.

    Each table row holds the frequency ``spectrum`` (counts of counts) of its n-grams and its partial sums for
    ``hot`` contexts, grouped by the same frequency classes.
    """

    def serve(requests: DataFrame) -> DataFrame:
        return apply_in_arrow(
            requests,
            ["part"],
            partial(_count_partition, layout, lower_discount),
            f"{_BLOCK_SCHEMA}, {_SUMMARY_SCHEMA}",
        )

    partition_output, responses = _deliver(
        _build_requests(chunks, layout), layout, layout.first_span, serve
    )
    return partition_output.filter("chunk IS NULL"), responses


def look_up_ngram_level(
    chunks: DataFrame,
    layout: PartitionLayout,
    table: DataFrame,
    discount: DiscountFn | None,
) -> DataFrame:
    """Look up the chunks' possibly unseen n-grams in ``table`` and checkpoint the responses. Unigrams take no ``discount``."""

    def look_up(requests: pa.Table, stored: pa.Table) -> pa.Table:
        return (
            _look_up_partition(layout, discount, requests, stored)
            if len(requests)
            else requests
        )

    def serve(requests: DataFrame) -> DataFrame:
        return (
            requests.groupBy("part")
            .cogroup(table.groupBy("part"))
            .applyInArrow(look_up, _BLOCK_SCHEMA)
        )

    partition_output, responses = _deliver(
        _build_requests(chunks, layout), layout, layout.first_span, serve
    )
    release_materialized(*{partition_output} - {responses})
    return responses


def map_with_responses(
    chunks: DataFrame,
    layout: PartitionLayout,
    responses: DataFrame,
    kernel: Callable[[Chunk, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each chunk and its responses."""

    def apply_kernel(rows: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        return kernel(Chunk(rows.to_batches()[0], layout), chunk_responses)

    responses = responses.filter("chunk IS NOT NULL").select("chunk", "part", "block")
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(apply_kernel, schema)
    )


def _tokenise_chunk(rows: pa.RecordBatch) -> dict:
    """Dictionary-encode the texts as one chunk, with its vocabulary sorted by descending frequency."""
    hashes, lengths = [], []
    for row_slice in text_slices(rows["text"]):
        words = split_words(rows["text"][row_slice])
        hashes.append(np.insert(words.hashes(), words.offsets[1:], _END_HASH))
        lengths.append(np.diff(words.offsets) + 1)
    encoded = pa.array(np.concatenate(hashes).view(np.int64)).dictionary_encode()
    indices = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(indices), kind="stable")
    return {
        "doc_ids": list_array(rows["doc_id"], np.array([0, len(rows)])),
        "n_tokens": [len(indices)],
        "tokens": [
            pack_columns(np.concatenate(lengths), _ranks(by_frequency)[indices])
        ],
        "vocabulary": [pack_columns(encoded.dictionary.to_numpy()[by_frequency])],
        "levels": pa.array([[]], pa.list_(pa.binary())),
    }


def _ranks(order: np.ndarray) -> np.ndarray:
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks


def _build_requests(chunks: DataFrame, layout: PartitionLayout) -> DataFrame:
    def generate_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            Chunk(batch[i : i + 1], layout).questions()
            for batch in batches
            for i in range(len(batch))
        )

    return chunks.mapInArrow(generate_requests, _BLOCK_SCHEMA)


def _deliver(
    questions: DataFrame,
    layout: PartitionLayout,
    span: int,
    serve: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Route requests for ranges of ``span`` partitions to ``serve``, and return checkpoints of its output and the responses."""
    if span == 1:
        return (checkpoint(serve(questions), packed=True),) * 2

    def forward_requests(requests: pa.Table) -> pa.Table:
        return pa.table(
            _NgramRequests(_unpack_requests(requests)[0], layout).questions(
                requests["relay"][0], span // layout.fan_out
            )
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        grams, offsets = _unpack_requests(requests)
        return _build_responses(
            requests, offsets, _NgramRequests(grams, layout).replies(responses)
        )

    # A range has as many relays as partitions, so a relay receives about as much data as a partition.
    relayed = checkpoint(
        add_columns(questions, relay=f"part + pmod(xxhash64(chunk), {span})"),
        packed=True,
    )
    partition_output, downstream = _deliver(
        apply_in_arrow(relayed, ["relay"], forward_requests, _BLOCK_SCHEMA),
        layout,
        span // layout.fan_out,
        serve,
    )
    relay_responses = (
        downstream.filter("chunk IS NOT NULL")
        .select("chunk", "part", "block")
        .groupBy("chunk")
    )
    responses = checkpoint(
        relayed.groupBy("relay")
        .cogroup(relay_responses)
        .applyInArrow(route_responses, _BLOCK_SCHEMA),
        packed=True,
    )
    release_materialized(relayed, *{downstream} - {partition_output})
    return partition_output, responses


def _aggregate_ngrams(grams: _NgramCounts, groups: RowGroups) -> _NgramCounts:
    contexts, word_ids, suffix_counts, salt_buckets = (
        column[groups.firsts] for column in (*grams[:2], *grams[3:])
    )
    return _NgramCounts(
        contexts, word_ids, groups.sums(grams.counts), suffix_counts, salt_buckets
    )


def _pack_ngrams(contexts: np.ndarray, *columns: np.ndarray) -> bytes:
    """Pack n-gram columns, with run-length and delta encoding for the sorted contexts."""
    run_offsets = segment_offsets(contexts)
    return pack_columns(
        np.diff(contexts[run_offsets[:-1]], prepend=0), np.diff(run_offsets), *columns
    )


def _unpack_ngrams(block: pa.Scalar) -> list[np.ndarray]:
    deltas, run_lengths, *columns = unpack(block)
    return [np.repeat(deltas.cumsum(), run_lengths), *columns]


def _unpack_requests(questions: pa.Table) -> tuple[_NgramCounts, np.ndarray]:
    """Return the concatenated n-grams of all requests to a partition or relay, and each sender's offset."""
    blocks = [_unpack_ngrams(block) for block in questions["block"]]
    return _NgramCounts(
        *map(np.concatenate, zip(*blocks, strict=True))
    ), lengths_to_offsets([len(block[0]) for block in blocks])


def _build_responses(
    questions: pa.Table, offsets: np.ndarray, columns: list[np.ndarray]
) -> pa.Table:
    blocks = [
        pack_columns(*(column[start:stop] for column in columns))
        for start, stop in pairwise(offsets)
    ]
    return questions.select(["part", "chunk"]).append_column("block", pa.array(blocks))


def _assign_word_ids(
    layout: PartitionLayout, questions: pa.Table, counts: np.ndarray
) -> np.ndarray:
    ranks = _ranks(np.argsort(-counts, kind="stable"))
    return np.where(
        counts > 0,
        _FIRST_WORD + ranks * layout.parts + questions["part"][0].as_py(),
        _UNKNOWN,
    )


def _count_partition(
    layout: PartitionLayout, lower_discount: DiscountFn | None, questions: pa.Table
) -> pa.Table:
    requested, offsets = _unpack_requests(questions)
    groups = RowGroups(requested.contexts, requested.words)
    grams = _aggregate_ngrams(requested, groups)
    if lower_discount:
        response_columns, lower_mass = [
            grams.counts
        ], grams.suffix_counts - lower_discount(grams.suffix_counts)
    else:
        response_columns, lower_mass = [
            grams.counts,
            _assign_word_ids(layout, questions, grams.counts),
        ], np.zeros(len(grams.counts))
    capped_counts = np.minimum(grams.counts, SPECTRUM_CLASSES)
    hot_indices = np.flatnonzero(grams.lanes > 1)
    classes = RowGroups(grams.contexts[hot_indices], capped_counts[hot_indices])
    partial_sums = [
        grams.contexts[hot_indices[classes.firsts]],
        capped_counts[hot_indices[classes.firsts]],
        classes.sizes,
        classes.sums(lower_mass[hot_indices]),
    ]
    stored = {
        "part": questions["part"][:1],
        "block": [
            _pack_ngrams(
                *grams[:3],
                np.add.reduceat(lower_mass, segment_offsets(grams.contexts)[:-1]),
            )
        ],
        "spectrum": [np.bincount(capped_counts)],
        "hot": list_array(
            pa.StructArray.from_arrays(partial_sums, fields=_HOT_CONTEXT_TYPE),
            np.array([0, len(classes.sizes)]),
        ),
    }
    responses = _build_responses(
        questions, offsets, [groups.spread(column) for column in response_columns]
    )
    return pa.concat_tables([responses, pa.table(stored)], promote_options="default")


def _look_up_partition(
    layout: PartitionLayout,
    discount: DiscountFn | None,
    questions: pa.Table,
    stored: pa.Table,
) -> pa.Table:
    requested, offsets = _unpack_requests(questions)
    contexts, word_ids, counts, stored_lower_mass = (
        _unpack_ngrams(stored["block"][0])
        if len(stored)
        else np.empty((4, 0), np.int64)
    )
    all_contexts = np.concatenate([requested.contexts, contexts])
    groups = RowGroups(all_contexts, np.concatenate([requested.words, word_ids]))
    group_counts = groups.sums(np.concatenate([np.zeros_like(requested.words), counts]))
    if discount:
        run_offsets = segment_offsets(all_contexts[groups.firsts])
        discount_mass = np.add.reduceat(discount(group_counts), run_offsets[:-1])
        lower_mass = np.zeros(len(run_offsets) - 1)
        lower_mass[discount_mass > 0] = stored_lower_mass
        response_columns = [
            group_counts,
            *(
                np.where(group_counts > 0, 0, np.repeat(mass, np.diff(run_offsets)))
                for mass in (discount_mass, lower_mass)
            ),
        ]
    else:
        response_columns = [
            group_counts,
            _assign_word_ids(layout, questions, group_counts),
        ]
    return _build_responses(
        questions, offsets, [groups.spread(column) for column in response_columns]
    )
