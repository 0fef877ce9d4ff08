"""Find repeated fixed-length substrings by distributed prefix doubling (Manber and Myers, 1993).

Every position has a rank for the ``h`` bytes that start there; equal ranks mean equal bytes. Sorting
positions by ``(rank[i], rank[i + h])`` gives the ranks for ``2h`` bytes. Positions with a unique rank
are pruned. Only equality matters here, so each equivalence class is ranked by its first position
instead of lexicographically, which saves a global count per step. Hash collisions cannot affect the result.

Positions are stored in chunks of bounded size. Each chunk deduplicates its rank pairs before Spark sorts
them, so frequent substrings do not become hot keys. A pair is ranked locally if either of its ranks
occurs in no other chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_columns, project
from candleodds.llm.arrays import (
    uint64_windows,
    to_bytes_and_offsets,
    list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    segment_offsets,
)
from candleodds.llm.columns import RowGroups
from candleodds.llm.corpus import checkpoint, map_slices
from candleodds.llm.gram_tables import pack_deltas, unpack_deltas
from candleodds.sources.scratch import release_materialized

# Positions per chunk. A task needs about 100 bytes of memory per position.
CHUNK_POSITIONS = 1 << 20

# Initial ranks are prefixes of this many bytes, read as a non-negative integer.
SEED_BYTES = 7

# Sentinel rank for a position whose substring is unique or runs past the end of its piece. In all
# other ranks, the lowest bit flags whether the substring may also occur in another chunk.
_UNIQUE_RANK = -1

_STATE_SCHEMA = (
    "pieces array<struct<digest: binary, size: bigint, copies: bigint>>,"
    " pairs bigint, leaders binary, asked binary, heads binary, tails binary"
)


def find_repeated_spans(
    pieces: DataFrame, length: int, chunk_positions: int = CHUNK_POSITIONS
) -> DataFrame:
    """Return the spans (``digest``, ``start``, ``stop``) covered by repeated substrings of ``length`` bytes.

    ``pieces`` has a unique ``digest``, a binary ``text`` and its number of ``copies``. Substrings do not
    cross piece boundaries. Placing similar pieces next to each other reduces shuffle volume. The result
    is checkpointed.
    """
    if length <= SEED_BYTES:
        raise ValueError(
            f"The length must be more than {SEED_BYTES} bytes, not {length}."
        )
    prefix_length = min(2 * SEED_BYTES, length)
    rows = project(
        pieces,
        "text",
        piece="struct(digest, bigint(octet_length(text)) AS size, copies)",
    )
    initial_state = map_slices(
        rows,
        partial(_init_chunk, prefix_length - SEED_BYTES),
        _STATE_SCHEMA,
        chunk_positions,
    )
    last_checkpoint = checkpoint(
        add_columns(initial_state, chunk="monotonically_increasing_id()"), packed=True
    )
    state = _add_base_offsets(last_checkpoint)
    while prefix_length < length and not state.filter("pairs > 0").isEmpty():
        offset = min(prefix_length, length - prefix_length)
        state = checkpoint(
            _rerank(
                state, partial(_doubling_step, offset), f"{_STATE_SCHEMA}, base bigint"
            ),
            packed=True,
        )
        release_materialized(last_checkpoint)
        last_checkpoint = state
        prefix_length = prefix_length + offset
    spans = checkpoint(
        _rerank(
            state,
            partial(_extract_spans, length),
            "digest binary, start bigint, stop bigint",
        )
    )
    release_materialized(last_checkpoint)
    return spans


def _add_base_offsets(state: DataFrame) -> DataFrame:
    """Add a ``base`` offset to each chunk so that ``base + position`` is globally unique."""
    # The upper bits of a chunk id hold the partition id, and the lower 33 the chunk's index in that partition.
    partition_id = "shiftright(chunk, 33)"
    chunk_index = f"chunk % {1 << 33}"
    chunk_size = "aggregate(pieces, 0L, (total, piece) -> total + piece.size + 1)"
    max_chunks, max_size = state.selectExpr(
        f"coalesce(max({chunk_index}), 0) + 1", f"coalesce(max({chunk_size}), 0)"
    ).first()
    return add_columns(
        state, base=f"({partition_id} * {max_chunks} + {chunk_index}) * {max_size}"
    )


def _rerank(
    state: DataFrame, then: Callable[[pa.Table, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Rank pairs across all chunks, then call ``then`` with each chunk and the new ranks of its positions."""
    requests = state.select("base", "asked", "heads", "tails")
    pairs = requests.mapInArrow(
        _emit_pair_requests, "head bigint, tail bigint, base bigint, position int"
    )
    window = "OVER (PARTITION BY head, tail)"
    ranked = project(
        pairs,
        "base",
        "position",
        rank=f"min(base + position) {window}",
        chunks=f"count(*) {window}",
    )
    shared = ranked.filter("chunks > 1").drop("chunks")
    cogrouped = (
        state.select("base", "pieces", "leaders")
        .groupBy("base")
        .cogroup(shared.groupBy("base"))
    )
    return cogrouped.applyInArrow(
        lambda chunk, shared_ranks: then(chunk, _resolve_ranks(chunk, shared_ranks)),
        schema,
    )


def _init_chunk(offset: int, rows: pa.RecordBatch) -> dict:
    """Build a chunk's initial state. A sentinel position after each piece keeps pairs from crossing pieces."""
    data, offsets = to_bytes_and_offsets(rows["text"])
    counts = np.maximum(np.diff(offsets) - SEED_BYTES + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    ranks = np.full(len(data) + len(rows), _UNIQUE_RANK)
    seeds = (uint64_windows(data)[starts] & ((1 << 8 * SEED_BYTES) - 1)).view(np.int64)
    ranks[starts + np.repeat(np.arange(len(rows)), counts)] = 2 * seeds + 1
    return {
        "pieces": list_array(rows["piece"], np.array([0, len(rows)])),
        **_build_rank_pairs(ranks, offset),
    }


def _doubling_step(offset: int, chunk: pa.Table, ranks: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "pieces": chunk["pieces"],
            **_build_rank_pairs(ranks, offset),
            "base": chunk["base"],
        }
    )


def _build_rank_pairs(ranks: np.ndarray, offset: int) -> dict:
    """Pair each rank with the one ``offset`` positions later. A pair's *leader* is its first position."""
    active = np.flatnonzero(
        (ranks[:-offset] != _UNIQUE_RANK) & (ranks[offset:] != _UNIQUE_RANK)
    )
    # Group equal pairs quickly by sorting on a hash, with the position packed into the low bits.
    # Fall back to a full sort if there is a hash collision.
    position_bits = len(ranks).bit_length()
    keys = mix(
        mix(ranks[active].view(np.uint64)) + ranks[active + offset].view(np.uint64)
    ).view(np.int64)
    keys <<= position_bits
    keys |= active
    keys.sort()
    active = keys & (1 << position_bits) - 1
    group_offsets = segment_offsets(ranks[active], ranks[offset:][active])
    if len(group_offsets) != len(segment_offsets(keys >> position_bits)):
        active = active[RowGroups(ranks[active], ranks[offset:][active]).order]
        group_offsets = segment_offsets(ranks[active], ranks[offset:][active])
    first_positions = active[group_offsets[:-1]]
    leaders = np.full(len(ranks), _UNIQUE_RANK)
    leaders[active] = np.repeat(first_positions, np.diff(group_offsets))
    first_positions.sort()
    requested = first_positions[
        ranks[first_positions] & ranks[first_positions + offset] & 1 == 1
    ]
    columns = {
        "leaders": leaders,
        "asked": requested,
        "heads": ranks[requested],
        "tails": ranks[requested + offset],
    }
    return {
        "pairs": [len(first_positions)],
        **{name: [pack_deltas(values)] for name, values in columns.items()},
    }


def _emit_pair_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, base in enumerate(batch["base"].to_pylist()):
            heads, tails, positions = (
                unpack_deltas(batch[name][row], np.int64)
                for name in ("heads", "tails", "asked")
            )
            yield pa.record_batch(
                {
                    "head": heads,
                    "tail": tails,
                    "base": np.full(len(positions), base),
                    "position": positions.astype(np.int32),
                }
            )


def _resolve_ranks(chunk: pa.Table, shared: pa.Table) -> np.ndarray:
    """Rank each position, using the global rank for pairs shared across chunks and the leader's position otherwise."""
    pieces = chunk["pieces"][0].values
    leaders = unpack_deltas(chunk["leaders"][0], np.int64)
    copies = np.repeat(
        pieces.field("copies").to_numpy(), pieces.field("size").to_numpy() + 1
    )
    is_active = leaders != _UNIQUE_RANK
    repeated = np.flatnonzero(np.bincount(leaders[is_active], copies[is_active]) > 1)
    rank_by_leader = np.full(len(leaders), _UNIQUE_RANK)
    rank_by_leader[repeated] = 2 * (chunk["base"][0].as_py() + repeated)
    rank_by_leader[shared["position"].to_numpy()] = 2 * shared["rank"].to_numpy() + 1
    return np.where(is_active, rank_by_leader[leaders], _UNIQUE_RANK)


def _extract_spans(length: int, chunk: pa.Table, ranks: np.ndarray) -> pa.Table:
    """Return one span per run of consecutive positions whose substrings are repeated."""
    pieces = chunk["pieces"][0].values
    piece_offsets = lengths_to_offsets(pieces.field("size").to_numpy() + 1)
    starts, stops = (
        np.flatnonzero(np.diff(ranks != _UNIQUE_RANK, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    piece_indices = np.searchsorted(piece_offsets, starts, "right") - 1
    return pa.table(
        {
            "digest": pieces.field("digest").take(piece_indices),
            "start": starts - piece_offsets[piece_indices],
            "stop": stops - 1 + length - piece_offsets[piece_indices],
        }
    )
