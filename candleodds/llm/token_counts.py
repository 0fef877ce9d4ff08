"""Count tokens for a SentencePiece byte-pair encoding (BPE) model without materializing them.

Symbols form a linked list, and a heap holds the adjacent pairs by rank. Merging the lowest-ranked pair
until none remain takes O(n log n). The token count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from candleodds.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    segment_sums,
)
from candleodds.llm.corpus import UNICODE_TEXT, on_all_cores, text_slices
from candleodds.llm.memo import MemoCache

# SentencePiece encodes a space as this character, so it cannot distinguish the two.
_SPACE_MARK = "▁"

# Distinct segments are counted once per slice, so larger slices save dictionary lookups.
_SLICE_BYTES = 4 << 20


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count excluding BOS and EOS, in a single pass.

    The model file is read once, on the driver. Strings such as ``<s>`` are treated as ordinary text. Null or
    empty text has zero tokens, and texts of any length are counted in full. All rows and other columns are
    preserved, including nulls and duplicates. An existing ``n_tokens`` column is replaced, and empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*broadcast_model.value)
        for texts in batches:
            slice_counts = [
                counter.count(texts[row_slice])
                for row_slice in text_slices(texts, _SLICE_BYTES)
            ]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *slice_counts]))

    return on_all_cores(docs).withColumn(
        "n_tokens", arrow_udf(count_batch_tokens, "bigint")(expr(UNICODE_TEXT))
    )


def load_model(model_path: str | Path) -> tuple[dict[str, int], np.ndarray]:
    """Load the ``ranks`` and ``cuts`` for a :class:`TokenCounter`. Rank 0 is the highest score, and ties share a rank.

    Only BPE models with byte fallback and no normalisation are supported. Other models are detected and
    rejected by comparing the token counts of a few probe strings against SentencePiece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    ids = list(range(model.get_piece_size()))
    reserved = map(
        any,
        zip(
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_byte(ids),
            strict=True,
        ),
    )
    scores = {
        piece.replace(_SPACE_MARK, " "): score
        for piece, score, is_reserved in zip(
            model.id_to_piece(ids), model.get_score(ids), reserved, strict=True
        )
        if not is_reserved
    }
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}

    cuts = np.ones((256, 256), bool)
    cuts[:, 0x80:0xC0] = False
    for first, second in {pair for piece in ranks for pair in pairwise(piece.encode())}:
        cuts[first, second] = False

    probes = ["a", "  two  spaces\t\n", "ﬁ ① \U0010fffd", "".join(list(ranks)[::97])]
    if TokenCounter(ranks, cuts).count(pa.array(probes)).tolist() != [
        len(model.encode(text)) for text in probes
    ]:
        raise ValueError(
            f"{model_path} is not a byte-pair model with byte fallback and no normalisation."
        )
    return ranks, cuts


class TokenCounter:
    """Counts tokens by splitting texts into independent segments.

    ``cuts`` is true for each pair of bytes that belong to different characters and are never adjacent in
    a vocabulary piece. No merge can cross such a boundary, so texts are split there.
    """

    def __init__(self, ranks: Mapping[str, int], cuts: np.ndarray):
        self._cuts = cuts
        self._known = MemoCache(partial(count_merged, ranks))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. As in SentencePiece, non-empty texts are prefixed with a space."""
        data, offsets = to_bytes_and_offsets(
            pc.replace_substring(texts, _SPACE_MARK, " ")
        )
        non_empty = offsets[:-1] < offsets[1:]
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._known.__getitem__, distinct), np.int64, len(distinct)
        )
        return segment_sums(
            counts[segments.indices.to_numpy()], np.searchsorted(boundaries, offsets)
        )


def count_merged(ranks: Mapping[str, int], segment: str) -> int:
    """Apply BPE merges to a segment, lowest rank first and leftmost on ties, and return the token count.

    Each symbol is identified by the index of its first character. An out-of-vocabulary character falls
    back to one symbol per byte and is never merged.
    """
    size, get_rank = len(segment), ranks.get
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(segment[i : i + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, stop = heappop(heap)
        right = next_index[left]
        # The entry is stale if either of its symbols has been merged since it was pushed.
        if right >= size or next_index[right] != stop:
            continue
        num_merges += 1
        next_index[left], next_index[right], prev_index[stop] = stop, size, left
        prev_start = prev_index[left]
        next_stop = next_index[stop]
        if prev_start >= 0 and (rank := get_rank(segment[prev_start:stop])) is not None:
            heappush(heap, (rank, prev_start, stop))
        if stop < size and (rank := get_rank(segment[left:next_stop])) is not None:
            heappush(heap, (rank, left, next_stop))
    num_symbols = size
    if not segment.isascii():
        num_symbols += sum(
            len(character.encode()) - 1
            for character in segment
            if character not in ranks
        )
    return num_symbols - num_merges
