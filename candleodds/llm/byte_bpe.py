"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*:
encoding the pair's bytes in isolation yields the same two tokens. Instead of applying merges, the encoder
therefore takes the longest match at each position, found with an Aho-Corasick automaton, and backtracks to
shorter tokens when a pair is incompatible. The automaton operates on strings, so bytes are decoded as Latin-1.

Token ids are packed as little-endian uint32 into one binary value per document, which is the layout
that training code memory-maps.
"""

from __future__ import annotations

import base64
import math
import struct
from collections.abc import Iterator, Mapping
from contextlib import closing
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from candleodds.functions.expressions import project
from candleodds.llm.arrays import binary_array, to_bytes_and_offsets
from candleodds.llm.corpus import UNICODE_TEXT, on_all_cores, rebatch_by_bytes
from candleodds.llm.memo import MemoCache
from candleodds.llm.memory import releasing_memory

# Pre-tokenisation pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One step in a token's merge sequence: (first part, last part, rank of the next merge).
_MergeStep = tuple[str, str, float]


def encode(
    docs: DataFrame,
    ranks_path: str | Path,
    pattern: str = SPLIT_PATTERN,
    decoded: bool = False,
) -> DataFrame:
    """Tokenise documents in one pass, encoding each match of ``pattern`` as tiktoken does without special tokens.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids`` for each row. If ``decoded`` is true, the ids are also
    decoded to bytes in the same task and returned as ``decoded``. The ranks file is read once, on the driver.

    Null or empty text yields no tokens, and long text is never truncated. Null and duplicate ``doc_id``
    values are preserved, other columns are ignored, and empty input yields an empty DataFrame.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(broadcast_ranks.value)
        with releasing_memory(), closing(
            Encoder(broadcast_ranks.value, pattern)
        ) as encoder:
            for batch in rebatch_by_bytes(batches):
                encoded = [encoder.encode(text) for text in batch["text"].to_pylist()]
                ids = pa.array(encoded, pa.binary())
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": [len(buf) // 4 for buf in encoded],
                    "token_ids": ids,
                }
                yield pa.record_batch(
                    columns | ({"decoded": decoder.decode(ids)} if decoded else {})
                )

    schema = "doc_id bigint, n_tokens bigint, token_ids binary" + (
        ", decoded binary" if decoded else ""
    )
    return project(
        on_all_cores(docs), doc_id="bigint(doc_id)", text=UNICODE_TEXT
    ).mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode each row's ``token_ids`` to bytes, returning ``doc_id`` and ``decoded``.

    Null ``token_ids`` decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(
        load_ranks(ranks_path)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(broadcast_ranks.value)
        for batch in rebatch_by_bytes(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": decoder.decode(batch["text"])}
            )

    input_df = project(
        encoded_df, doc_id="bigint(doc_id)", text="coalesce(token_ids, X'')"
    )
    return input_df.mapInArrow(decode_partition, "doc_id bigint, decoded binary")


def load_ranks(path: str | Path) -> dict[str, int]:
    """Load a ``.tiktoken`` file as a mapping from Latin-1 token to rank. A token's rank is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }
    if not all(chr(byte) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte.")
    return ranks


class Encoder:
    """Encodes one text at a time, caching results for pre-tokenised pieces and token pairs."""

    def __init__(self, ranks: Mapping[str, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        max_token_length = max(map(len, ranks))
        self._pieces = MemoCache(self._encode_piece)
        self._compatible = MemoCache(self._are_compatible)
        self._shorter = MemoCache(
            self._longest_proper_prefix, longest_key=max_token_length
        )
        self._steps = MemoCache(self._making_of, longest_key=max_token_length)

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed token ids."""
        return b"".join(
            map(self._pieces.__getitem__, self._split(text, concurrent=False))
        )

    def close(self) -> None:
        """Release the caches. They form reference cycles with the encoder and would otherwise outlive the task."""
        del self._pieces, self._compatible, self._shorter, self._steps

    def _encode_piece(self, match: str) -> bytes:
        piece = match.encode().decode("latin-1")
        tokens = [piece] if piece in self._ranks else self._backtrack(piece)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _backtrack(self, piece: str) -> list[str]:
        """Split ``piece`` into its unique sequence of compatible tokens.

        Only one such sequence ends at any given position, so dead-end positions never need to be
        revisited and the running time is linear in the length of the piece.
        """
        size = len(piece)
        longest_match = [0] * (size + 1)
        for end_index, length in self._automaton.iter(piece):
            longest_match[end_index + 1 - length] = length

        compatible = self._compatible
        longest_prefix = self._shorter
        tokens: list[str] = []
        dead_ends = set()
        position, token = 0, piece[: longest_match[0]]
        while position < size:
            stop = position + len(token)
            if not token:
                dead_ends.add(position)
                position -= len(tokens[-1])
                token = longest_prefix[tokens.pop()]
            elif stop not in dead_ends and (
                compatible[tokens[-1], token] if tokens else self._steps[token]
            ):
                tokens.append(token)
                position = stop
                token = piece[stop : stop + longest_match[stop]]
            else:
                token = longest_prefix[token]
        return tokens

    def _longest_proper_prefix(self, token: str) -> str:
        """Return the longest proper prefix of ``token`` in the vocabulary, or an empty string for a single byte."""
        return next(
            (
                token[:size]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in self._ranks
            ),
            "",
        )

    def _are_compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        left_steps = self._steps[pair[0]]
        right_steps = self._steps[pair[1]]
        if not left_steps or not right_steps:
            return False
        left_index = right_index = 0
        while True:
            _, tail, left_rank = left_steps[left_index]
            head, _, right_rank = right_steps[right_index]
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1

    def _making_of(self, token: str) -> list[_MergeStep]:
        """Return the merge steps that build ``token`` from its bytes, or an empty list if it is unreachable."""
        parts, steps = list(token), []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if rank == math.inf:
                return []
            steps.append((parts[0], parts[-1], rank))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*steps, (token, token, math.inf)]


class Decoder:
    """Decodes batches of packed token ids to bytes."""

    def __init__(self, ranks: Mapping[str, int]):
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token.encode("latin-1")
        self._tokens = pa.array(tokens, pa.large_binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(packed_ids)
        if (offsets % 4).any():
            raise ValueError("Packed token ids must be four bytes each.")
        ids = data.view("<u4")
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("A token id is not in the vocabulary.")
        token_bytes, token_offsets = to_bytes_and_offsets(tokens)
        return binary_array(token_bytes, token_offsets[offsets // 4])
