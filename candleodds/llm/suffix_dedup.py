"""Remove long substrings that occur more than once in a corpus (Lee et al., 2022).

Suffixes are ranked by :mod:`prefix_doubling`. Most of a corpus is unique, so a prefilter first drops
positions that provably cannot repeat. Each substring is fingerprinted by its minimizer, the smallest hash
of the long n-grams it contains, so equal substrings get equal fingerprints. The prefilter can produce
false positives but no false negatives; the suffix ranks determine the exact matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from candleodds.functions.expressions import add_columns, aggregate, project
from candleodds.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    segment_offsets,
    segment_sums,
    sliding_argmin,
)
from candleodds.llm.corpus import (
    EMPTY_SPANS,
    TEXT,
    checkpoint,
    join_results,
    merge_spans,
    on_all_cores,
    rebatch_by_bytes,
    collect_spans,
    text_slices,
    unwrap_rows,
)
from candleodds.llm.prefix_doubling import CHUNK_POSITIONS, find_repeated_spans
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import release_materialized

# Number of positions the prefilter hashes at a time, small enough to fit in the CPU cache.
_PREFILTER_POSITIONS = 1 << 15

_TEXT_DIGEST = f"unhex(md5({TEXT}))"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, *, chunk_positions: int = CHUNK_POSITIONS
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a text; substrings never span texts.
    Returns every row and column of ``docs`` plus ``removed``, the maximal half-open byte spans, and ``kept``,
    the remaining bytes (a removal may split a character). Existing columns with those names are replaced.

    Null text is treated as empty, and texts of any length are searched in full. IDs do not affect the result
    and may be null or duplicated. A duplicate row counts as a second occurrence, so both rows lose their text
    if it is long enough. Empty input produces empty output.
    """
    texts = project(
        on_all_cores(docs), "doc_id", text=f"binary({TEXT})", text_digest=_TEXT_DIGEST
    )
    texts = add_columns(texts, text_hash="xxhash64(text)")
    candidates = _find_candidate_pieces(texts, min_bytes, chunk_positions)
    pieces = _extract_pieces(texts, candidates)

    distinct_pieces = checkpoint(
        aggregate(
            pieces,
            ["digest"],
            copies="count(*)",
            family="min(family)",
            text="first(text)",
        )
    )
    sorted_pieces = distinct_pieces.repartitionByRange(
        "family", "digest"
    ).sortWithinPartitions("family", "digest")
    piece_spans = find_repeated_spans(sorted_pieces, min_bytes, chunk_positions)
    spans_with_origin = join_by_key(
        pieces.select("digest", "text_digest", "origin"),
        piece_spans,
        ["digest"],
        "text_digest",
    )
    text_spans = project(
        spans_with_origin, "text_digest", start="origin + start", stop="origin + stop"
    )

    # Identical texts were deduplicated before ranking. All their substrings repeat, so add a full-text span.
    duplicate_spans = aggregate(
        texts,
        ["text_digest"],
        copies="count(*)",
        start="0L",
        stop="bigint(max(octet_length(text)))",
    )
    duplicate_spans = duplicate_spans.filter(
        f"copies > 1 AND stop >= {min_bytes}"
    ).drop("copies")
    spans = checkpoint(collect_spans(text_spans.union(duplicate_spans), "text_digest"))
    release_materialized(candidates, pieces, distinct_pieces, piece_spans)

    joined = join_results(on_all_cores(docs), spans, text_digest=_TEXT_DIGEST)
    joined = add_columns(joined, spans=f"coalesce(spans, {EMPTY_SPANS})")
    remaining_bytes = arrow_udf(_remove_spans, "binary")(
        expr("binary(coalesce(row.text, ''))"), "spans"
    )
    return unwrap_rows(
        joined.withColumn("kept", remaining_bytes), removed="spans", kept="kept"
    )


def _find_candidate_pieces(
    texts: DataFrame, length: int, piece_positions: int
) -> DataFrame:
    """Find the ``pieces`` of each distinct text that may contain a repeated substring, and checkpoint them.

    Each substring falls in at most one piece. Pieces with the same ``family`` are likely to be similar.
    """
    schema = "text_hash bigint, start int, stop int, fingerprint bigint, recurs boolean"
    runs = checkpoint(
        texts.select("text_hash", "text").mapInArrow(
            partial(_fingerprint_runs, length), schema
        )
    )
    position_key = "text_hash ^ start"
    repeated = aggregate(
        runs,
        ["fingerprint"],
        repeated=f"min({position_key}) != max({position_key}) OR bool_or(recurs)",
    )
    repeated = checkpoint(repeated.filter("repeated").drop("repeated"))
    candidate_runs = join_by_key(
        runs.drop("recurs"), repeated, ["fingerprint"], "text_hash", "left_semi"
    )
    regions = merge_spans(candidate_runs, "text_hash", family="min(fingerprint)")
    pieces = add_columns(
        regions,
        origin=f"explode(sequence(bigint(start), stop - {length}, {piece_positions}))",
    )
    piece_struct = f"struct(origin, least(stop - origin, {piece_positions + length - 1}) AS size, family)"
    pieces_by_text = checkpoint(
        aggregate(pieces, ["text_hash"], pieces=f"collect_list({piece_struct})")
    )
    release_materialized(runs, repeated)
    return pieces_by_text


def _extract_pieces(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the bytes of the candidate pieces, once per distinct text, and checkpoint them."""
    pieces = join_by_key(texts, candidates, ["text_hash"], "doc_id").selectExpr(
        "text_digest", "text", "inline(pieces)"
    )
    pieces = project(
        pieces,
        "text_digest",
        "origin",
        "family",
        text="substring(text, int(origin) + 1, int(size))",
    )
    return checkpoint(
        add_columns(
            pieces.dropDuplicates(["text_digest", "origin"]), digest="unhex(md5(text))"
        )
    )


def _fingerprint_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte span of each run of consecutive substrings that share a fingerprint.

    ``recurs`` is true if the fingerprint comes from more than one n-gram in the run, as in periodic text.
    """
    for batch in rebatch_by_bytes(batches):
        data, offsets = to_bytes_and_offsets(batch["text"])
        if len(data) < length:
            continue
        # A substring stays within one text if it starts at or before that text's last valid start.
        last_starts = offsets[1:] - length
        starts, ngram_starts, fingerprints = _find_minimizers(
            data, length, borders=np.concatenate([offsets, last_starts + 1])
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        within_text = starts <= last_starts[text_indices]
        run_offsets = segment_offsets(fingerprints, text_indices, within_text)
        run_starts = run_offsets[:-1][within_text[run_offsets[:-1]]]
        run_stops = run_offsets[1:][within_text[run_offsets[:-1]]]
        stops = np.append(starts, len(data) - length + 1)[run_stops] - 1 + length
        text_starts = offsets[text_indices[run_starts]]
        yield pa.record_batch(
            {
                "text_hash": batch["text_hash"].take(text_indices[run_starts]),
                "start": (starts[run_starts] - text_starts).astype(np.int32),
                "stop": (stops - text_starts).astype(np.int32),
                "fingerprint": fingerprints[run_starts],
                "recurs": ngram_starts[run_starts] != ngram_starts[run_stops - 1],
            }
        )


def _find_minimizers(
    data: np.ndarray, length: int, borders: np.ndarray
) -> Iterator[np.ndarray]:
    """Return the substring start, minimizer position and hash wherever the minimizer changes and at ``borders``."""
    window_size = max(1, length // 4)
    ngram_size = length - window_size + 1
    powers = np.cumprod(np.full(_PREFILTER_POSITIONS + length, GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(
            _PREFILTER_POSITIONS + length,
            pow(int(GOLDEN_GAMMA), -1, 1 << 64),
            np.uint64,
        )
    )
    minimizers = []
    for chunk_start in range(0, len(data) - length + 1, _PREFILTER_POSITIONS):
        chunk = data[chunk_start : chunk_start + _PREFILTER_POSITIONS + length - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        ) * inverse_powers[: len(prefix_sums) - ngram_size]
        min_indices = sliding_argmin(hashes, window_size)
        chunk_borders = (
            borders[
                (borders >= chunk_start) & (borders < chunk_start + len(min_indices))
            ]
            - chunk_start
        )
        starts = np.union1d(segment_offsets(min_indices)[:-1], chunk_borders)
        minimizers.append(
            (
                chunk_start + starts,
                chunk_start + min_indices[starts],
                hashes[min_indices[starts]].view(np.int64),
            )
        )
    return map(np.concatenate, zip(*minimizers, strict=True))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's disjoint spans and return the remaining bytes."""
    results = [pa.array([], pa.binary())]
    for row_slice in text_slices(texts):
        data, offsets = to_bytes_and_offsets(texts[row_slice])
        span_counts = spans[row_slice].value_lengths().to_numpy()
        starts, stops = (
            column.to_numpy() for column in spans[row_slice].flatten().flatten()
        )
        remaining_bytes = np.delete(
            data,
            concat_ranges(
                starts + np.repeat(offsets[:-1], span_counts), stops - starts
            ),
        )
        results.append(
            binary_array(
                remaining_bytes,
                offsets
                - lengths_to_offsets(
                    segment_sums(stops - starts, lengths_to_offsets(span_counts))
                ),
            )
        )
    return pa.concat_arrays(results)
