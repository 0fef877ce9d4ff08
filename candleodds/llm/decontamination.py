"""Detect benchmark passages in training texts by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``t`` words, the word k-gram with the minimum hash is selected as a fingerprint. Two
texts that share ``t`` consecutive words therefore share a fingerprint at the same offset in that window. Both
sides are joined on fingerprint, and each candidate is extended left and right by comparing the actual words.

The corpus is read once. A fixed-size bitmap filters out fingerprints that cannot match any benchmark item,
which keeps the shuffle small and supports a benchmark of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_columns, aggregate, project
from candleodds.llm.arrays import (
    list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    segment_offsets,
    sliding_argmin,
)
from candleodds.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_TYPE,
    EMPTY_SPANS,
    TEXT,
    checkpoint,
    join_results,
    map_slices,
    on_all_cores,
    collect_spans,
    unwrap_rows,
)
from candleodds.llm.words import NOT_ALPHANUMERIC, WordSpans, ngram_hashes, split_words
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import release_materialized

# Log2 of the bitmap size in bits (8 MiB).
_BITMAP_BITS = 26

# A fingerprint for matches of `span` words, with the preceding words (nearest first) and the words starting at it.
_SEED_SCHEMA = "fingerprint bigint, span bigint, at bigint, behind array<binary>, ahead array<binary>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``).

    A non-empty item with fewer words must match in full. Words are split on non-alphanumeric ASCII
    characters, and A-Z are lowercased. For each row, returns ``doc_id``, ``n_words``,
    ``spans`` (the maximal half-open ranges of matched words) and the distinct sorted ``item_ids``.

    A null text on either side has no words, and texts are searched in full regardless of length. Null and
    duplicate document ids pass through. Items that share an id are listed once; an item with a null id still
    matches words but is not listed. An empty benchmark matches nothing, and empty ``docs`` give empty output.
    Other columns are ignored.
    """
    return _find_matches(docs, benchmark, window_words).select(
        "doc.doc_id", "n_words", "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` in which :func:`find_contamination` finds no match, unchanged."""
    contaminated = project(
        _find_matches(docs, benchmark, window_words).filter("size(spans) > 0"),
        "doc",
        hit="true",
    )
    return unwrap_rows(
        join_results(
            docs, checkpoint(contaminated.distinct()), doc=DOCUMENT_KEY
        ).filter("hit IS NULL")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError(f"A window must have at least one word, not {window_words}.")
    items = project(benchmark, item_id="item_id", text=TEXT)
    id_type = dict(items.dtypes)["item_id"]
    item_seeds = checkpoint(
        map_slices(
            items,
            partial(_build_item_seeds, window_words),
            f"item_id {id_type}, {_SEED_SCHEMA}",
        )
    )
    match_lengths, bitmap = _build_prefilter(item_seeds)

    texts = project(on_all_cores(docs), doc=DOCUMENT_KEY, text=TEXT)
    schema = (
        f"doc {DOCUMENT_KEY_TYPE}, n_words bigint, seeds array<struct<{_SEED_SCHEMA}>>"
    )
    doc_seeds = map_slices(
        texts, partial(_build_document_seeds, match_lengths, bitmap), schema
    )
    doc_seeds = checkpoint(
        add_columns(doc_seeds, row_id="monotonically_increasing_id()")
    )

    matches = _extend_seeds(doc_seeds.selectExpr("row_id", "inline(seeds)"), item_seeds)
    matched_item_ids = aggregate(
        matches, ["row_id"], item_ids="sort_array(collect_set(item_id))"
    )
    doc_matches = checkpoint(
        collect_spans(matches, "row_id").join(matched_item_ids, "row_id")
    )
    release_materialized(item_seeds, matches)
    return add_columns(
        join_by_key(doc_seeds.drop("seeds"), doc_matches, ["row_id"], "row_id", "left"),
        spans=f"coalesce(spans, {EMPTY_SPANS})",
        item_ids="coalesce(item_ids, array())",
    )


def _build_prefilter(item_seeds: DataFrame) -> tuple[list[int], Broadcast]:
    """Return the match lengths to search for and a broadcast bitmap of item fingerprints. Both are bounded in size."""
    match_lengths = sorted(
        row.span for row in item_seeds.select("span").distinct().collect()
    )
    bit_indices = project(item_seeds, slot=f"fingerprint & {(1 << _BITMAP_BITS) - 1}")
    bitmasks = aggregate(
        add_columns(bit_indices, cell="slot DIV 64"),
        ["cell"],
        bits="bit_or(shiftleft(1L, int(slot % 64)))",
    )
    bitmask_table = bitmasks.toArrow()
    bitmap = np.zeros(1 << (_BITMAP_BITS - 6), np.int64)
    bitmap[bitmask_table["cell"].to_numpy()] = bitmask_table["bits"].to_numpy()
    return match_lengths, item_seeds.sparkSession.sparkContext.broadcast(bitmap)


def _extend_seeds(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join document and item seeds that share a fingerprint and a full window of words around it.

    Both sides are exploded to every window containing the fingerprint, and the window is part of the join key.
    Texts that share only a shorter phrase therefore produce no join rows, however many of them there are.
    """

    def explode_windows(df: DataFrame, *passthrough_columns: str) -> DataFrame:
        exploded = df.selectExpr(
            "*", "explode(sequence(0, size(behind))) AS back"
        ).filter("back + size(ahead) >= span")
        words = (
            "concat(reverse(slice(behind, 1, back)), slice(ahead, 1, int(span) - back))"
        )
        return project(
            exploded,
            *passthrough_columns,
            "fingerprint",
            words=f"array_join(CAST({words} AS array<string>), ' ')",
        )

    item_windows = checkpoint(explode_windows(item_seeds, "item_id").distinct())
    doc_windows = explode_windows(
        seeds, "row_id", "at - back AS start", "at - back + span AS stop"
    )
    joined = join_by_key(doc_windows, item_windows, ["fingerprint", "words"], "row_id")
    matches = checkpoint(joined.select("row_id", "item_id", "start", "stop"))
    release_materialized(item_windows)
    return matches


def _winnow(
    words: WordSpans, hashes: np.ndarray, span: int, wanted: np.ndarray | bool
) -> tuple[np.ndarray, np.ndarray]:
    """Select positions and fingerprints that detect every match of ``span`` words in the texts where ``wanted`` is true."""
    ngram_size = (span + 1) // 2
    gram_hashes = ngram_hashes(hashes, ngram_size)
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - span + 1, 0) * wanted
    )
    min_positions = sliding_argmin(gram_hashes, span - ngram_size + 1)[window_starts]
    positions = min_positions[segment_offsets(min_positions)[:-1]]
    return positions, mix(gram_hashes[positions] + np.uint64(span)).view(np.int64)


def _build_seeds(
    words: WordSpans, span: int, positions: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    """Build one seed per fingerprint, with its text index (``owner``) and every word that a match could cover."""
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    local_positions = positions - words.offsets[text_indices]
    n_behind = np.minimum(local_positions, span // 2)
    n_ahead = np.minimum(words.offsets[text_indices + 1] - positions, span)
    columns = {
        "owner": text_indices,
        "fingerprint": fingerprints,
        "span": np.full(len(positions), span),
        "at": local_positions,
        "behind": list_array(
            words.spelled(-concat_ranges(1 - positions, n_behind)),
            lengths_to_offsets(n_behind),
        ),
        "ahead": list_array(
            words.spelled(concat_ranges(positions, n_ahead)),
            lengths_to_offsets(n_ahead),
        ),
    }
    return pa.record_batch(columns)


def _build_item_seeds(window_words: int, rows: pa.RecordBatch) -> dict:
    words = split_words(rows["text"], NOT_ALPHANUMERIC)
    hashes = words.hashes()
    spans = np.clip(np.diff(words.offsets), 1, window_words)
    seeds = pa.concat_batches(
        [
            _build_seeds(words, span, *_winnow(words, hashes, span, spans == span))
            for span in set(spans.tolist())
        ]
    )
    return {"item_id": rows["item_id"].take(seeds["owner"])} | {
        name: seeds[name] for name in seeds.column_names[1:]
    }


def _build_document_seeds(
    spans: Sequence[int], bitmap: Broadcast, rows: pa.RecordBatch
) -> dict:
    words = split_words(rows["text"], NOT_ALPHANUMERIC)
    hashes, seed_batches = words.hashes(), []
    for span in spans or [1]:
        positions, fingerprints = _winnow(words, hashes, span, True)
        bit_indices = fingerprints & ((1 << _BITMAP_BITS) - 1)
        is_candidate = (bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        seed_batches.append(
            _build_seeds(
                words, span, positions[is_candidate], fingerprints[is_candidate]
            )
        )
    seeds = pa.concat_batches(seed_batches).sort_by("owner")
    offsets = np.searchsorted(seeds["owner"].to_numpy(), np.arange(len(rows) + 1))
    seeds_per_doc = list_array(seeds.drop_columns("owner").to_struct_array(), offsets)
    return {
        "doc": rows["doc"],
        "n_words": np.diff(words.offsets),
        "seeds": seeds_per_doc,
    }
