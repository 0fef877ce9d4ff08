from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from candleodds.llm import minhash_dedup
from candleodds.llm.minhash_dedup import drop_minhash_duplicates, minhash_components
from candleodds.llm.odd_sketch import LshScheme, pairwise_hamming_distances
from tests.building import LARGE_INPUT_SETTINGS, settings
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    OVERSIZED_ROW,
    to_multiset,
    documents,
    make_near_duplicate_corpus,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters


def expected_rows(rows, shingle_size, threshold):
    clusters = brute_force_jaccard_clusters(rows, shingle_size, Fraction(threshold))
    return to_multiset(
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, n_shingles, component_id, _ in clusters
    )


def test_minhash_components_match_brute_force(spark):
    rows = [*make_near_duplicate_corpus(5), *EDGE_CASE_ROWS, OVERSIZED_ROW]
    assert to_multiset(
        minhash_components(documents(spark, rows), 2, 0.8)
    ) == expected_rows(rows, 2, "0.8")


def test_small_tiles_and_cells_find_all_edges_without_representatives(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "_LEADERS_TRIED", 0)
    rows = [*make_near_duplicate_corpus(6), *EDGE_CASE_ROWS]
    with settings(spark, LARGE_INPUT_SETTINGS):
        actual = to_multiset(
            minhash_components(
                documents(spark, rows), 3, 0.9, cell_shingles=900, tile_sets=7
            )
        )
    assert actual == expected_rows(rows, 3, "0.9")


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(0)
    candidate_counts = []
    original_confirm = minhash_dedup._confirm
    monkeypatch.setattr(
        minhash_dedup,
        "_confirm",
        lambda *args: candidate_counts.append(args[0].count())
        or original_confirm(*args),
    )

    def make_variant(doc_id, n_changes):
        changed_positions = rng.sample(range(100), n_changes)
        return doc_id, " ".join(
            f"own{doc_id}.{i}" if i in changed_positions else f"word{i}"
            for i in range(100)
        )

    rows = [
        make_variant(doc_id, 1 if doc_id < 3_000 else 14) for doc_id in range(3_010)
    ]
    component_sizes_df = (
        minhash_components(documents(spark, rows), 2, 0.8)
        .groupBy("component_id")
        .count()
    )
    assert dict(component_sizes_df.collect()) == {0: 3_000} | dict.fromkeys(
        range(3_000, 3_010), 1
    )
    assert sum(candidate_counts) < 3 * len(rows)


def test_keeps_one_row_per_component(spark):
    # The first three rows match transitively: adjacent rows have a similarity of exactly 0.8, the outer pair less.
    rows = [
        (5, "b c d e"),
        (3, "a b c d e"),
        (None, "a b c d"),
        (7, "x y"),
        (7, "x y"),
        (8, "X Y"),
        (9, ""),
        (9, ""),
    ]
    deduped_df = drop_minhash_duplicates(
        documents(spark, [*rows, (3, "alone")]), shingle_words=1, threshold=0.8
    )
    assert to_multiset(deduped_df) == to_multiset(
        (*row, *COLLIDING_COLUMNS)
        for row in [(3, "a b c d e"), (7, "x y"), (9, ""), (9, ""), (3, "alone")]
    )


@pytest.mark.parametrize(("shared", "tolerance"), [(800, 0.035), (950, 0.016)])
def test_sketches_estimate_high_similarities_within_tolerance(shared, tolerance):
    scheme = LshScheme.for_threshold(0.8, minhash_dedup.MISS_PROBABILITY)
    n_exclusive = (1_000 - shared) // 2
    unions = np.random.default_rng(0).integers(0, 2**64, (300, 1_000), np.uint64)
    offsets = np.arange(len(unions) + 1) * (shared + n_exclusive)
    (left_buckets, left_sketches), (right_buckets, right_sketches) = (
        scheme.sign(members.ravel(), offsets)
        for members in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    distances = pairwise_hamming_distances(left_sketches, right_sketches)
    errors = scheme.similarity(distances.diagonal()) - shared / 1_000
    assert abs(errors.mean()) < 0.005 and errors.std() < tolerance
    assert (left_buckets == right_buckets).any(axis=1).all()
    assert np.array_equal(
        distances <= scheme.max_distance, np.eye(len(unions), dtype=bool)
    )
