from __future__ import annotations

import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleodds.llm.arrays import dense_ranks
from candleodds.llm.components import connected_components
from candleodds.llm.jaccard_join import drop_near_duplicates, jaccard_components
from candleodds.llm.set_trie import SetTrie
from candleodds.llm.words import ngram_hashes, shingle_hashes
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_near_duplicate_corpus,
    split_words,
)


def brute_force_jaccard_clusters(rows, shingle_size, threshold):
    shingle_sets = [
        {
            tuple(words[offset : offset + shingle_size])
            for offset in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    for start, (doc_id, _) in enumerate(rows):
        component = [start]
        for node in component:
            component += [
                neighbour for neighbour in adjacency[node] if neighbour not in component
            ]
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[start]), min(ids, default=None), len(
            adjacency[start]
        )


@pytest.mark.parametrize(
    ("size", "threshold", "cell_shingles"), [(4, "0.85", 400_000), (2, "0.6", 700)]
)
def test_jaccard_components_match_brute_force(spark, size, threshold, cell_shingles):
    rows = [*make_near_duplicate_corpus(2), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    components_df = jaccard_components(
        docs, size, float(threshold), cell_shingles=cell_shingles, chunk_bytes=9_000
    )
    assert to_multiset(components_df) == to_multiset(
        brute_force_jaccard_clusters(rows, size, Fraction(threshold))
    )


def test_keeps_one_row_per_component(spark, any_size):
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
    deduped_df = drop_near_duplicates(
        documents(spark, [*rows, (3, "alone")]), shingle_words=1, threshold=0.8
    )
    assert to_multiset(deduped_df) == to_multiset(
        (*row, *COLLIDING_COLUMNS)
        for row in [(3, "a b c d e"), (7, "x y"), (9, ""), (9, ""), (3, "alone")]
    )


small_sets = st.lists(
    st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=20
)


@settings(deadline=None)
@given(small_sets, small_sets, st.integers(1, 10))
def test_set_trie_matches_brute_force(indexed_sets, probe_sets, threshold_tenths):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens in sets], np.array(
            [len(tokens) for tokens in sets]
        )

    threshold = Fraction(threshold_tenths, 10)
    matches = SetTrie(*to_arrays(indexed_sets)).matches(
        *to_arrays(probe_sets), threshold
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, left in enumerate(indexed_sets)
        for probe_id, right in enumerate(probe_sets)
        if len(left & right) >= threshold * len(left | right)
    ]


def test_connected_components_maps_path_and_star_graphs_to_min_node(spark):
    path = random.Random(0).sample(range(10, 30), 20)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 200)), (7, 7)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert to_multiset(roots_df) == to_multiset(
        (
            dict.fromkeys(range(11, 30), 10)
            | dict.fromkeys([*range(101, 200), 500], 100)
        ).items()
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)


def test_shingling_peak_memory_is_close_to_output_size():
    words = np.random.default_rng(0).integers(0, 20, (1_000, 1_000), np.uint64)
    tracemalloc.start()
    shingles, _ = shingle_hashes(words.ravel(), np.arange(0, words.size + 1, 1_000), 5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1.5 * words.nbytes
    assert (shingles == np.concatenate([ngram_hashes(text, 5) for text in words])).all()
    assert (dense_ranks(shingles) == np.unique(shingles, return_inverse=True)[1]).all()
