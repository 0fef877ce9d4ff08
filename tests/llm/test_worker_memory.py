"""Test that tasks bound their memory use and release it in Spark's reused Python workers. All texts are synthetic."""

from __future__ import annotations

import platform
import re
import tracemalloc
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleodds.llm import corpus, gram_tables, jaccard_join, quality
from candleodds.llm.arrays import lengths_to_offsets
from candleodds.llm.corpus import rebatch_by_bytes, text_slices
from tests.llm.corpora import documents

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

needs_glibc = pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc returns memory on request."
)


def get_resident_bytes() -> int:
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
    )


@needs_glibc
def test_rebatching_releases_memory_freed_by_earlier_tasks():
    # The retained arrays fragment the heap, so it cannot shrink automatically.
    arrays = [np.ones(64 << 10, np.uint8) for _ in range(2_000)][99::100]
    rss_before = get_resident_bytes()
    list(rebatch_by_bytes([pa.record_batch({"text": ["a"]})]))
    assert rss_before - get_resident_bytes() > 100 << 20
    assert all(array.all() for array in arrays)


@needs_glibc
def test_classifier_fit_releases_working_memory(spark, monkeypatch):
    def fake_descend(*_):
        return [np.ones(64 << 10, np.uint8) for _ in range(2_000)][
            99::100
        ], get_resident_bytes()

    monkeypatch.setattr(quality, "_descend", fake_descend)
    labels_df = spark.sql("SELECT 1L AS doc_id, 1 AS quality")
    _, rss_during_fit = quality.QualityModel.fit(
        documents(spark, [(1, "a text")]), labels_df
    )
    assert rss_during_fit - get_resident_bytes() > 100 << 20


def test_rebatching_does_not_copy_entire_batches():
    batch = pa.record_batch({"text": ["x" * 1_000] * 10_000})
    bytes_before = pa.total_allocated_bytes()
    assert (
        max(
            pa.total_allocated_bytes() - bytes_before
            for _ in rebatch_by_bytes([batch] * 3, 100_000)
        )
        < 300_000
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300), max_size=8), max_size=8), st.integers(1, 600)
)
def test_rebatching_is_independent_of_input_batch_boundaries(sizes, max_bytes):
    combined = pa.record_batch(
        {
            "text": pa.array(
                ["x" * size for row_sizes in sizes for size in row_sizes], pa.string()
            )
        }
    )
    batches = [
        combined[start:stop]
        for start, stop in pairwise(
            lengths_to_offsets(np.array(list(map(len, sizes)), int))
        )
    ]
    assert list(rebatch_by_bytes(batches, max_bytes)) == [
        combined[row_slice] for row_slice in text_slices(combined["text"], max_bytes)
    ]


def test_tokeniser_input_batch_size_is_bounded(spark, monkeypatch, tmp_path):
    def get_batch_sizes(df, *_):
        return df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n bigint",
        )

    documents(spark, [(1, "word ")]).selectExpr(
        "explode(sequence(1, 2000)) AS doc_id", "repeat(text, 2000) AS text"
    ).write.parquet(str(tmp_path / "docs"))
    monkeypatch.setattr(gram_tables, "map_slices", get_batch_sizes)
    monkeypatch.setattr(corpus.scratch, "is_small", lambda *_: False)
    original_setting = spark.conf.get(BATCH_BYTES_SETTING)
    sizes = [
        row.n
        for row in gram_tables.TokenisedCorpus(
            spark.read.parquet(str(tmp_path / "docs"))
        ).rows.collect()
    ]
    assert sum(sizes) > 20_000_000 and max(sizes) < 5 << 20
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_setting


def test_sum_by_key_limits_peak_memory_to_four_columns():
    keys = np.random.default_rng(0).integers(0, 20_000_000, 1_000_000, np.uint64)
    ones = np.ones((len(keys), 1), np.int64)
    tracemalloc.start()
    distinct_keys, sums = gram_tables.sum_by_key(keys, ones)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4.2 * keys.nbytes
    np.testing.assert_equal(
        (distinct_keys, sums[:, 0]), np.unique(keys, return_counts=True)
    )


def test_ordered_shingle_sets_are_emitted_in_small_batches():
    words = np.arange(1_000_000, dtype=np.uint64)
    offsets = np.arange(0, 1_000_001, 1_000)
    chunk = gram_tables.Chunk(0, pa.array(range(1_000)), words, offsets)
    lookup_results = gram_tables.LookupResults(
        {("count", 1): [pa.scalar(gram_tables.pack(np.full(len(words), 2)))]}
    )
    shingle_sets = jaccard_join._order_chunk(1, Fraction(4, 5), chunk, lookup_results)
    assert max(batch.nbytes for batch in shingle_sets.to_batches()) < 1 << 20
    assert [
        (row["doc"], row["n_shingles"], len(row["prefix"]), len(row["tokens"]))
        for row in shingle_sets.to_pylist()
    ] == [(doc, 1_000, 201, 8_000) for doc in range(1_000)]


def test_finds_near_duplicates_across_batches_within_a_chunk(spark, monkeypatch):
    monkeypatch.setattr(gram_tables, "on_all_cores", lambda df: df.coalesce(1))
    rows = [
        (n, " ".join(f"w{n % 5}x{word}" for word in range(20_000 + n)))
        for n in range(9)
    ]
    actual = jaccard_join.jaccard_components(
        documents(spark, rows), shingle_words=1
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (n, 20_000 + n, n % 5, int(n != 4)) for n in range(9)
    ]
