from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from candleodds.llm import prefix_doubling
from candleodds.llm.suffix_dedup import remove_repeated_substrings
from tests.building import LARGE_INPUT_SETTINGS, settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_near_duplicate_corpus,
)


def brute_force_substring_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(run.span() for run in re.finditer(b"\x01+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )


def make_borderline_texts(min_length):
    """Generate repeats one byte below, at and above ``min_length``, periodic texts, and a passage split in two."""
    rng = random.Random(min_length)

    def make_random_text(size):
        return "".join(rng.choices("abcdefghijklmnop", k=size))

    texts = []
    for size in (min_length - 1, min_length, min_length + 1, 3 * min_length):
        passage = make_random_text(size)
        texts += [
            f"{make_random_text(50)}1{passage}1",
            f"2{passage}2{make_random_text(70)}",
            passage,
        ]
    halves = (make_random_text(min_length - 2), make_random_text(min_length - 2))
    repeated_passage = make_random_text(min_length)
    texts += [
        *halves,
        "".join(halves),
        f"{repeated_passage}3{repeated_passage}",
        "q" * min_length,
        "r" * (min_length + 1),
        "st" * min_length,
    ]
    return list(
        enumerate(
            [*texts, f"é{repeated_passage[::-1]}", f"©{repeated_passage[::-1]}"], 5000
        )
    )


@pytest.mark.parametrize(
    ("length", "chunk_positions", "session"),
    [(400, 1 << 20, {}), (23, 2_000, LARGE_INPUT_SETTINGS)],
)
def test_substring_dedup_matches_brute_force(spark, length, chunk_positions, session):
    rows = [
        *make_near_duplicate_corpus(4),
        *make_borderline_texts(length),
        *EDGE_CASE_ROWS,
    ]
    with settings(spark, session):
        docs = documents(spark, rows).selectExpr("*", "'stale' AS removed")
        deduped_rows = remove_repeated_substrings(
            docs, length, chunk_positions=chunk_positions
        ).collect()
    assert {row["row"] for row in deduped_rows} == {"row"}
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_substring_dedup(rows, length))


def test_rank_pairs_are_unaffected_by_hash_collisions(monkeypatch):
    ranks = np.random.default_rng(0).integers(-1, 6, 500)
    expected = prefix_doubling._build_rank_pairs(ranks, 3)
    monkeypatch.setattr(prefix_doubling, "mix", lambda values: values & 1)
    assert prefix_doubling._build_rank_pairs(ranks, 3) == expected
