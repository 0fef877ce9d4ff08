from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from candleodds.llm import decontamination
from candleodds.llm.decontamination import drop_contaminated, find_contamination
from tests.building import LARGE_INPUT_SETTINGS, settings
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    OVERSIZED_ROW,
    to_multiset,
    documents,
    make_near_duplicate_corpus,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_decontaminate(rows, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    for doc_id, text in rows:
        words, matched_ids = split_words(text), set()
        match_mask = bytearray(len(words))
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    match_mask[start : start + length] = b"\1" * length
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), tuple(
            run.span() for run in re.finditer(b"\x01+", match_mask)
        ), tuple(sorted(matched_ids))


@pytest.mark.parametrize(("size", "session"), [(10, {}), (5, LARGE_INPUT_SETTINGS)])
def test_find_contamination_matches_brute_force(spark, size, session):
    rows = [
        *make_near_duplicate_corpus(6),
        (8000, "ha " * 50),
        (8001, "ho hum " * 4 + "ho"),
        *EDGE_CASE_ROWS,
    ]
    rng = random.Random(size)
    long_texts = [
        text.split() for _, text in make_near_duplicate_corpus(6) if len(text) > 300
    ]
    items = [
        (100, None),
        (101, "?!"),
        (102, "ha " * 12),
        (103, "ho hum " * 9),
        (None, "without an id"),
        (7, "中文"),
    ]
    for item_id, length in enumerate([*range(1, 14), 25, 40]):
        start = rng.randrange(20)
        passage = ", ".join(rng.choice(long_texts)[start : start + length])
        items += [
            (item_id, passage.replace("w", "W")),
            (item_id + 20, f"unrelated opening {passage} and ending"),
        ]
    with settings(spark, session):
        result_rows = find_contamination(
            documents(spark, rows), documents(spark, items * 2, "item_id"), size
        ).collect()
    actual = [
        (row.doc_id, row.n_words, tuple(map(tuple, row.spans)), tuple(row.item_ids))
        for row in result_rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_decontaminate(rows, items, size)
    )


@pytest.mark.parametrize(
    "items", [[], [(1, "Two different"), (2, "delivered twice"), (3, "without an id")]]
)
def test_only_contaminated_rows_are_dropped(spark, items):
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), documents(spark, items, "item_id")
    )
    expected = [
        row
        for row, overlap in zip(
            EDGE_CASE_ROWS,
            brute_force_decontaminate(EDGE_CASE_ROWS, items, 10),
            strict=True,
        )
        if not overlap[2]
    ]
    assert len(expected) == len(EDGE_CASE_ROWS) - (4 if items else 0)
    assert to_multiset(clean_df) == to_multiset(
        (*row, *COLLIDING_COLUMNS) for row in expected
    )


def test_join_ignores_common_short_phrase_and_matches_end_of_oversized_text(
    spark, monkeypatch
):
    def join_spy(*args):
        join_row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    phrase = "which of the following statements is true about"
    join_row_counts = []
    original_join = decontamination.join_by_key
    monkeypatch.setattr(decontamination, "join_by_key", join_spy)
    rows = [
        *((n, f"d{n} e{n} {phrase} f{n} g{n}") for n in range(1_000)),
        (1_000, f"{OVERSIZED_ROW[1]} end"),
    ]
    items = [
        *((n, f"{phrase} i{n} j{n} k{n}") for n in range(500)),
        (500, " ".join(rows[-1][1].split()[-10:])),
    ]
    contaminated_df = find_contamination(
        documents(spark, rows), documents(spark, items, "item_id")
    ).filter("size(spans) > 0")
    assert contaminated_df.collect() == [(1_000, 70_001, [(69_991, 70_001)], [500])]
    assert join_row_counts[0] == 1
