from __future__ import annotations

import random

from candleodds.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_near_duplicate_corpus,
)


def brute_force_line_dedup(rows, numerator, denominator):
    """Remove lines whose Jaccard similarity to any earlier line is at least ``numerator / denominator``."""
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            words = set(line.encode().split())
            if not words or all(
                denominator * len(words & other) < numerator * len(words | other)
                for other in seen_word_sets
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        results[doc_id, text] = (
            doc_id,
            None if text is None else "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return [results[row] for row in rows]


def make_near_threshold_lines():
    """Generate line pairs of varying lengths that just meet or just miss a Jaccard threshold of 0.8."""
    rng, lines = random.Random(5), []
    for size in (5, 9, 10, 18, 45, 80, 81, 99, 100, 120, 180, 400):
        for n_dropped, n_added in (
            (size // 5, 0),
            (size // 5 + 1, 0),
            (size // 9, size // 9),
            (size // 9 + 1, size // 9),
        ):
            words = [
                f"t{word_id}" for word_id in rng.sample(range(3000), size + n_added)
            ]
            lines += [
                " ".join(words[:size]),
                "\t".join(rng.sample(words[n_dropped:], size + n_added - n_dropped)),
            ]
    return list(zip(rng.sample(range(1000, 2000), len(lines)), lines, strict=True))


def test_line_dedup_matches_brute_force(spark, any_size):
    rows = [
        *make_near_duplicate_corpus(1),
        *make_near_threshold_lines(),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'stale' AS n_lines", "'stale' AS n_removed"
    )
    deduped_df = dedup_lines(docs, 0.8, rarity_slots=512)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
        "n_lines",
        "n_removed",
    ]
    expected = [
        (doc_id, text, *COLLIDING_COLUMNS, *counts)
        for doc_id, text, *counts in brute_force_line_dedup(rows, 4, 5)
    ]
    assert to_multiset(deduped_df) == to_multiset(expected)


def test_drops_duplicates_of_removed_lines_and_emptied_documents(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c e\n\nnew"),
        (3, "a b e f\n"),
        (4, " "),
        (5, None),
    ]
    docs = documents(spark, rows).selectExpr(
        "doc_id", "text", "bigint(length(text)) AS n_chars"
    )
    deduped_df = drop_repeated_lines(docs, 0.6, rarity_slots=16)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df) == to_multiset(
        [(1, "a b c d", 7), (2, "\nnew", 4), (4, " ", 1), (5, None, None)]
    )


def test_removes_duplicates_that_match_no_representative_in_large_bucket(spark):
    # Synthetic data: each line differs from the first by one more word, and all share their rarest words.
    shared_words = [f"core{i}" for i in range(8)]
    sliding_words = [f"drift{i}" for i in range(60)]
    bucket_lines = [
        " ".join(shared_words + sliding_words[start : start + 12])
        for start in range(48)
    ]
    rng = random.Random(3)
    background_lines = [" ".join(rng.sample(sliding_words, 30)) for _ in range(150)]
    rows = [
        (None, "\n".join(bucket_lines[:24])),
        *enumerate(rng.sample(bucket_lines[24:], 24) + background_lines),
    ]
    deduped_df = dedup_lines(
        documents(spark, rows).select("doc_id", "text"), 0.8, rarity_slots=1001
    )
    assert to_multiset(deduped_df) == to_multiset(brute_force_line_dedup(rows, 4, 5))
