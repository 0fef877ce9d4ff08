from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from candleodds.llm.quality import QualityModel, QualitySettings, _hash_features
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    OVERSIZED_ROW,
    to_multiset,
    documents,
)

SMALL_SETTINGS = QualitySettings(bucket_bits=14, least_steps=1_000)


def text(doc_id):
    """Generate words unique to a document, so only their suffix predicts the label (odd IDs are high quality)."""
    rng = random.Random(doc_id)
    return " ".join(
        "".join(rng.choices("abcdefgh", k=9)) + ("zzz", "ing")[doc_id % 2]
        for _ in range(30)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [*((doc_id, text(doc_id)) for doc_id in range(100)), *EDGE_CASE_ROWS]
    )


@pytest.fixture(scope="module")
def known(spark):
    invalid_labels = [(None, 1), (70, None), (71, 5), (12345, 0)]
    return labels(
        spark, [*((doc_id, doc_id % 2) for doc_id in [*range(60), 3]), *invalid_labels]
    )


def test_subword_features_generalise_to_unseen_words(docs, known):
    model = QualityModel.fit(docs, known, SMALL_SETTINGS)
    scored_rows = model.score(docs).collect()
    assert len(scored_rows) == 100 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(
        abs(row.score - row.doc_id % 2) < 0.2
        for row in scored_rows
        if row.doc_id in range(60, 100)
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    expected = [
        (row.doc_id, row.text, *COLLIDING_COLUMNS)
        for row in scored_rows
        if row.score >= 0.7
    ]
    assert to_multiset(model.keep_good(docs, 0.7)) == to_multiset(expected)


def test_training_sample_is_bounded_and_independent_of_partitioning(docs, known):
    row_limited_model = QualityModel.fit(
        docs, known, QualitySettings(least_steps=0, max_training_rows=3)
    )
    byte_limited_settings = QualitySettings(
        least_steps=0, max_training_bytes=3 * len(text(0))
    )
    assert np.array_equal(
        row_limited_model.embeddings,
        QualityModel.fit(docs.repartition(3), known, byte_limited_settings).embeddings,
    )
    assert 0 < row_limited_model.embeddings.any(axis=1).sum() < 3 * 3 * len(text(0))


def test_scores_default_to_one_half_without_labels(spark, docs):
    assert {
        row.score
        for row in QualityModel.fit(docs, labels(spark, []), SMALL_SETTINGS)
        .score(docs)
        .collect()
    } == {0.5}


def test_scores_match_reference_forward_pass_on_full_text(spark, docs, known):
    model = QualityModel.fit(docs, known, SMALL_SETTINGS)
    rows = [(1, text(1)), (2, text(2)), *EDGE_CASE_ROWS[:9], OVERSIZED_ROW]
    scored_df = model.score(documents(spark, rows).selectExpr("*", "'stale' AS score"))
    assert scored_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS, "score"]
    for row in scored_df.collect():
        buckets = np.concatenate(
            [
                feature_buckets
                for feature_buckets, _ in _hash_features(
                    pa.array([row.text or ""]), SMALL_SETTINGS
                )
            ]
        ).astype(int)
        words = (row.text or "").split()
        n_subwords = sum(
            max(len(word) + 3 - size, 0) for word in words for size in (3, 4, 5)
        )
        assert len(buckets) == len(words) + len(words[1:]) + n_subwords
        mean_embedding = model.embeddings[buckets].sum(axis=0, dtype=float) / max(
            len(buckets), 1
        )
        exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
