from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleodds.llm import gram_levels
from candleodds.llm.columns import RowGroups, pack_columns, unpack
from candleodds.llm.language_model import (
    FALLBACK_DISCOUNT,
    MIN_DISCOUNT,
    KatzModel,
    good_turing_discounts,
)
from candleodds.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate_corpus,
    split_words,
)


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = [
            good_turing_discounts(histogram) for histogram in counts_of_counts
        ]
        self.unseen_words = 1 + counts_of_counts[0][1] * (
            counts_of_counts[0][1] - 1
        ) // (2 * counts_of_counts[0][2] + 2)
        self.total = cache(lambda context: self.after[context].total())
        self.backoff = cache(self.normalising_weight)

    def events(self, text):
        tokens = ["start"] * (self.order - 1) + split_words(text) + ["end"]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def normalising_weight(self, context):
        leftover_mass = 1 - math.fsum(
            self.probability(context, word) for word in self.after[context]
        )
        if not context:
            return leftover_mass / self.unseen_words
        return leftover_mass / (
            1
            - math.fsum(
                self.probability(context[1:], word) for word in self.after[context]
            )
        )

    def probability(self, context, word):
        if count := self.after[context][word]:
            return (count - self.discounts[len(context)][min(count, 6)]) / self.total(
                context
            )
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, doc_id, text):
        ngrams = self.events(text)
        unigram_counts = self.after[()]
        smoothed_total = self.total(()) + 0.5 * (len(unigram_counts) + 1)
        base_score = sum(
            math.log10((unigram_counts[word] + 0.5) / smoothed_total)
            for _, word in ngrams
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            sum(unigram_counts[word] > 0 for _, word in ngrams),
            base_score,
            score,
        )


def flatten_sorted_rows(rows):
    """Sort rows and flatten them into one list, replacing null IDs with infinity."""
    sortable_rows = (
        (math.inf if doc_id is None else doc_id, *rest) for doc_id, *rest in rows
    )
    return [value for row in sorted(sortable_rows) for value in row]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    rows = [*make_near_duplicate_corpus(3, vocabulary=900), *EDGE_CASE_ROWS]
    train_rows = [row for i, row in enumerate(rows) if i % 2]
    model = KatzModel.fit(documents(spark, train_rows), order, chunk_bytes=20_000)
    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    scores = model.score(documents(spark, rows), chunk_bytes=7_000).collect()
    assert flatten_sorted_rows(scores) == pytest.approx(
        flatten_sorted_rows(reference.row(*row) for row in rows), rel=1e-8
    )


def test_language_model_query_uses_trigrams(spark, tmp_path):
    rows = list(enumerate(["a b c", "d b e", "a b e c"] * 10))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scores = {
        row.doc_id: row for row in language_model_scores(spark, str(tmp_path)).collect()
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if not scores[doc_id].held_out], order=3
    )
    assert [scores[doc_id].score for doc_id, _ in rows] == pytest.approx(
        [reference.row(*row)[-1] for row in rows]
    )


def test_probabilities_sum_to_one_after_save_and_load(spark, tmp_path):
    texts = ["a b c", "a b d", "b c a e", "f", *["g h"] * 9]
    KatzModel.fit(documents(spark, list(enumerate(texts))), order=3).save(
        str(tmp_path / "model")
    )
    model = KatzModel.load(spark, str(tmp_path / "model"))

    contexts = ["", "a", "a b", "g", "g h", "e b", "new b", "a new"]
    weights = {
        **dict.fromkeys([*"abcdefgh", ""], 1),
        "unseen": model.totals.unseen_words,
    }
    ngrams = [(context, word) for context in contexts for word in weights]
    scored_df = model.score(
        documents(spark, list(enumerate(map(" ".join, ngrams)))), per_token=True
    )
    probability_sums = Counter()
    for row in scored_df.collect():
        context, word = ngrams[row.doc_id]
        probability_sums[context] += (
            weights[word] * 10 ** row.token_scores[len(context.split())]
        )
    assert dict(probability_sums) == pytest.approx(
        dict.fromkeys(contexts, 1.0), abs=1e-12
    )


def test_discounts_match_katz_formula():
    discounts = good_turing_discounts({1: 120, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5})
    # For a count of 1: r* = 2 * 40 / 120, the cutoff correction is 6 * 5 / 120, so d = (2/3 - 1/4) / (3/4) = 5/9.
    assert discounts == pytest.approx(
        [0, 4 / 9, 2 / 3, 0.8, 8 / 9, 5 / 3, MIN_DISCOUNT]
    )
    assert good_turing_discounts({3: 1})[3] == FALLBACK_DISCOUNT


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    model = KatzModel.fit(documents(spark, []))
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_hot_keys_are_split_across_partitions_and_stay_normalised(spark, tmp_path):
    rows = [
        (n, " ".join(f"of the w{(n * i) % 499}" for i in range(20))) for n in range(150)
    ]
    model, train_scores_df = KatzModel.fit_and_score(
        documents(spark, rows[:100]), order=3, chunk_bytes=6_000
    )
    assert [len(hot_keys) for hot_keys in model.hot] == [0, 2, 1]
    block_sizes = [
        size for (size,) in model.tables[2].selectExpr("length(block)").collect()
    ]
    assert max(block_sizes) < 2 * np.mean(block_sizes)

    model.save(str(tmp_path / "model"))
    held_out_rows = [*rows[100:], (999, "of the new the of the the w1")]
    scores = train_scores_df.union(
        KatzModel.load(spark, str(tmp_path / "model")).score(
            documents(spark, held_out_rows)
        )
    ).collect()
    reference = ReferenceKatzModel([text for _, text in rows[:100]], order=3)
    assert flatten_sorted_rows(scores) == pytest.approx(
        flatten_sorted_rows(reference.row(*row) for row in rows[:100] + held_out_rows),
        rel=1e-8,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.sampled_from([0, 7, 2**40, -1, -(2**63)]),
            st.integers(0, 2**62),
        )
    )
)
def test_row_groups_match_sorted_counts_and_packed_columns_round_trip(rows):
    keys = [np.array([row[i] for row in rows * 2], np.int64) for i in range(3)]
    groups = RowGroups(*keys)
    unsigned_rows = [tuple(value % 2**64 for value in row) for row in rows * 2]
    actual = [
        (unsigned_rows[first_index], size)
        for first_index, size in zip(groups.firsts, groups.sizes)
    ]
    assert actual == sorted(Counter(unsigned_rows).items())
    assert groups.spread(keys[2][groups.firsts]).tolist() == keys[2].tolist()
    columns = [*keys, keys[1] / 3, groups.sizes]
    assert [
        column.tolist() for column in unpack(pa.scalar(pack_columns(*columns)))
    ] == [column.tolist() for column in columns]


def test_multi_hop_routing_limits_fan_out_without_changing_scores(spark, monkeypatch):
    def deliver_spy(requests_df, layout, span, serve):
        fan_outs[span] = (
            requests_df.groupBy("chunk").count().selectExpr("max(count)").first()[0]
        )
        return original_deliver(requests_df, layout, span, serve)

    rows = make_near_duplicate_corpus(3, originals=6, vocabulary=60)
    fan_outs = {}
    original_deliver = gram_levels._deliver
    monkeypatch.setattr(gram_levels, "FAN_OUT", 3)
    with monkeypatch.context() as patch:
        patch.setattr(gram_levels, "_deliver", deliver_spy)
        model, train_scores_df = KatzModel.fit_and_score(
            documents(spark, rows[::2]), order=2, chunk_bytes=600
        )
    assert len(fan_outs) >= 3 and max(fan_outs.values()) == 3
    reference = ReferenceKatzModel([text for _, text in rows[::2]], order=2)
    scores = train_scores_df.union(model.score(documents(spark, rows[1::2]))).collect()
    assert flatten_sorted_rows(scores) == pytest.approx(
        flatten_sorted_rows(reference.row(*row) for row in rows), rel=1e-8
    )
