"""A Katz backoff n-gram model (Katz, 1987), fitted on and applied to whole corpora.

    P(w | h) = c*(h w) / c(h)            if ``h w`` was seen,
               backoff(h) P(w | h')      otherwise, where h' is h without its first word.

``c*`` is the Good-Turing discounted count, and ``backoff(h)`` normalises the probabilities given ``h`` to
sum to one: it is the leftover mass from discounting in context ``h``, divided by the mass that context ``h'``
assigns to the words not seen after ``h``. No n-grams are pruned. The counts and each context's normalising
mass are stored in tables partitioned by context, which are joined to the texts.

Tokens are the words of a text (split on ASCII whitespace, A-Z lowercased) plus one end-of-text token.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from candleodds.functions.expressions import aggregate, array_of
from candleodds.llm.arrays import list_array, segment_sums
from candleodds.llm.corpus import checkpoint
from candleodds.llm.gram_levels import (
    Chunk,
    DiscountFn,
    PartitionLayout,
    count_ngram_level,
    look_up_ngram_level,
    tokenise,
    map_with_responses,
)
from candleodds.llm.gram_tables import CHUNK_BYTES
from candleodds.sources.scratch import release_materialized
from candleodds.sources.small import create_local_df

# Counts above this are considered reliable and get no Good-Turing discount.
MAX_UNRELIABLE_COUNT = 5

# Every count is discounted by at least this much, so that every context reserves mass for unseen words.
MIN_DISCOUNT = 0.01

# Discount for unreliable counts when the corpus is too small or atypical for a Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Return the discounts to subtract from counts of 0, 1, ... The last entry applies to all reliable counts.

    ``counts_of_counts`` maps each count to the number of distinct n-grams seen that many times.
    """
    n_with_count = [
        counts_of_counts.get(count, 0) for count in range(MAX_UNRELIABLE_COUNT + 2)
    ]
    cutoff_correction = (
        (MAX_UNRELIABLE_COUNT + 1) * n_with_count[-1] / n_with_count[1]
        if n_with_count[1]
        else 1.0
    )
    discounts = [0.0]
    for count in range(1, MAX_UNRELIABLE_COUNT + 1):
        discount = 0.0
        if n_with_count[count] and cutoff_correction < 1:
            discount = (
                count - (count + 1) * n_with_count[count + 1] / n_with_count[count]
            ) / (1 - cutoff_correction)
        discounts.append(
            discount
            if MIN_DISCOUNT <= discount <= count - MIN_DISCOUNT
            else FALLBACK_DISCOUNT
        )
    return [*discounts, MIN_DISCOUNT]


@dataclass(frozen=True)
class ModelStats:
    """Summary statistics stored alongside a model's tables. ``discounts`` has one list per n-gram length.

    Unigram discounting reserves ``unseen_mass``, which is split evenly across ``unseen_words`` words. That
    number is estimated from the words seen once and twice (Chao, 1984).
    """

    tokens: int
    vocabulary: int = 0
    unseen_words: int = 1
    unseen_mass: float = 1.0
    discounts: Sequence[Sequence[float]] = ()

    def discount(self, n: int) -> DiscountFn | None:
        """Return a function that maps n-gram counts to their discounts, or None if ``n`` is 0."""
        return (
            partial(np.take, np.array(self.discounts[n - 1]), mode="clip")
            if n
            else None
        )

    def with_level(self, counts_of_counts: Mapping[int, int]) -> ModelStats:
        """Return a copy updated with the statistics for the next n-gram length."""
        totals = replace(
            self, discounts=[*self.discounts, good_turing_discounts(counts_of_counts)]
        )
        if self.discounts or not self.tokens:
            return totals
        total_discount = sum(
            n_with_count * float(totals.discount(1)(count))
            for count, n_with_count in counts_of_counts.items()
        )
        n_singletons = counts_of_counts.get(1, 0)
        n_doubletons = counts_of_counts.get(2, 0)
        unseen_stats = {
            "unseen_words": 1
            + n_singletons * (n_singletons - 1) // (2 * (n_doubletons + 1)),
            "unseen_mass": total_discount / self.tokens,
        }
        return replace(
            totals, vocabulary=sum(counts_of_counts.values()), **unseen_stats
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. ``tables`` has one count table per n-gram length.

    ``hot`` stores the masses of hot contexts, a bounded set of contexts that span multiple partitions.
    """

    totals: ModelStats
    layout: PartitionLayout
    tables: Sequence[DataFrame]
    hot: Sequence[pa.Table]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 2, *, chunk_bytes: int = CHUNK_BYTES
    ) -> KatzModel:
        """Count all n-grams of up to ``order`` tokens in the full texts, and normalise every context.

        Null texts are treated as empty, duplicate rows are counted each time, and other columns are ignored.
        With empty input, the vocabulary is empty and every token has probability 1. The tables last only
        until the application ends; use :meth:`save` to persist them.
        """
        model, chunks_df, _ = cls._count(docs, order, chunk_bytes)
        release_materialized(chunks_df)
        return model

    @classmethod
    def fit_and_score(
        cls, docs: DataFrame, order: int = 2, *, chunk_bytes: int = CHUNK_BYTES
    ) -> tuple[KatzModel, DataFrame]:
        """Combine :meth:`fit` and :meth:`score` on the same rows, reusing the lookup results from counting."""
        model, chunks_df, responses_df = cls._count(docs, order, chunk_bytes)
        return model, model._scores(chunks_df, responses_df, per_token=False)

    def score(
        self,
        docs: DataFrame,
        *,
        per_token: bool = False,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per row.

        ``score`` is the text's log10 probability; ``per_token`` adds the per-token values as ``token_scores``.
        ``base_score`` is a baseline: the log10 probability under a unigram model with add-0.5 smoothing.

        A null or empty text has only the end-of-text token, and texts are never truncated. Null and
        duplicate ids pass through, other columns are ignored, and empty input gives empty output.
        """
        chunks_df = tokenise(docs, chunk_bytes)
        responses_df = look_up_ngram_level(chunks_df, self.layout, self.tables[0], None)
        for n, counts_df in enumerate(self.tables[1:], 2):
            chunks_df = _append_level(chunks_df, self.layout, responses_df)
            release_materialized(responses_df)
            responses_df = look_up_ngram_level(
                chunks_df, self.layout, counts_df, self.totals.discount(n)
            )
        scores_df = self._scores(chunks_df, responses_df, per_token)
        release_materialized(responses_df)
        return scores_df

    def save(self, path: str) -> None:
        """Write the model to a new directory, with subdirectories for each n-gram length."""
        spark = self.tables[0].sparkSession
        for n, (counts_df, hot) in enumerate(
            zip(self.tables, self.hot, strict=True), 1
        ):
            counts_df.write.parquet(f"{path}/counts/n={n}")
            spark.createDataFrame(hot).write.parquet(f"{path}/hot_contexts/n={n}")
        summary = json.dumps(
            {"layout": self.layout._asdict(), "totals": asdict(self.totals)}
        )
        create_local_df(spark, [{"value": summary}], {"value": "string"}).write.text(
            f"{path}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model written by :meth:`save`."""
        summary = json.loads(spark.read.text(f"{path}/summary").first()[0])
        lengths = range(1, len(summary["totals"]["discounts"]) + 1)
        tables = [spark.read.parquet(f"{path}/counts/n={n}") for n in lengths]
        hot = [
            spark.read.parquet(f"{path}/hot_contexts/n={n}").toArrow() for n in lengths
        ]
        return cls(
            ModelStats(**summary["totals"]),
            PartitionLayout(**summary["layout"]),
            tables,
            hot,
        )

    @classmethod
    def _count(
        cls, docs: DataFrame, order: int, chunk_bytes: int
    ) -> tuple[KatzModel, DataFrame, DataFrame]:
        """Count n-grams and return the model, its training chunks and their lookup results for the last level."""
        if order < 1:
            raise ValueError(f"The order must be at least 1, not {order}.")
        chunks_df = tokenise(docs, chunk_bytes)
        layout = PartitionLayout.of(chunks_df, chunk_bytes)
        totals = ModelStats(layout.tokens)
        tables = []
        hot = []
        for n in range(1, order + 1):
            counts_df, responses_df = count_ngram_level(
                chunks_df, layout, totals.discount(n - 1)
            )
            histograms_df = counts_df.selectExpr(
                "posexplode(spectrum) AS (seen, grams)"
            )
            histogram = aggregate(
                histograms_df, ["seen"], grams="sum(grams)", most="max(grams)"
            ).collect()
            totals = totals.with_level({row.seen: row.grams for row in histogram})
            if n == 1:
                layout = layout._replace(
                    radix=(sum(row.most for row in histogram) * layout.parts + 2) | 1
                )
            tables.append(counts_df.select("part", "block"))
            hot.append(_hot_context_masses(counts_df, totals.discounts[-1]))
            if n < order:
                chunks_df = _append_level(chunks_df, layout, responses_df)
        return cls(totals, layout, tables, hot), chunks_df, responses_df

    def _scores(
        self, chunks_df: DataFrame, answers: DataFrame, per_token: bool
    ) -> DataFrame:
        schema = _SCORES_SCHEMA + (", token_scores array<double>" if per_token else "")
        kernel = partial(_score, self.totals, self.hot, per_token)
        scores_df = checkpoint(
            map_with_responses(chunks_df, self.layout, answers, kernel, schema)
        )
        release_materialized(chunks_df)
        return scores_df


def _append_level(
    chunks_df: DataFrame, layout: PartitionLayout, answers: DataFrame
) -> DataFrame:
    """Checkpoint the chunks with one more n-gram level, and release their previous checkpoint."""
    extended_df = checkpoint(
        map_with_responses(
            chunks_df, layout, answers, Chunk.extended, chunks_df.schema.toDDL()
        ),
        packed=True,
    )
    release_materialized(chunks_df)
    return extended_df


def _hot_context_masses(counts_df: DataFrame, discounts: Sequence[float]) -> pa.Table:
    discount_expr = f"{array_of(discounts)}[int(least(seen, {len(discounts) - 1}))]"
    partial_df = counts_df.selectExpr("inline(hot)")
    return aggregate(
        partial_df,
        ["context"],
        freed=f"sum(grams * {discount_expr})",
        lower="sum(lower)",
    ).toArrow()


def _token_probabilities(
    totals: ModelStats,
    hot: Sequence[pa.Table],
    chunk: Chunk,
    n: int,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the probability of each token at ``positions`` in a chunk, given the preceding ``n - 1`` tokens."""
    if n == 0:
        return np.full(len(positions), 1 / totals.unseen_words)
    counts = chunk.counts[n][positions]
    probabilities = (counts - totals.discount(n)(counts)) / np.maximum(
        chunk.context_counts(n)[positions], 1
    )
    if len(unseen_positions := positions[counts == 0]):
        weights = (
            _backoff_weights(hot[n - 1], chunk, n, unseen_positions)
            if n > 1
            else totals.unseen_mass
        )
        probabilities[counts == 0] = weights * _token_probabilities(
            totals, hot, chunk, n - 1, unseen_positions
        )
    return probabilities


def _backoff_weights(
    hot: pa.Table, chunk: Chunk, n: int, positions: np.ndarray
) -> np.ndarray:
    """Return each context's leftover mass divided by its unseen words' lower-order mass, or 1 for an unseen context."""
    leftover_mass, lower_order_mass = (mass[positions] for mass in chunk.masses[n])
    hot_indices = (
        pc.index_in(
            pa.array(chunk.contexts(n)[positions]), hot["context"].combine_chunks()
        )
        .fill_null(-1)
        .to_numpy()
    )
    for mass, name in ((leftover_mass, "freed"), (lower_order_mass, "lower")):
        mass[hot_indices >= 0] = hot[name].to_numpy()[hot_indices[hot_indices >= 0]]
    context_counts, lower_order_counts = (
        np.maximum(chunk.context_counts(length)[positions], 1) for length in (n, n - 1)
    )
    return np.where(
        leftover_mass > 0,
        leftover_mass
        / context_counts
        / np.maximum(1 - lower_order_mass / lower_order_counts, np.finfo(float).eps),
        1,
    )


def _score(
    totals: ModelStats,
    hot: Sequence[pa.Table],
    per_token: bool,
    chunk: Chunk,
    answers: pa.Table,
) -> pa.Table:
    chunk.learn(answers)
    token_scores = np.log10(
        _token_probabilities(
            totals, hot, chunk, len(totals.discounts), np.arange(chunk.offsets[-1])
        )
    )
    baseline_scores = np.log10(
        (chunk.counts[1] + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1))
    )
    columns = {
        "doc_id": chunk.row["doc_ids"].flatten(),
        "n_tokens": np.diff(chunk.offsets),
        "n_known": segment_sums(chunk.counts[1] > 0, chunk.offsets),
        "base_score": segment_sums(baseline_scores, chunk.offsets),
        "score": segment_sums(token_scores, chunk.offsets),
    }
    if per_token:
        columns["token_scores"] = list_array(token_scores, chunk.offsets)
    return pa.table(columns)
