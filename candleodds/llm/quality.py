"""A text quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A text
is represented by the mean of its embeddings, which a softmax layer classifies as low or high quality.
The model is trained by stochastic gradient descent on a bounded sample of the labelled texts. Its size
is fixed by the settings, so it can be broadcast, and scoring takes a single pass without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from candleodds.functions.expressions import add_columns, aggregate, project
from candleodds.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    unique_counts,
)
from candleodds.llm.corpus import (
    TEXT,
    UNICODE_TEXT,
    checkpoint,
    on_all_cores,
    text_slices,
)
from candleodds.llm.memory import release_freed_memory
from candleodds.llm.words import ngram_hashes, split_words
from candleodds.sources.scratch import release_materialized
from candleodds.sources.small import create_local_df

logger = logging.getLogger(__name__)

# An odd 32-bit multiplier close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    ``max_training_rows`` and ``max_training_bytes`` limit the training sample, which is selected by
    hashing the document ids. Sampled texts are never truncated. Small samples are trained for more than
    ``epochs`` epochs, to reach roughly ``least_steps`` steps.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    shortest_subword: int = 3
    longest_subword: int = 5
    epochs: int = 3
    least_steps: int = 4_000
    learning_rate: float = 0.25
    max_training_rows: int = 5_000
    max_training_bytes: int = 32 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier.

    ``embeddings`` has one row per bucket. ``weights`` and ``bias`` produce the logits for low and high
    quality, in that order. ``examples`` is the number of training examples.
    """

    settings: QualitySettings
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    examples: int

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: QualitySettings | None = None
    ) -> QualityModel:
        """Train on the texts in ``docs`` that ``labels`` (``doc_id``, ``quality``) marks as 1 or 0.

        Labels that are null, have another value or match no document are ignored. Conflicting labels for
        an id are averaged, and texts are deduplicated per id. Without labels, every score is 0.5.
        """
        settings = settings or QualitySettings()
        sample = _sample_training_data(docs, labels, settings)
        model = _descend(
            sample["text"].combine_chunks(), sample["target"].to_numpy(), settings
        )
        # The sample and its features are much larger than the model, and the process would otherwise retain that memory.
        del sample
        release_freed_memory()
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the text is high quality.

        The score depends only on the text, which is never truncated. Null text is treated as empty, and
        text without words is scored by the bias alone. All rows and other columns are preserved, including
        nulls and duplicates. Empty input gives an empty result.
        """
        return on_all_cores(docs).withColumn("score", self._scores(docs))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose :meth:`score` is at least ``threshold``, unchanged.

        Empty input gives an empty result. A model with no training examples has no basis for filtering,
        so it logs a warning and keeps all rows.
        """
        if not self.examples:
            logger.warning(
                "No labelled document was found, so the quality filter keeps every text."
            )
            return docs
        return docs.filter(self._scores(docs) >= threshold)

    def _scores(self, docs: DataFrame) -> Column:
        # Mean pooling and the output layer are linear, and a two-class softmax depends only on the
        # difference between the logits, so tasks need just one weight per bucket.
        bucket_weights = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(bucket_weights)
        settings = self.settings
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            sums = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for rows in text_slices(texts):
                for buckets, offsets in _hash_features(texts[rows], settings):
                    sums[rows] += segment_sums(
                        broadcast_weights.value.take(buckets), offsets
                    )
                    counts[rows] += np.diff(offsets)
            return pa.array(
                np.exp(-np.logaddexp(0, -(sums / np.maximum(counts, 1) + bias)))
            )

        return arrow_udf(predict_proba, "double")(expr(UNICODE_TEXT))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> pa.Table:
    """Sample texts and their ``target`` within the row and byte limits, in an order independent of partitioning."""
    targets = aggregate(
        labels.filter("int(quality) IN (0, 1)"), ["doc_id"], target="avg(int(quality))"
    )
    targets = targets.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    hash_ordered = add_columns(
        targets, draw=f"xxhash64(doc_id, {settings.seed})"
    ).orderBy("draw", "doc_id")
    labelled = docs.select("doc_id", "text").join(
        broadcast(hash_ordered.limit(settings.max_training_rows)), "doc_id"
    )
    labelled = project(
        labelled, "draw", "target", text=UNICODE_TEXT, key=f"xxhash64(draw, {TEXT})"
    )
    labelled = checkpoint(labelled.distinct())
    candidates = (
        add_columns(labelled, size="octet_length(text)")
        .orderBy("draw", "key")
        .limit(settings.max_training_rows)
    )
    remaining_bytes = settings.max_training_bytes
    selected_keys = []
    for key, size in candidates.select("key", "size").collect():
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_keys.append({"key": key})
    sample = labelled.join(
        broadcast(create_local_df(docs.sparkSession, selected_keys, {"key": "bigint"})),
        "key",
    ).toArrow()
    release_materialized(labelled)
    return sample.sort_by([("draw", "ascending"), ("key", "ascending")])


def _hash_features(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened bucket indices and per-text offsets for each feature type."""
    words = split_words(texts, lower=False)
    hashes = words.hashes()
    shift = 64 - settings.bucket_bits
    yield (hashes >> shift).view(np.int64), words.offsets

    # All bigrams of two identical words share one bucket, so repetition is learned regardless of the word.
    bigrams = np.where(
        hashes[:-1] == hashes[1:], 0, ngram_hashes(hashes, 2) >> shift
    ).view(np.int64)
    counts = np.maximum(np.diff(words.offsets) - 1, 0)
    yield bigrams[concat_ranges(words.offsets[:-1], counts)], lengths_to_offsets(counts)

    # A subword may start or end with a space, marking a word boundary, but has no interior spaces.
    padded = [f" {text} " for text in texts.to_pylist()]
    text_offsets = lengths_to_offsets(np.array([len(text) for text in padded], int))
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
    )
    in_word = code_points != ord(" ")
    subword_hashes = (
        code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]
    ) * _HASH_MULTIPLIER
    is_subword = in_word[:-1] | in_word[1:]
    for size in range(2, settings.longest_subword + 1):
        if size >= settings.shortest_subword:
            starts = np.flatnonzero(is_subword)
            yield subword_hashes[starts] >> (
                32 - settings.bucket_bits
            ), np.searchsorted(starts, text_offsets)
        subword_hashes = (subword_hashes[:-1] + code_points[size:]) * _HASH_MULTIPLIER
        is_subword = is_subword[:-1] & in_word[size - 1 : -1]


def _build_feature_bags(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for rows in text_slices(texts):
        feature_groups = [
            (buckets.astype(np.int32), offsets)
            for buckets, offsets in _hash_features(texts[rows], settings)
        ]
        for row in range(rows.stop - rows.start):
            features = np.concatenate(
                [
                    buckets[offsets[row] : offsets[row + 1]]
                    for buckets, offsets in feature_groups
                ]
            )
            buckets, counts = unique_counts(features)
            yield buckets, (counts / max(len(features), 1)).astype(np.float32)


def _descend(
    texts: pa.Array, targets: np.ndarray, settings: QualitySettings
) -> QualityModel:
    """Minimise cross-entropy by per-example SGD, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    # Writing whole rows back as opaque records is much faster than writing them as numeric arrays.
    row_dtype = np.dtype((np.void, embeddings.strides[0]))

    bags = list(_build_feature_bags(texts, settings))
    target_probs = np.stack([1 - targets, targets], axis=1).astype(np.float32)
    epochs = max(settings.epochs, settings.least_steps // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example in enumerate(order):
        buckets, frequencies = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = mean @ weights + bias
        exp_logits = np.exp(logits - logits.max())
        error = (
            settings.learning_rate
            * (1 - step / len(order))
            * (target_probs[example] - exp_logits / exp_logits.sum())
        )
        if len(buckets):
            # Scale the update so that the mean embedding moves equally far for long and short texts.
            vectors += np.dot(
                (frequencies / (frequencies @ frequencies))[:, None],
                (weights @ error)[None, :],
            )
            embeddings.view(row_dtype).put(buckets, vectors.view(row_dtype))
        weights += np.outer(mean, error) / (1 + mean @ mean)
        bias += error
    return QualityModel(settings, embeddings, weights, bias, len(bags))
