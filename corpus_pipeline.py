"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. See each stage's operator for how it
handles null, empty and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleodds.llm import byte_bpe, queries
from candleodds.llm.corpus import checkpoint
from candleodds.llm.decontamination import drop_contaminated
from candleodds.llm.jaccard_join import drop_near_duplicates, drop_residual_duplicates
from candleodds.llm.line_dedup import drop_repeated_lines
from candleodds.llm.quality import QualityModel
from candleodds.sources.scratch import release_materialized, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Keep all if there are no labels."""
    model = QualityModel.fit(docs, queries.read_table(spark, sf_dir, "labels"))
    return model.keep_good(docs, queries.QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that contain only such lines."""
    return drop_repeated_lines(docs, threshold=0.8)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, including clusters that only matched before line deduplication."""
    with scratch_scope() as scope:
        deduplicated = scope.keep(
            drop_near_duplicates(docs, shingle_words=5, threshold=0.8)
        )
    return drop_residual_duplicates(
        deduplicated,
        queries.read_table(spark, sf_dir, "documents"),
        shingle_words=5,
        threshold=0.8,
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and of the decoded bytes."""
    return queries.with_digests(
        byte_bpe.encode(
            docs, queries.get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE), decoded=True
        )
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet for the next to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as scope:
            checkpointed = scope.keep(checkpoint(stage(spark, docs, sf_dir)))
        release_materialized(docs)
        docs = checkpointed
    return docs
