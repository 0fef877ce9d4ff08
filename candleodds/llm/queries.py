"""Predefined corpus queries. Each takes a Spark session and the directory of the input tables.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``), ``benchmark``
(``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``) as ``<table>.parquet``. The queries
run over whole tables and return digests in place of long outputs. A ``.sql`` file with the query's name
defines its expected result in DuckDB SQL.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from candleodds.functions.expressions import add_columns, array_of, literal, project
from candleodds.llm import byte_bpe
from candleodds.llm.corpus import TEXT, total_span_length
from candleodds.llm.decontamination import find_contamination
from candleodds.llm.jaccard_join import jaccard_components
from candleodds.llm.language_model import KatzModel
from candleodds.llm.line_dedup import dedup_lines
from candleodds.llm.minhash_dedup import minhash_components
from candleodds.llm.neighbours import VectorIndex
from candleodds.llm.quality import QualityModel
from candleodds.llm.sharding import assign_shards
from candleodds.llm.suffix_dedup import remove_repeated_substrings
from candleodds.llm.token_counts import count_tokens
from candleodds.llm.whitening import WhiteningModel
from candleodds.sources.scratch import keeping_result

QUALITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4096
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_N_BYTES = f"bigint(octet_length({TEXT}))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet input table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the query ``name``."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the packed token ids and the decoded bytes, and drop ``decoded``."""
    hashed = add_columns(
        encoded, ids_sha256="sha2(token_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return hashed.drop("decoded")


def _in_fold(fold: int, folds: int) -> str:
    """Return a SQL predicate for a deterministic fold, based on the CRC-32 of ``doc_id``. Null ids match no fold."""
    return f"(crc32(string(doc_id)) % {folds} <=> {fold})"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.8."""
    cleaned = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), threshold=0.8
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.85 on 4-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


@keeping_result
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under Katz trigram and unigram models trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 5)
    model, train_scores = KatzModel.fit_and_score(
        docs.filter(f"NOT {is_held_out}"), order=3
    )
    scores = train_scores.union(model.score(docs.filter(is_held_out)))
    scores = add_columns(
        scores, held_out=is_held_out, train_tokens=f"{model.totals.tokens}L"
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return removal counts, the remaining text and its digest.

    The digest covers the raw remaining bytes. In ``text``, a character split by a removal is replaced by U+FFFD.
    """
    return project(
        remove_repeated_substrings(
            read_table(spark, data_dir, "documents").select("doc_id", "text"),
            min_bytes=400,
        ),
        "doc_id",
        n_bytes=_N_BYTES,
        n_removed=total_span_length("removed"),
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
        text="make_valid_utf8(string(kept))",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's probability of being high quality, with 25% of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _in_fold(2, 4)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    )
    return project(
        model.score(docs),
        "doc_id",
        held_out=is_held_out,
        score="score",
        predicted=f"int(score >= {QUALITY_THRESHOLD}D)",
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's SentencePiece tokens and flag texts that exceed the 4,096-token context window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_counts = add_columns(
        count_tokens(docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)),
        n_bytes=_N_BYTES,
    )
    return project(
        token_counts,
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit=f"n_tokens > {CONTEXT_TOKENS}",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each text's byte-level BPE token ids and of the bytes they decode to."""
    encoded = byte_bpe.encode(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_BPE_RANKS_FILE),
        decoded=True,
    )
    return with_digests(encoded).drop("token_ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, colocating identical texts.

    Size-balanced assignments are not stable when a shard is added, so ``grown_shard`` is null.
    """
    manifest = assign_shards(read_table(spark, data_dir, "documents"), shards=16)
    manifest = add_columns(manifest, law="'bytes'", grown_shard="int(NULL)")
    return manifest.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is divisible by 100, with a target recall of 0.98."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings)
    return index.search(
        embeddings.filter("vec_id % 100 = 0"),
        k=10,
        ratio=index.ratio_for(k=10, target_recall=0.98),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each text covered by benchmark 10-grams, and add a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return project(
        find_contamination(docs, benchmark, window_words=10),
        "doc_id",
        "n_words",
        n_hit=total_span_length("spans"),
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
        contaminated="size(spans) > 0",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each finite vector to steps of 1/256 and return its top four whitened components.

    ``n`` is the number of distinct vectors. ``deviation`` is ``n`` squared times a vector's squared distance
    from their mean. It is an exact integer, or null on 64-bit overflow.
    """
    finite_vectors = read_table(spark, data_dir, "embeddings").filter(
        "forall(embedding, c -> abs(c) < double('inf'))"
    )
    quantized = project(
        finite_vectors,
        "vec_id",
        embedding="transform(embedding, c -> floor(256 * double(c)))",
    )
    model = WhiteningModel.fit(quantized, components=4)
    whitened = model.transform(quantized)
    sums = f"try_cast({array_of(model.sums.tolist())} AS array<bigint>)"
    scaled_diffs = f"zip_with(embedding, {sums}, (x, total) -> try_subtract(try_multiply({model.count}L, nvl(x, 0)), total))"
    deviation = f"aggregate({scaled_diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    with_deviation = project(whitened, "vec_id", "whitened", deviation=deviation)
    return project(
        with_deviation.selectExpr(
            "vec_id", "deviation", "posexplode(whitened) AS (axis, coordinate)"
        ),
        "vec_id",
        component="axis + 1",
        n=f"{model.count}L",
        deviation="deviation",
        whitened="coordinate",
        explained=f"double({array_of(model.explained.tolist())}[axis])",
        identity_error=literal(model.identity_error(whitened)),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using MinHash at a Jaccard threshold of 0.8 on 2-word shingles."""
    return minhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )
