"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from candleodds.llm import byte_bpe, queries
from candleodds.llm.corpus import checkpoint
from tests.comparing import assert_same_rows, run_selected_checks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    OVERSIZED_ROW,
    to_multiset,
    documents,
    make_near_duplicate_corpus,
)
from tests.llm.test_suffix_dedup import brute_force_substring_dedup
from tests.llm.test_tokenizers import make_tiktoken_encoding, packed

TABLES = ("documents", "labels", "benchmark", "embeddings")

EXPECTED_SCHEMAS = {
    "deduplicated_lines": "doc_id:bigint,n_lines:bigint,n_removed:bigint,text:string",
    "near_duplicate_classes": "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    "language_model_scores": (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    "repeated_substrings": (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,text:string"
    ),
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "token_totals": "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "byte_pair_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "balanced_shards": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    "nearest_neighbours": "query_id:bigint,rank:int,vec_id:bigint,score:double",
    "benchmark_overlap": (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    "whitened_embeddings": (
        "vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,identity_error:double"
    ),
    "near_copy_components": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
}


@pytest.fixture(scope="module")
def runs_on_empty_tables(request, spark, tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        pq.write_table(
            pq.read_schema(tables / f"sf0.001/{table}.parquet").empty_table(),
            folder / f"{table}.parquet",
        )

    def check_query(name):
        query = corpus_pipeline.run if name == "pipeline" else getattr(queries, name)
        result_df = query(spark.newSession(), str(folder))
        assert (
            name == "pipeline"
            or result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[name]}>"
        )
        assert result_df.collect() == []

    return run_selected_checks(request, check_query)


@pytest.mark.parametrize("name", ["pipeline", *EXPECTED_SCHEMAS])
def test_empty_tables_return_no_rows(runs_on_empty_tables, name):
    runs_on_empty_tables[name,].result()


@pytest.mark.parametrize(
    "name",
    [
        "deduplicated_lines",
        "near_duplicate_classes",
        "benchmark_overlap",
        "near_copy_components",
    ],
)
def test_query_matches_reference_sql(spark, tables, name):
    folder = tables / "sf0.001"
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder / table}.parquet')"
            )
        assert_same_rows(
            getattr(queries, name)(spark, str(folder)),
            pa.table(connection.sql(queries.get_query_sql(name))),
        )


def test_classifier_is_accurate_on_held_out_labels(spark, tables):
    folder = str(tables / "sf0.01")
    rows = (
        queries.quality_scores(spark, folder)
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and row.quality == quality
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, tables):
    rows = queries.language_model_scores(spark, str(tables / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_each_filter_stage_removes_its_injected_document(spark, tables):
    folder = tables / "sf0.001"
    sample = pq.read_table(folder / "documents.parquet").to_pylist()
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
        if row["quality"]
    }
    reversed_words = [
        row["text"].split()[::-1]
        for row in sample
        if row["doc_id"] in high_quality_ids and len(row["text"]) > 2_000
    ]
    benchmark_text = pq.read_table(folder / "benchmark.parquet")["text"][0].as_py()
    # Synthetic data from reversed sample texts: clean, low quality, exact duplicate, rewrapped and contaminated.
    injected_docs = {
        7000: " ".join(reversed_words[0]),
        7001: " ".join(
            f"{word}{noise}"
            for word, noise in zip(
                reversed_words[1], ["###", "***", "%%%", "$$$", "&&&"] * 50
            )
        ),
        7002: " ".join(reversed_words[0]),
        7003: "\n".join(
            " ".join(reversed_words[0][start : start + 30])
            for start in range(0, len(reversed_words[0]), 30)
        ),
        7004: " ".join([*reversed_words[2], *benchmark_text.split()]),
    }
    docs = documents(
        spark,
        [
            *((row["doc_id"], row["text"]) for row in sample),
            *injected_docs.items(),
            *EDGE_CASE_ROWS,
        ],
    )

    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, apply_filter), removed_id in zip(
        filters, [7001, 7002, 7003, 7004], strict=True
    ):
        filtered_df = checkpoint(apply_filter(spark, docs, str(folder)))
        del injected_docs[removed_id]
        assert filtered_df.dtypes == docs.dtypes
        assert (
            dict(
                filtered_df.where("doc_id DIV 1000 = 7")
                .select("doc_id", "text")
                .collect()
            )
            == injected_docs
        )
        docs = filtered_df
    digests = sorted(
        hashlib.sha256((row.text or "").encode()).hexdigest() for row in docs.collect()
    )
    assert (
        sorted(row.decoded_sha256 for row in encode(spark, docs, str(folder)).collect())
        == digests
    )


def _write_tables(spark, folder, rows) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_removes_near_duplicate_fragments_left_by_line_dedup(spark, tmp_path):
    # Synthetic data: a text, a copy with two words changed, and another text that quotes half of it.
    lines = [" ".join(f"w{6 * line + word}" for word in range(6)) for line in range(60)]
    original = "\n".join(lines[:40])
    rows = [
        (1, original),
        (2, original.replace("w7 ", "x ").replace("w99 ", "y ")),
        (3, "\n".join(lines[20:])),
    ]
    folder = _write_tables(spark, tmp_path, [*rows, (4, "one id"), (4, "two texts")])
    docs = documents(
        spark, [*rows, (4, "one id"), (5, "not among the originals"), (None, "no id")]
    )
    line_deduped_df = checkpoint(
        corpus_pipeline.remove_repeated_lines(spark, docs, folder)
    )
    assert [
        row.text.count("\n") for row in line_deduped_df.where("doc_id = 2").collect()
    ] == [1]
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, line_deduped_df, folder)
    assert to_multiset(deduped_df) == to_multiset(
        line_deduped_df.where("doc_id IS DISTINCT FROM 2")
    )


def test_quality_stage_keeps_all_rows_and_warns_without_valid_labels(
    spark, tmp_path, caplog
):
    pq.write_table(
        pa.table({"doc_id": [123], "quality": [1]}), tmp_path / "labels.parquet"
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    assert to_multiset(
        corpus_pipeline.filter_quality(spark, docs, str(tmp_path))
    ) == to_multiset(docs)
    assert "keeps every text" in caplog.text


def test_repeated_substrings_are_reported_with_remaining_text(spark, tmp_path):
    rows = [
        *make_near_duplicate_corpus(4, originals=8),
        (8000, "é" + "z" * 400),
        (8001, "©" + "z" * 400),
        *EDGE_CASE_ROWS[:-2],
    ]
    expected = [
        (
            doc_id,
            size := len((text or "").encode()),
            size - len(kept_bytes),
            len(spans),
            _sha256(kept_bytes),
        )
        + (kept_bytes.decode(errors="replace"),)
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_substring_dedup(rows, 400), strict=True
        )
    ]
    assert to_multiset(
        queries.repeated_substrings(spark, _write_tables(spark, tmp_path, rows))
    ) == to_multiset(expected)


def test_substring_dedup_uses_byte_threshold_and_reports_input_size(spark, tmp_path):
    # Synthetic data: two 60-word passages (359 and 419 bytes), each shared by two documents, plus one unique document.
    short_passage, long_passage = (
        " ".join(f"{stem}{word:02}" for word in range(60)) for stem in ("few", "many")
    )
    rows = [
        (1, f"<{short_passage}>"),
        (2, f"[{short_passage}]"),
        (3, f"<{long_passage}>"),
        (4, f"[{long_passage}]"),
        (5, long_passage.upper()),
    ]
    result_df = queries.repeated_substrings(spark, _write_tables(spark, tmp_path, rows))
    assert to_multiset(
        result_df.select("doc_id", "n_bytes", "n_removed", "text")
    ) == to_multiset(
        [
            (1, 361, 0, rows[0][1]),
            (2, 361, 0, rows[1][1]),
            (3, 421, 419, "<>"),
            (4, 421, 419, "[]"),
        ]
        + [(5, 419, 0, rows[4][1])]
    )


def test_token_totals_and_digests_match_reference_tokenizers(spark, tmp_path):
    rows = [
        (1, "a " * 4095 + "a"),
        (2, "a " * 4096 + "a"),
        *EDGE_CASE_ROWS,
        OVERSIZED_ROW,
    ]
    folder = _write_tables(spark, tmp_path, rows)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE))
    )
    totals = [
        (doc_id, len(text.encode()), count := len(tokenizer.encode(text)), count > 4096)
        for doc_id, text in texts
    ]
    assert [total[2] for total in totals[:2]] == [4096, 4097]
    assert to_multiset(queries.token_totals(spark, folder)) == to_multiset(totals)

    encoding = make_tiktoken_encoding(
        byte_bpe.load_ranks(queries.get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))
    )
    assert to_multiset(queries.byte_pair_round_trip(spark, folder)) == to_multiset(
        (
            doc_id,
            len(ids := encoding.encode_ordinary(text)),
            _sha256(packed(ids)),
            _sha256(text.encode()),
        )
        for doc_id, text in texts
    )


def test_shard_query_returns_sixteen_shards_balanced_by_bytes(spark, tmp_path):
    rows = [(doc_id, "é" * (doc_id % 211)) for doc_id in range(500)]
    manifest = queries.balanced_shards(
        spark, _write_tables(spark, tmp_path, rows)
    ).collect()
    actual = (
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in manifest
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, 2 * len(text) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    )
    shard_sizes = np.bincount(
        [row.shard for row in manifest], [row.size for row in manifest]
    )
    assert len(shard_sizes) == 16 and np.ptp(shard_sizes) < 0.01 * shard_sizes.mean()


def test_returns_nearest_neighbours_for_every_hundredth_vector(spark, tables):
    embeddings_table = pq.read_table(tables / "sf0.1/embeddings.parquet").sort_by(
        "vec_id"
    )
    ids = embeddings_table["vec_id"].to_numpy()
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    result_pdf = (
        queries.nearest_neighbours(spark, str(tables / "sf0.1"))
        .orderBy("query_id", "rank")
        .toPandas()
    )
    assert result_pdf.query_id.tolist() == np.repeat(ids[ids % 100 == 0], 10).tolist()
    hits = 0
    for query_id, neighbours in result_pdf.groupby("query_id"):
        distances = np.where(
            ids == query_id,
            np.inf,
            np.linalg.norm(vectors - vectors[ids == query_id], axis=1),
        )
        assert (
            neighbours["rank"].tolist() == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            neighbours.score, distances[ids.searchsorted(neighbours.vec_id)], rtol=1e-12
        )
        hits += (neighbours.score <= np.sort(distances)[9] * (1 + 1e-12)).sum()
    assert hits >= 0.9 * len(result_pdf)
