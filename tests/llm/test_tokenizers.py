from __future__ import annotations

import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from candleodds.llm import byte_bpe
from candleodds.llm.memo import MemoCache
from candleodds.llm.queries import (
    BYTE_BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from candleodds.llm.token_counts import TokenCounter, count_tokens, load_model
from tests.llm.corpora import COLLIDING_COLUMNS, EDGE_CASE_ROWS, to_multiset, documents

FRAGMENTS = [
    *" \n\r▁aé中",
    "   ",
    "'s",
    "the",
    "ing",
    "12",
    "--",
    "<s>",
    "<0x0A>",
    "<|endoftext|>",
]
texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs", "Cn"]),
    max_size=40,
).map("".join)


def make_tiktoken_encoding(ranks):
    byte_ranks = {token.encode("latin-1"): rank for token, rank in ranks.items()}
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def pieces():
    path = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    return TokenCounter(*load_model(path)), sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    )


@pytest.fixture(scope="module")
def byte_pairs():
    ranks = byte_bpe.load_ranks(get_tokenizer_path(BYTE_BPE_RANKS_FILE))
    return (
        byte_bpe.Encoder(ranks),
        byte_bpe.Decoder(ranks),
        make_tiktoken_encoding(ranks),
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(texts, min_size=1, max_size=4))
def test_token_counts_match_sentencepiece(pieces, batch):
    counter, reference = pieces
    assert counter.count(pa.array(batch)).tolist() == [
        len(reference.encode(text)) for text in batch
    ]


@settings(deadline=None, max_examples=300)
@given(texts)
def test_token_ids_match_tiktoken_and_round_trip(byte_pairs, text):
    encoder, decoder, reference = byte_pairs
    assert encoder.encode(text) == packed(reference.encode_ordinary(text))
    assert decoder.decode(pa.array([encoder.encode(text)])).to_pylist() == [
        text.encode()
    ]


def test_encoding_matches_tiktoken_across_unicode_categories(byte_pairs):
    encoder, _, reference = byte_pairs
    code_points = [*range(0x3100), *range(0x3100, 0x20000, 37)]
    text = "".join(
        f"a{char}'s  {char}1"
        for char in map(chr, code_points)
        if unicodedata.category(char) not in ("Cs", "Cn")
    )
    assert encoder.encode(text) == packed(reference.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_random_ranks_with_unmergeable_tokens(seed):
    rng = random.Random(seed)
    random_tokens = ("".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(30))
    ranks = {
        token: rank
        for rank, token in enumerate(
            dict.fromkeys([*map(chr, range(256)), *random_tokens])
        )
    }
    text = "\n".join(
        "".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)
    )
    assert byte_bpe.Encoder(ranks).encode(text) == packed(
        make_tiktoken_encoding(ranks).encode_ordinary(text)
    )


def test_count_tokens_handles_edge_cases(spark, pieces):
    docs_df = documents(spark, EDGE_CASE_ROWS).selectExpr("*", "'stale' AS n_tokens")
    counts_df = count_tokens(docs_df, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    assert to_multiset(counts_df) == to_multiset(
        (*row, *COLLIDING_COLUMNS, len(pieces[1].encode(row[1] or "")))
        for row in EDGE_CASE_ROWS
    )


def test_encode_and_decode_handle_edge_cases(spark, byte_pairs):
    path = get_tokenizer_path(BYTE_BPE_RANKS_FILE)
    encoded_df = byte_bpe.encode(documents(spark, EDGE_CASE_ROWS), path)
    expected_ids = [
        (doc_id, byte_pairs[2].encode_ordinary(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, len(tokens), packed(tokens)) for doc_id, tokens in expected_ids
    )
    assert to_multiset(byte_bpe.decode(encoded_df, path)) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert byte_bpe.decode(
        spark.sql("SELECT NULL AS doc_id, binary(NULL) AS token_ids"), path
    ).first() == (None, b"")


@pytest.mark.parametrize("ids", [packed([50_256]), b"\x01\x00"])
def test_decoder_rejects_invalid_token_ids(byte_pairs, ids):
    with pytest.raises(ValueError, match="token id"):
        byte_pairs[1].decode(pa.array([ids]))


def test_memo_cache_limits_size_and_key_length():
    cache = MemoCache(str.upper, capacity=2, longest_key=3)
    assert [cache[key] for key in ("a", "b", "c", "long", "a")] == [
        "A",
        "B",
        "C",
        "LONG",
        "A",
    ]
    assert cache.keys() == {"c", "a"}
