"""Test token counts against SentencePiece and byte-level BPE against tiktoken."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given as given_examples
from hypothesis import settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from closecall.llm import byte_bpe, pieces, queries, token_counts
from closecall.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from closecall.llm.merging import merge_pairs
from closecall.llm.perfect_hash import build_displacements, lookup_slots
from closecall.llm.queries import BYTE_RANKS, PIECE_MODEL, tokenizer_path
from closecall.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_query_plan

BATCHES = st.lists(st.text("ab the.,'s1\n\t\u00a0é日▁") | st.text(), max_size=6)


def load_reference_encoder(name=BYTE_RANKS, pattern=SPLIT_PATTERN):
    ranks = read_ranks(tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def byte_ids():
    return load_reference_encoder()


@pytest.fixture(scope="module")
def piece_ids():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL)).encode


@given_examples(
    st.text("abc", max_size=30),
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(0, 5)),
)
@settings(deadline=None)
def test_heap_merge_matches_linear_scan_for_lowest_rank(text, ranks):
    tokens = list(text)
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    n_merges, next_offsets = merge_pairs(text, ranks.get)
    boundaries = np.cumsum([0, *map(len, tokens)])
    assert len(text) - n_merges == len(tokens) and [
        next_offsets[start] for start in boundaries[:-1]
    ] == list(boundaries[1:])


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = pieces.hash_pieces(
        pa.array([str(number).encode() for number in range(size)])
    )
    assert sorted(lookup_slots(keys, build_displacements(keys))) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        build_displacements(np.array([7, 7], np.uint64))


def test_batch_tokenization_matches_per_text_reference(
    byte_ids, piece_ids, monkeypatch
):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 600)
    ranks = read_ranks(tokenizer_path(BYTE_RANKS))
    encode = byte_bpe._build_encoder(
        SPLIT_PATTERN, **byte_bpe._build_lookup_tables(ranks)
    )
    decode = byte_bpe._build_decoder(ranks)
    count = token_counts._build_token_counter(
        **token_counts._build_merge_tables(
            Path(tokenizer_path(PIECE_MODEL)).read_bytes()
        )
    )

    @given_examples(BATCHES)
    @settings(max_examples=400, deadline=None)
    def check_batch(texts):
        batch = pa.array(["sliced away", *texts]).slice(1)
        assert count(batch).to_pylist() == [len(piece_ids(text)) for text in texts]
        assert encode(batch).to_pylist() == [byte_ids(text) for text in texts]
        assert decode(encode(batch)).to_pylist() == [text.encode() for text in texts]

    check_batch()


def test_counts_tokens_in_edge_case_texts_without_shuffle(spark, piece_ids):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, ids=[None] * len(EDGE_CASE_TEXTS)),
        "n_tokens",
    )
    counts_df = count_tokens(docs, tokenizer_path(PIECE_MODEL))
    assert counts_df.columns == docs.columns and "Exchange" not in get_query_plan(
        counts_df
    )
    assert_rows(
        counts_df.select("text", "n_tokens"),
        [(text, len(piece_ids(text or ""))) for text in EDGE_CASE_TEXTS],
    )


@pytest.mark.parametrize(
    "name, pattern",
    [(BYTE_RANKS, SPLIT_PATTERN), ("byte_bpe_multi_50k.tiktoken", r"\S+ ?|\s")],
)
def test_encodes_and_decodes_edge_case_texts(spark, name, pattern):
    path = tokenizer_path(name)
    reference_encode = load_reference_encoder(name, pattern)
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    rows = (
        decode_ids(encode_texts(docs, path, pattern=pattern), path)
        .orderBy("doc_id")
        .collect()
    )
    assert [row["token_ids"] for row in rows] == [
        reference_encode(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert [row["decoded"] for row in rows] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, byte_ids):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert encode_texts(invalid_utf8_df, tokenizer_path(BYTE_RANKS)).first()[
        "token_ids"
    ] == byte_ids("a\ufffdb")


def test_out_of_vocabulary_ids_decode_to_null(spark, byte_ids):
    [valid_id] = byte_ids("a")
    cases = [[valid_id], [], None, [valid_id, None], [valid_id, 50_256], [-1], [2**40]]
    tokens_df = spark.createDataFrame(
        list(enumerate(cases)), "number int, token_ids array<bigint>"
    ).coalesce(1)
    decoded = (
        decode_ids(tokens_df, tokenizer_path(BYTE_RANKS)).orderBy("number").collect()
    )
    assert [row["decoded"] for row in decoded] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    ranks_path = tokenizer_path(BYTE_RANKS)
    assert (
        decode_ids(
            encode_texts(count_tokens(docs, tokenizer_path(PIECE_MODEL)), ranks_path),
            ranks_path,
        ).collect()
        == []
    )


def test_token_counts_on_input_documents(spark, data_dir, piece_ids):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_input_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text.encode()), n := len(piece_ids(text)), n > 4096)
        for doc_id, text in texts.items()
    ]
    assert_rows(queries.token_counts(spark, data_dir), expected)


def test_byte_bpe_round_trip_on_input_documents(spark, data_dir, byte_ids):
    def build_expected_row(doc_id, text):
        ids = np.array(byte_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(row["doc_id"], row["text"] or "")
        for row in read_input_rows(data_dir, "documents")
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)
