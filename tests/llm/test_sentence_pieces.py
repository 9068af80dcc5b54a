"""Tests comparing the backtracking encoder with plain BPE merging, and the codec with the SentencePiece library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pulselake.llm import sentence_pieces
from pulselake.llm.backtracking import BacktrackingEncoder
from pulselake.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    in_order,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file) -> sentence_pieces.PieceCodec:
    return sentence_pieces.PieceCodec(model_file)


def test_backtracks_when_longest_match_has_no_valid_continuation():
    encoder = BacktrackingEncoder({"cd": -1, "ab": -2, "abc": -3})
    assert (encoder.split("abc"), encoder.split("abcd"), encoder.split("")) == (
        ["abc"],
        ["ab", "cd"],
        [],
    )


@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(0, 4), max_size=40
    ),
    st.text("abcd"),
)
def test_backtracking_matches_merging_for_any_vocabulary_with_ties(scores, text):
    encoder = BacktrackingEncoder(scores)
    assert encoder.split(text * 3) == encoder.merge(text * 3)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", " " * 17, "▁", "\r\n", "the", "ing", "====", "<s>", "<0x41>"]
        )
    )
)
def test_encode_and_decode_match_sentencepiece(codec, library, parts):
    ids = library.encode("".join(parts))
    assert codec.encode(["".join(parts)])[0].tolist() == ids
    assert codec.decode(ids) == library.decode(ids)


def test_long_words_and_repeated_characters_encode_in_linear_time(codec, library):
    rng = random.Random(0)
    for text in (
        "a" * 100_001,
        " " * 100_001,
        "".join(rng.choices("etaoinsh=-", k=100_000)),
    ):
        assert codec.encode([text])[0].tolist() == library.encode(text)


def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library):
    rng = random.Random(1)
    for _ in range(3000):
        ids = [
            rng.randrange(rng.choice([4, 260, 32_000])) for _ in range(rng.randrange(8))
        ]
        assert codec.decode(ids) == library.decode(ids), ids


def test_edge_case_rows_round_trip_in_one_or_two_passes(spark, model_file, library):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS), "ids", "decoded")
    encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    expected = in_order([(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded])
    two_pass_df = sentence_pieces.decode(
        sentence_pieces.encode(docs, model_file), model_file
    )
    for result_df in (sentence_pieces.round_trip(docs, model_file), two_pass_df):
        assert values(result_df, "doc_id", "ids", "decoded") == expected
        assert_clashing_columns_kept(result_df)
    assert sentence_pieces.round_trip(documents(spark, []), model_file).collect() == []


def test_handles_null_or_invalid_ids_and_malformed_utf8(spark, model_file):
    ids_df = make_df(spark, "ids ARRAY<INT>", [(None,), ([None, -1, 264, 99_999],)])
    assert values(sentence_pieces.decode(ids_df, model_file), "decoded") == ["", "a"]
    malformed_df = spark.sql("SELECT cast(X'61FF' AS STRING) AS text")
    assert values(sentence_pieces.round_trip(malformed_df, model_file), "decoded") == [
        "a\N{REPLACEMENT CHARACTER}"
    ]
