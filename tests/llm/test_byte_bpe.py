"""Tests for SentencePiece-backed byte-level BPE, using tiktoken as the reference implementation."""

import base64
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    Codec,
    decode_documents,
    encode_documents,
)
from shelfcast.llm.queries import token_round_trips
from shelfcast.llm.strings import StringBuffer
from shelfcast.llm.tokens import from_letters, bytes_to_unicode, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, make_documents_df

SINGLE_BYTE_RANKS = {bytes([code]): code for code in range(256)}
EDGE_CASE_FRAGMENTS = [
    *"ab's tl1.\n\t\r\x00\x1c\x85\xa0\xad ▁⁇Ġé文🙂࢏",
    "  ",
    "'ll",
    "<unk>",
    "<|endoftext|>",
]


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file()


@pytest.fixture(scope="module")
def codec(bpe):
    return Codec(bpe)


def test_model_has_byte_mapped_pieces_scored_by_negative_rank():
    model = SentencePieceProcessor(
        model_proto=ByteBpe.from_ranks(SINGLE_BYTE_RANKS | {b" a": 900}).model
    )
    assert (model.id_to_piece(256), model.get_score(256)) == ("Ġa", -900)
    assert model.encode("ĠĠaĠ", out_type=str) == ["Ġ", "Ġa", "Ġ"]
    assert from_letters(bytes_to_unicode(bytes(range(256)))) == bytes(range(256))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    utf8_texts = [text.encode() for text in texts]
    ids = codec.encode(StringBuffer.of(utf8_texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == utf8_texts


@settings(deadline=None)
@given(
    st.lists(st.text("ab ", min_size=2, max_size=4), unique=True, max_size=12),
    st.text("ab x", max_size=30),
)
def test_custom_pattern_with_rank_gaps_ties_and_unreachable_tokens_matches_tiktoken(
    tokens, text
):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 300 + 7 * i for i, token in enumerate(tokens)
    }
    actual = Codec(ByteBpe.from_ranks(ranks, "[ab ]+")).encode(
        StringBuffer.of([b"", text.encode()])
    )
    assert actual.to_pylist() == [[], make_tiktoken_encoder(ranks, "[ab ]+")(text)]


@pytest.mark.parametrize("unit", [" ", "\n", "ab", "文"])
def test_very_long_pre_token_round_trips(codec, unit):
    text = f"x{unit * 1_000_000}y".encode()
    assert codec.decode(codec.encode(StringBuffer.of([text]))).to_pylist() == [text]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="no token for the byte 0x00"):
        ByteBpe.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="distinct"):
        ByteBpe.from_ranks(SINGLE_BYTE_RANKS | {b"ab": 5})


def test_round_trips_edge_case_rows_and_empty_input(spark, bpe, expected_ids):
    result_df = decode_documents(
        encode_documents(make_documents_df(spark, EDGE_CASE_ROWS), bpe), bpe
    )
    assert sort_rows(result_df) == sort_rows(
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), bpe), bpe
        ).count()
        == 0
    )


def test_single_map_in_arrow_returns_ids_end_offsets_and_decoded_bytes(
    spark, bpe, ranks, expected_ids, capsys
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return doc_id, ids, list(accumulate(map(token_lengths.get, ids))), text.encode()

    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    result_df = encode_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), bpe, ends=True, decoded=True
    )
    result_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert sort_rows(result_df) == sort_rows(
        build_expected_row(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows(
        encode_documents(make_documents_df(spark, [(1, None)]), bpe, ends=True)
    ) == [(1, [], [])]
    assert (
        encode_documents(make_documents_df(spark, []), bpe, decoded=True).count() == 0
    )


def test_decode_returns_bytes_and_rejects_unknown_ids(spark):
    bpe = ByteBpe.from_ranks(SINGLE_BYTE_RANKS)
    schema = "doc_id long, ids array<int>"
    result_df = decode_documents(
        make_documents_df(spark, [(1, [0x61, 0xC3]), (2, None), (3, [])], schema), bpe
    )
    assert sort_rows(result_df.select("doc_id", "decoded")) == [
        (1, b"a\xc3"),
        (2, b""),
        (3, b""),
    ]
    with pytest.raises(Exception, match="no id 256"):
        decode_documents(
            make_documents_df(spark, [(1, [1, 256])], schema), bpe
        ).collect()


def test_special_token_is_decoded_but_never_encoded_from_text(spark, bpe, expected_ids):
    text = "one<|endoftext|> two"
    bpe_with_specials = bpe.with_specials({"<|endoftext|>": 50256})
    encoded_df = encode_documents(
        make_documents_df(spark, [(1, text), (2, None)]), bpe_with_specials
    )
    result_df = decode_documents(
        encoded_df.selectExpr("doc_id", "array_append(ids, 50256) AS ids"),
        bpe_with_specials,
    )
    assert sort_rows(result_df) == [
        (1, [*expected_ids(text), 50256], b"one<|endoftext|> two<|endoftext|>"),
        (2, [50256], b"<|endoftext|>"),
    ]
    for invalid_specials in ({"<a>": 7}, {"<a>": 50256, "<b>": 50256}, {"<a>": -1}):
        with pytest.raises(ValueError, match="that no other token has"):
            bpe.with_specials(invalid_specials)


def test_token_round_trips_query_on_sample_data(
    spark, sample_dir, sample_rows, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    assert sort_rows(token_round_trips(spark, sample_dir)) == sort_rows(
        build_expected_row(doc_id, text or "") for doc_id, text in sample_rows
    )
