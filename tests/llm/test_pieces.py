"""Tests for the converted tokenizer: parity with SentencePiece on full texts, and round trips through Spark."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support.results import to_sorted_tuples
from wayfold.llm.piece_codec import PieceCodec
from wayfold.llm.piece_model import BYTE, NORMAL, UNIGRAM, USER_DEFINED, PieceModel
from wayfold.llm.pieces import DEFAULT_MODEL, PieceTokenizer

FRAGMENTS = [
    " ",
    "   ",
    " " * 15,
    "\n",
    "▁",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<sep>",
    "12",
    ".",
    "é",
    "中",
    "🦊",
    "𓀀",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def published():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def make_model_variant(model_bytes, kind):
    """Return the serialized model with the settings for `kind`. Unigram scores are synthetic and chosen to avoid ties."""
    model = ModelProto.FromString(model_bytes)
    if kind == "unigram":
        model.trainer_spec.model_type = UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            has_repeated_chars = len(piece.piece) > 1 and len(set(piece.piece)) < len(
                piece.piece
            )
            piece.score = (
                -(5 + piece_id**1.5 % 7 + 400 * has_repeated_chars)
                if piece.type == NORMAL
                else 0
            )
    elif kind == "squeezing":
        model.normalizer_spec.remove_extra_whitespaces = True
        model.pieces.add(piece="<sep>", type=USER_DEFINED)
    elif kind == "no fallback":
        model.trainer_spec.byte_fallback = model.normalizer_spec.add_dummy_prefix = (
            False
        )
        non_byte_pieces = [piece for piece in model.pieces if piece.type != BYTE]
        model = ModelProto(
            pieces=non_byte_pieces,
            trainer_spec=model.trainer_spec,
            normalizer_spec=model.normalizer_spec,
        )
    return model.SerializeToString()


@pytest.mark.parametrize("kind", ["published", "unigram", "squeezing", "no fallback"])
def test_token_ids_match_sentencepiece(published, kind):
    serialized = make_model_variant(published, kind)
    reference = SentencePieceProcessor(model_proto=serialized)
    codec = PieceCodec(serialized, threads=2, verify=True)
    model = PieceModel.parse(serialized)
    normalize = model.normalizer().normalize_str
    full_text_tokenizer = model.tokenizer()

    @settings(deadline=None, derandomize=True)
    @given(st.lists(TEXT_STRATEGY, max_size=5))
    @example(["a" + " " * length + "the" for length in range(50)])
    def assert_matches_reference(texts):
        ids, parity = codec.encode(pa.array(texts, pa.string()))
        assert (
            ids.to_pylist() == [reference.encode(text) for text in texts]
            and parity.all()
        )
        assert ids.to_pylist() == [
            full_text_tokenizer.encode(normalize(text)).ids for text in texts
        ]
        if kind != "squeezing":
            assert codec.decode(ids).to_pylist() == [
                reference.decode(token_ids) or "" for token_ids in ids.to_pylist()
            ]

    assert_matches_reference()


def with_character_map(model_bytes):
    """Return the serialized model with SentencePiece's default Unicode normalization (`nmt_nfkc`) enabled."""
    model = ModelProto.FromString(model_bytes)
    rules = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        rules.normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    return model.SerializeToString()


def test_applies_character_map_and_reports_parity_accurately(published):
    serialized = with_character_map(published)
    reference = SentencePieceProcessor(model_proto=serialized)
    codec = PieceCodec(serialized, threads=2, verify=True)
    texts = [
        "ﬁne ＷＩＤＥ ① ㎏",
        "cafe\u0301",
        "\ttabs\nand\u00a0spaces\u3000",
        "zero\u200bwidth",
        "\x01",
        "",
    ]
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts) and parity.all()
    assert codec.decode(ids).to_pylist()[:3] == [
        "fine WIDE 1 kg",
        "café",
        "tabs and spaces",
    ]

    @settings(deadline=None, derandomize=True)
    @given(TEXT_STRATEGY)
    @example("Ａ\u0301 ﬁ\u0323 e\u0302\u0301")
    def assert_parity_flag_is_correct(text):
        ids, parity = codec.encode(pa.array([text]))
        assert parity[0] == (ids[0].as_py() == reference.encode(text))

    assert_parity_flag_is_correct()


def test_verification_detects_backend_mismatch(published, monkeypatch):
    monkeypatch.setattr(PieceModel, "_bpe", PieceModel._unigram)
    _, parity = PieceCodec(published, threads=1, verify=True).encode(
        pa.array(["a", "a remarkable encyclopedia"])
    )
    assert parity.tolist() == [True, False]


def test_documents_round_trip_without_truncation(spark, published):
    rows = (
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    "<s> stays text",
                    "long text\n" * 120_000,
                    "x" * 50_000,
                ]
            )
        )
        * 2
    )
    tokenizer = PieceTokenizer()
    reference = SentencePieceProcessor(model_proto=published)
    docs = with_conflicting_columns(
        create_df(spark, [*rows, (None, "no id")]), "token_ids", "n_tokens", "computed"
    )
    encoded = tokenizer.encode_verified(docs).toArrow()
    for text, ids, count, *rest in to_sorted_tuples(
        encoded, "text", "token_ids", "n_tokens", "parity", "round_trip", "computed"
    ):
        assert (ids, count, rest) == (
            reference.encode(text or ""),
            len(ids),
            [True, True, "extra"],
        )
    decoded = tokenizer.decode(tokenizer.encode(docs))
    assert to_sorted_tuples(decoded, "doc_id", "text") == [
        (None, "no id"),
        *sorted((doc_id, text or "") for doc_id, text in rows),
    ]


def test_decode_handles_null_special_and_invalid_token_ids(spark):
    rows = list(enumerate([None, [], [1, 272, 2], [0], [-1, None, 32_000], [3 + 0xFF]]))
    decoded = PieceTokenizer().decode(
        create_df(spark, rows, "doc_id BIGINT, token_ids ARRAY<INT>")
    )
    assert [text for _, text in to_sorted_tuples(decoded, "doc_id", "text")] == [
        "",
        "",
        "the",
        "⁇ ",
        "⁇  ⁇  ⁇ ",
        "�",
    ]


def test_handles_empty_input_and_rejects_invalid_model_files(spark):
    assert PieceTokenizer().encode(create_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="SentencePiece"):
        PieceModel.parse(b'{"version": "1.0"}')
