"""Parity tests for the transducer and the SentencePiece library, using the same model files."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from eventatlas.llm.piece_model import PieceType, parse_model
from eventatlas.llm.pieces import (
    DEFAULT_MODEL,
    decode,
    encode,
    load_transducer,
    sentencepiece_ids,
)
from eventatlas.llm.transducer import Transducer
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support.rows import read_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_random_model(
    seed,
    model_type,
    remove_extra_whitespaces,
    extra=(),
    normaliser_spec=b"",
    trainer=b"",
):
    """Build a serialised model of random pieces over a small alphabet, with many tied scores for BPE."""
    rng = random.Random(seed)
    texts = {"".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(150)}
    score_levels = 20 if model_type == 2 else 4096
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        *extra,
    ]
    for text in [*"abc▁", *sorted(texts)]:
        pieces.append((text, -rng.randint(1, score_levels) / 256, PieceType.NORMAL))
    entries = (
        encode_field(1, text.encode()) + encode_field(2, score) + encode_field(3, kind)
        for text, score, kind in pieces
    )
    specs = encode_field(2, trainer + encode_field(3, model_type))
    specs += encode_field(
        3, normaliser_spec + encode_field(4, int(remove_extra_whitespaces))
    )
    return b"".join(encode_field(1, entry) for entry in entries) + specs


def assert_matches_library(transducer, processor, texts):
    ids = transducer.encode(pa.array(texts))
    expected = processor.encode(texts)
    assert ids.to_pylist() == expected
    assert transducer.decode(ids).to_pylist() == [
        processor.decode(token_ids) for token_ids in expected
    ]


def test_pretrained_model_matches_sentencepiece_on_random_text(library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]

    def sample_fragment():
        edge_cases = [
            rng.choice(" =-.\n0") * rng.randint(1, 50),
            "▁",
            "😀",
            "<s>",
            "<0x41>",
        ]
        return rng.choice(
            [*rng.sample(pieces, 6), chr(rng.randrange(0x3100)), *edge_cases]
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(12)))
        for _ in range(5000)
    ]
    assert_matches_library(load_transducer(), library, [*texts, "ab" * 10_000])


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_random_models_without_byte_fallback_match_sentencepiece(model_type, squeeze):
    rng = random.Random(2)
    for seed in range(10):
        model = make_random_model(seed, model_type, squeeze)
        texts = [
            "".join(rng.choices("aaabbcc  ?é", k=rng.randrange(30))) for _ in range(200)
        ]
        processor = SentencePieceProcessor(model_proto=model)
        assert_matches_library(Transducer(parse_model(model)), processor, texts)


@pytest.mark.parametrize("squeeze", [False, True])
def test_character_map_normalisation_matches_sentencepiece(squeeze):
    nfkc_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    nfkc_spec = encode_field(2, parse_model(nfkc_proto).character_map)
    byte_pieces = [(f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256)]
    model = make_random_model(
        0, 2, squeeze, byte_pieces, nfkc_spec, trainer=encode_field(35, 1)
    )
    rng = random.Random(3)
    alphabet = [
        *"aAb e\n\tＡﬁ①ｶﾞ㍿é😀",
        *map(chr, (0, 1, 0xA0, 0x301, 0x323, 0x1100, 0x1161)),
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    assert_matches_library(
        Transducer(parse_model(model)), SentencePieceProcessor(model_proto=model), texts
    )


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_user_defined_pieces_are_not_normalised_or_split(model_type, squeeze):
    nfkc_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    nfkc_spec = encode_field(2, parse_model(nfkc_proto).character_map)
    symbols = ["<AB>", "<AB>!", "\n", "[a▁b]", "▁#"]
    user_pieces = [(symbol, 0.0, PieceType.USER_DEFINED) for symbol in symbols]
    rng = random.Random(4)
    alphabet = [*"aAbc  <>!#\n", "<AB>", "<ab>", "[a b]"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(15))) for _ in range(2000)]
    for normaliser_spec in (b"", nfkc_spec):
        model = make_random_model(0, model_type, squeeze, user_pieces, normaliser_spec)
        processor = SentencePieceProcessor(model_proto=model)
        assert_matches_library(Transducer(parse_model(model)), processor, texts)


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="user-defined"):
        parse_model(
            make_random_model(
                0, 1, True, extra=[("<a b>", 0.0, PieceType.USER_DEFINED)]
            )
        )
    with pytest.raises(ValueError, match="unused"):
        parse_model(
            make_random_model(0, 1, True, extra=[("<old>", 0.0, PieceType.UNUSED)])
        )
    with pytest.raises(ValueError, match="unigram and BPE"):
        parse_model(make_random_model(0, 3, True))


def test_query_encodes_and_round_trips_every_document(spark, sample_dir, library):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = sentencepiece_ids(spark, sample_dir).collect()
    assert {row["doc_id"]: row["ids"] for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)


def test_edge_case_rows_round_trip(spark):
    df = make_documents_df(spark, edge_case_documents())
    transducer = load_transducer()
    encoded_df = encode(with_conflicting_columns(df, "ids", "round_trip"), transducer)
    decoded_rows = decode(encoded_df.drop("text"), transducer).collect()
    assert [(row["doc_id"], row["text"]) for row in decoded_rows] == [
        (doc_id, text or "") for doc_id, text in edge_case_documents()
    ]
    assert encode(df.limit(0), transducer).collect() == []


def test_handles_invalid_utf8_and_token_ids(spark, library):
    # Synthetic bytes and token IDs that are deliberately invalid.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert encode(malformed_df, load_transducer()).first()["ids"] == library.encode(
        "a�b"
    )
    rows = [
        (None,),
        ([1, 2],),
        ([-1, None, 10**6],),
        ([library.piece_to_id("<0xFF>")],),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "ids array<int>"), load_transducer()
    )
    assert [row["text"] for row in decoded_df.collect()] == ["", "", " ⁇ " * 3, "�"]
