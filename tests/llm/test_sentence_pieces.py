"""Check the suffix-array tokenizer's encoding and decoding against ``sentencepiece``."""

from __future__ import annotations

import random
import struct
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starwright.llm import batches
from starwright.llm.queries import sentence_piece_ids, tokenizer_file
from starwright.llm.sentence_pieces import decode_pieces, encode_pieces, suffix_array
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import read_rows, settings, collect_sorted_values

# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


def write_synthetic_model(
    output_dir, model_type: int, byte_fallback: bool, extra=()
) -> str:
    """Write a model with many tied scores. For unigram models, "c" occurs only in longer pieces."""
    rng = random.Random(0)
    letters = "abcé" if model_type == UNIGRAM else "abé"
    words = ["".join(word) for size in (2, 3) for word in product(letters, repeat=size)]
    tokens = [
        *"▁abé",
        "▁▁",
        *rng.sample([*words, *(f"▁{word[1:]}" for word in words[:8])], 40),
    ]
    pieces = [("<unk>", 0, UNKNOWN), *extra]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (token, -rng.randint(2, 12) / 2, NORMAL) for token in dict.fromkeys(tokens)
    ]

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    piece_fields = [
        encode_field(
            1,
            encode_field(1, token.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for token, score, piece_type in pieces
    ]
    trainer_spec = encode_field(2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback]))
    normalizer_spec = encode_field(3, bytes([0x20, 0]))  # Preserve extra whitespace
    (output_dir / "pieces.model").write_bytes(
        b"".join([*piece_fields, trainer_spec, normalizer_spec])
    )
    return str(output_dir / "pieces.model")


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.mark.parametrize("alphabet", [1, 2, 5000])
def test_suffix_array_sorts_to_requested_depth(alphabet):
    text = np.random.default_rng(0).integers(alphabet, size=3000)
    prefixes = [tuple(text[start : start + 16]) for start in suffix_array(text, 16)]
    assert prefixes == sorted(
        tuple(text[start : start + 16]) for start in range(len(text))
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, model_path, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32000)
    ]
    texts = ["".join(rng.choices(pieces, k=200)) for _ in range(100)]
    texts += ["".join(rng.choices(" -=ab\n", k=200)) for _ in range(50)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(" " * size + "a" for size in range(40)),
        generate_text(1, 400_000),
    ]
    encoded_df = encode_pieces(make_documents_df(spark, texts), model_path)
    for row in decode_pieces(encoded_df, model_path).collect():
        text = texts[row.doc_id] or ""
        assert (row.ids, row.text, row.round_trip) == (library.encode(text), text, True)


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("model_type", [UNIGRAM, BYTE_PAIR])
def test_each_model_type_matches_sentencepiece(
    spark, tmp_path, model_type, byte_fallback
):
    path = write_synthetic_model(tmp_path, model_type, byte_fallback)
    rng = random.Random(1)
    library = SentencePieceProcessor(model_file=path)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aabbccé 漢", k=size)) for size in range(300)),
    ]
    for row in decode_pieces(
        encode_pieces(make_documents_df(spark, texts), path), path
    ).collect():
        expected = library.encode(texts[row.doc_id] or "")
        assert (row.ids, row.text) == (expected, library.decode(expected))


@pytest.mark.parametrize("piece", [("<sep>", 0, USER_DEFINED), ("a▁b", -1, NORMAL)])
def test_rejects_models_with_unsupported_pieces(spark, tmp_path, piece):
    path = write_synthetic_model(tmp_path, BYTE_PAIR, byte_fallback=True, extra=[piece])
    with pytest.raises(ValueError, match="user-defined|two words"):
        encode_pieces(make_documents_df(spark, ["a"]), path)


def test_full_cache_and_duplicate_rows_do_not_affect_encoding(
    spark, model_path, library, monkeypatch
):
    monkeypatch.setattr(batches, "CACHE_BYTES", 2000)
    texts = [generate_text(seed % 7, 60) for seed in range(30)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_sorted_values(
            encode_pieces(make_documents_df(spark, texts, [None] * 30), model_path),
            "ids",
        )
    assert actual == sorted(library.encode(texts))
    assert encode_pieces(make_documents_df(spark, []), model_path).count() == 0


def test_literal_whitespace_marker_fails_round_trip(spark, model_path):
    assert collect_sorted_values(
        encode_pieces(make_documents_df(spark, ["a▁b"]), model_path), "round_trip"
    ) == [False]


def test_decoding_handles_null_special_and_invalid_ids(spark, model_path, library):
    word_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [None, -1, 10**6, *word_ids],
        [0],
        [200],
        [2],
    ]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    texts = [
        text
        for _, text in collect_sorted_values(
            decode_pieces(ids_df, model_path), "n", "text"
        )
    ]
    assert texts == [None, "", "hello", "hello", library.decode([0]), "\ufffd", ""]


def test_query_matches_sentencepiece(spark, tiny_dir, library):
    docs = read_rows(tiny_dir, "documents")
    expected = sorted((doc["doc_id"], library.encode(doc["text"])) for doc in docs)
    assert (
        collect_sorted_values(sentence_piece_ids(spark, tiny_dir), "doc_id", "ids")
        == expected
    )
