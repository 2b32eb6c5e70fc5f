"""Test that packed sequences contain every document token exactly once, with little padding."""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starwright.llm import packing
from starwright.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_harmonic_bins,
    pack_pieces,
    piece_lengths,
)
from starwright.llm.queries import packed_documents, packing_plan, tokenizer_file
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, read_rows, collect_sorted_values


def check_packing_and_get_lengths(
    rows: list, token_ids: dict[int, list[int]]
) -> Counter:
    """Assert that chunks leave no gaps or overlaps in documents or sequences.

    Returns the length of each sequence.
    """
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.start):
        chunk = token_ids[row.doc_id][row.start : row.start + row.length]
        assert (row.start, row.doc_tokens) == (
            doc_lengths[row.doc_id],
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *chunk))
        doc_lengths[row.doc_id] += row.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return sequence_lengths


def test_chunk_lengths_stay_within_padding_tolerance():
    for num_tokens in range(1, 9000):
        lengths = piece_lengths(num_tokens, 4096, 0.02)
        assert sum(lengths) == num_tokens and all(
            4096 % length <= 81 for length in lengths
        )
    assert piece_lengths(7000, 4096, 1) == [4096, 2904]


def test_class_j_bin_holds_j_chunks_and_remaining_chunks_share_bins():
    bins = assign_harmonic_bins(np.array([5, 3, 12, 6, 3, 3, 5, 3, 4, 3]), 12)
    assert bins.tolist() == [1, 2, 0, 1, 2, 2, 3, 2, 3, 3]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(cluster, monkeypatch, name):
    monkeypatch.setattr(packing, "PIECES_PER_WORKER", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(150)),
        generate_text(0, 30_000),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in enumerate(texts)
    }
    chunks_df = chunk_documents(
        make_documents_df(cluster, texts), tokenizer_file(name), 2, capacity=256
    )
    packed_df = pack_pieces(chunks_df, 256)
    sequence_lengths = check_packing_and_get_lengths(packed_df.collect(), token_ids)
    assert_same_rows(packed_df, pack_pieces(chunks_df.repartition(5), 256))

    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, -1, 256).collect()
    }
    reconstructed_ids = defaultdict(list)
    for row in packed_df.orderBy("start").collect():
        reconstructed_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed_ids == token_ids
    for sequence_id, length in sequence_lengths.items():
        assert sequences[sequence_id][length:] == [-1] * (length.bit_count() > 1) * (
            256 - length
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents_df(spark, [None, "", ""], ids=[None, 1, 1])
    assert collect_sorted_values(packing_plan(docs_df), "sequence_id", "offset") == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]
    assert packing_plan(docs_df.limit(0)).count() == 0


def test_query_has_high_packing_efficiency(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = read_rows(small_dir, "documents")
    token_ids = {doc["doc_id"]: [*tokenizer.encode(doc["text"]).ids, 2] for doc in docs}
    sequence_lengths = check_packing_and_get_lengths(
        packed_documents(spark, small_dir).collect(), token_ids
    )
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.985 * 4096 * len(sequence_lengths)
