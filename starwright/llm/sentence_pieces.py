"""SentencePiece encoding via suffix-array matching, and decoding.

Each task concatenates a batch's uncached words, builds their suffix array, and finds every piece's
occurrences by binary search. These lattice edges are sorted by position and relaxed.

For a unigram model, the encoding is the path with the highest total score. BPE scores are merge
ranks instead, and the encoding is the unique path in which every two adjacent pieces stay separate
when encoded as a pair, so edge relaxation tests that condition. The ids match the ``sentencepiece``
library's, except where its 32-bit rounding of a unigram score sum decides between two paths.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starwright.llm.batches import (
    WordEncoder,
    TokenizedWords,
    to_list_array,
    flatten_bytes,
    select_id_and_text,
    lengths_to_offsets,
    positions_within_runs,
    slice_bounds,
    iter_text_slices,
)
from starwright.llm.piece_model import SPACE, PieceModel, read_model

_SEPARATOR = "\ud800"  # a lone surrogate, which cannot occur in any text or piece
_MEMO_SLOTS = 1_000_003


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` symbols, using prefix doubling."""
    keys = np.cumsum(np.bincount(text) > 0)[text]
    prefix_len = 1
    while prefix_len < depth:
        if keys.max() >= 2**31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        next_keys = keys << int(keys.max()).bit_length()
        next_keys[:-prefix_len] |= keys[prefix_len:]
        keys, prefix_len = next_keys, 2 * prefix_len
    return np.argsort(keys).astype(np.int32)


class _Encoder:
    """Per-task encoder that caches piece-pair checks. Words are cached by ``WordEncoder``."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._memo = np.full(_MEMO_SLOTS, -1, np.int64)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        vocab_size = len(self._model.lengths)
        pair_keys = left.astype(np.int64) * vocab_size + right
        entries = self._memo[pair_keys % _MEMO_SLOTS]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = new_keys << 1 | self._model.stay_apart(
                *np.divmod(new_keys, vocab_size)
            )
            self._memo[new_keys % _MEMO_SLOTS], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and id of every piece occurrence in ``text``."""
        ids = np.flatnonzero(self._model.lengths).astype(np.int32)
        min_keys = self._model.spellings[ids]
        width = min_keys.shape[1]
        is_padding = np.arange(width) >= self._model.lengths[ids, None]
        max_keys = np.where(is_padding, sys.maxunicode, min_keys)
        order = suffix_array(text, width)
        suffixes = np.ndarray(
            len(text), f"U{width}", np.pad(text, (0, width)), strides=(4,)
        )
        lower = suffixes.searchsorted(
            min_keys.view(suffixes.dtype)[:, 0], "left", order
        )
        counts = (
            suffixes.searchsorted(max_keys.view(suffixes.dtype)[:, 0], "right", order)
            - lower
        )
        return order[
            np.repeat(lower, counts) + positions_within_runs(counts)
        ], np.repeat(ids, counts)

    def _best_path(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end and id of each piece on the best path; unknown characters get id -1."""
        model, (starts, ids) = self._model, self._edges(text)
        lengths = np.append(model.lengths, np.int32(1))
        if model.is_unigram:
            unknown = np.setdiff1d(np.arange(len(text)), starts[lengths[ids] == 1])
            starts = np.append(starts, unknown)
            ids = np.append(ids, np.full(len(unknown), -1))
        ends = starts + lengths[ids]
        # Positions that no edge spans split the text into segments, which are relaxed in lockstep.
        positions = np.arange(len(text) + 1, dtype=np.int32)
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == positions
        relative_ends = ends - np.maximum.accumulate(positions * is_boundary)[starts]
        relative_ends = relative_ends.astype(
            np.min_scalar_type(relative_ends.max(initial=0))
        )
        order = np.argsort(relative_ends, kind="stable")

        last_piece = np.full(len(positions), -1, np.int32)
        best_scores = np.zeros(len(positions))
        for lo, hi in pairwise(
            lengths_to_offsets(np.bincount(relative_ends))[1:].tolist()
        ):
            edges = order[lo:hi]
            start = starts[edges]
            end = ends[edges]
            piece = ids[edges]
            if model.is_unigram:
                path_scores = best_scores[start] + model.scores[piece]
                ranked = np.lexsort(
                    [start, -path_scores, end]
                )  # break ties by longest piece
                selected = ranked[np.diff(end[ranked], prepend=0) > 0]
                best_scores[end[selected]] = (
                    path_scores[selected] * ~is_boundary[end[selected]]
                )
            else:
                selected = is_boundary[start]
                selected[~selected] = self._may_follow(
                    last_piece[start[~selected]], piece[~selected]
                )
            last_piece[end[selected]] = piece[selected]

        is_end = is_boundary.copy()
        cursors = np.flatnonzero(is_boundary[1:] & ~is_boundary[:-1]) + 1
        while len(cursors):
            cursors = cursors - lengths[last_piece[cursors]]
            cursors = cursors[~is_boundary[cursors]]
            is_end[cursors] = True
        return positions[is_end][1:], last_piece[is_end][1:]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Unknown characters fall back to bytes, or to one unknown id per run."""
        joined = _SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        text = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends, ids = self._best_path(text)
        last_chars = text[ends - 1]
        is_separator = last_chars == ord(_SEPARATOR)
        unknown = (ids < 0) & ~is_separator
        counts = (~is_separator).astype(np.int64)
        if len(self._model.byte_ids):
            counts[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], last_chars[unknown], "right"
            )
            utf8_bytes = last_chars[unknown].tobytes().decode("utf-32-le").encode()
            fallback_ids = self._model.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        else:
            counts[1:] -= unknown[1:] & unknown[:-1]
            fallback_ids = self._model.unknown_id
        ids = np.repeat(ids, counts)
        ids[ids < 0] = fallback_ids
        return to_list_array(np.append(0, np.cumsum(counts)[is_separator]), ids)

    def split(self, texts: pa.Array) -> TokenizedWords:
        """Normalise the texts and split before each run of spaces, a boundary no piece spans."""
        data, offsets = flatten_bytes(
            pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        )
        byte0, byte1, byte2 = SPACE.encode()
        spaces = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[spaces[np.diff(spaces, prepend=-4) > 3]] = (
            True
        )
        word_offsets = np.flatnonzero(is_boundary)
        buffers = map(pa.py_buffer, (word_offsets, data))
        words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
        return TokenizedWords.of(words, word_offsets.searchsorted(offsets))


@cache
def _compile_model(serialized: bytes) -> PieceModel:
    """Parse a model and validate the encoding of every piece's text against the library."""
    model = read_model(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    probes = [
        surface.decode(errors="replace") for surface in model.surfaces.to_pylist()
    ]
    probes += [
        left + right + chr(sys.maxunicode) for left, right in pairwise(probes[::20])
    ]
    encoder = _Encoder(model)
    encoded = WordEncoder(encoder.encode_words)(
        encoder.split(pa.array(probes))
    ).to_pylist()
    # Ignore order: permutations of the same pieces tie, and the library's rounding breaks the tie.
    if list(map(sorted, encoded)) != list(
        map(sorted, reference.encode(probes, num_threads=1))
    ):
        raise ValueError(
            "Only unigram and byte-pair models without user-defined symbols will do"
        )
    return model


def _broadcast_arrays(spark: SparkSession, model_path: str) -> Broadcast:
    """Broadcast a ``PieceModel`` (~300 bytes per piece) as a plain tuple, which needs no import."""
    return spark.sparkContext.broadcast(
        tuple(_compile_model(Path(model_path).read_bytes()))
    )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text in full and return ``doc_id``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false if normalisation
    changes the text, a character is unknown and there is no byte fallback, or the text contains the
    model's space symbol U+2581. Null or empty text has no ids. Rows are encoded independently, even
    with a null or duplicate id, and other columns are ignored. Empty input produces empty output.
    No shuffle is required.
    """
    model_broadcast = _broadcast_arrays(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(*model_broadcast.value)
        encoder = _Encoder(model)
        word_encoder = WordEncoder(encoder.encode_words)
        for batch in iter_text_slices(batches):
            ids = word_encoder(encoder.split(batch["text"]))
            round_trip = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    texts = select_id_and_text(docs, id_column, text_column)
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>, round_trip boolean")


def decode_pieces(df: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Decode each list of ids into a ``text`` column, replacing any existing column of that name.

    A null list decodes to null. Null, control and out-of-range ids are skipped, and invalid UTF-8
    bytes become U+FFFD.
    """
    model_broadcast = _broadcast_arrays(df.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        model = PieceModel(*model_broadcast.value)
        slices = slice_bounds(pc.list_value_length(lists))
        return pa.concat_arrays([model.decode(lists[rows]) for rows in slices])

    ids = F.col(ids_column)
    max_id = len(PieceModel(*model_broadcast.value).lengths) - 1
    valid_ids = F.filter(
        F.coalesce(ids, F.array()), lambda piece_id: piece_id.between(0, max_id)
    )
    return df.withColumn("text", F.when(ids.isNotNull(), decode(valid_ids)))
