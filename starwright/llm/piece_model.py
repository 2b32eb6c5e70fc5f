"""Load a SentencePiece model file into the arrays used for encoding and decoding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starwright.llm.batches import flatten_bytes, lengths_to_offsets

SPACE = "▁"
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10


class PieceModel(NamedTuple):
    """A unigram or BPE model stored as arrays, most of which are indexed by piece id.

    ``byte_ids`` is empty without byte fallback. The last entry of ``scores`` is the score of an
    unknown character. The fields from ``pairs`` onward are set for BPE models only. Column i of the
    last three describes a piece's text after i merges: its first symbol, its last symbol, and the
    rank of the next merge, which is infinite once the piece is fully merged.
    """

    serialized: bytes
    surfaces: pa.Array
    opens_word: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray
    spellings: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    pairs: np.ndarray | None = None
    pair_ranks: np.ndarray | None = None
    first_symbols: np.ndarray | None = None
    last_symbols: np.ndarray | None = None
    next_ranks: np.ndarray | None = None

    @property
    def is_unigram(self) -> bool:
        return self.pairs is None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether both pieces are fully merged before any merge crosses their boundary."""
        width = self.next_ranks.shape[1]
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left, right = left * width, right * width
        while len(pending):
            pair_keys = self.last_symbols.take(left).astype(np.int64) * len(
                self.lengths
            )
            pair_keys += self.first_symbols.take(right)
            idx = np.minimum(self.pairs.searchsorted(pair_keys), len(self.pairs) - 1)
            cross_rank = np.where(
                self.pairs[idx] == pair_keys, self.pair_ranks[idx], np.inf
            )
            left_rank = self.next_ranks.take(left)
            right_rank = self.next_ranks.take(right)
            crosses = (cross_rank < left_rank) & (
                cross_rank <= right_rank
            )  # leftmost wins ties
            is_compatible[pending[crosses]] = False
            active = ~crosses & np.isfinite(np.minimum(left_rank, right_rank))
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            left = left[active]
            right = right[active]
            pending = pending[active]
        return is_compatible

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Lists must be non-null and contain only valid ids."""
        ids = id_lists.flatten().to_numpy()
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        # Strip the leading space added during encoding, which is in the first non-empty piece.
        first_pieces = piece_offsets.searchsorted(text_offsets[:-1], "right") - 1
        starts = (
            text_offsets[:-1] + np.append(self.opens_word[ids], False)[first_pieces]
        )
        content = data.tobytes()
        spans = zip(starts.tolist(), text_offsets[1:].tolist())
        return pa.array(
            [content[a:b].decode(errors="replace") for a, b in spans], pa.string()
        )


def _iter_merges(
    piece: str, ranks: dict[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Run BPE on a piece's text, yielding the symbols before each merge and that merge's rank."""
    symbols = list(piece)
    while True:
        pair_ranks = [
            ranks.get(left + right, np.inf) for left, right in pairwise(symbols)
        ]
        best_rank = min(pair_ranks, default=np.inf)
        yield symbols, best_rank
        if best_rank == np.inf:
            return
        pos = pair_ranks.index(best_rank)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _add_merge_tables(model: PieceModel, vocab: dict[str, int]) -> PieceModel:
    """Add the merge tables to a BPE model, whose scores are negated merge ranks."""
    ranks = {piece: -float(model.scores[piece_id]) for piece, piece_id in vocab.items()}
    shape = model.spellings.shape
    lengths = model.lengths.copy()
    first_symbols = np.zeros(shape, np.int32)
    last_symbols = np.zeros(shape, np.int32)
    next_ranks = np.full(shape, np.inf, np.float32)
    pairs = {}
    for piece, piece_id in vocab.items():
        for step, (symbols, rank) in enumerate(_iter_merges(piece, ranks)):
            first_symbols[piece_id, step] = vocab.get(symbols[0], model.unknown_id)
            last_symbols[piece_id, step] = vocab.get(symbols[-1], model.unknown_id)
            next_ranks[piece_id, step] = rank
        if len(symbols) > 1:  # unreachable piece: no input ever merges into it
            lengths[piece_id] = 0
        for split in range(1, len(piece)):
            if piece[:split] in vocab and piece[split:] in vocab:
                pairs[vocab[piece[:split]] * len(lengths) + vocab[piece[split:]]] = (
                    ranks[piece]
                )
    return model._replace(
        lengths=lengths,
        pairs=np.array(sorted(pairs)),
        pair_ranks=np.array([pairs[pair] for pair in sorted(pairs)], np.float32),
        first_symbols=first_symbols,
        last_symbols=last_symbols,
        next_ranks=next_ranks,
    )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library does not expose the type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def read_model(serialized: bytes) -> PieceModel:
    """Parse a serialized model. Raises ``ValueError`` if any piece spans two words."""
    processor = SentencePieceProcessor(model_proto=serialized)
    pieces = processor.id_to_piece(list(range(len(processor))))
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    byte_ids = list(filter(processor.is_byte, byte_ids))
    special = {
        piece_id: b""
        for piece_id in range(len(pieces))
        if processor.is_control(piece_id)
    }
    special |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    special[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    vocab = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if piece_id not in special
    }
    if any(map(re.compile(f"[^{SPACE}]{SPACE}").search, vocab)):
        raise ValueError("The model has pieces that span two words")

    width = max(map(len, vocab))
    surfaces = [
        special.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(pieces)
    ]
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(pieces))]
    )
    model = PieceModel(
        serialized=serialized,
        surfaces=pa.array(surfaces, pa.large_binary()),
        opens_word=np.array([piece.startswith(SPACE) for piece in pieces]),
        unknown_id=processor.unk_id(),
        byte_ids=np.array(byte_ids, np.int32),
        spellings=np.array(pieces, f"U{width}").view(np.uint32).reshape(-1, width),
        lengths=np.array([len(piece) * (piece in vocab) for piece in pieces], np.int32),
        scores=np.append(scores, scores[list(vocab.values())].min() - _UNKNOWN_PENALTY),
    )
    return model if _is_unigram(processor) else _add_merge_tables(model, vocab)
