"""Pack tokenised documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece belongs to size class j if it fits into a sequence j times but not j + 1 times, and each
sequence of that class holds exactly j pieces. This needs no search or shared state, so workers pack
independently. Documents are split so that each piece nearly fills a slot of its size class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.llm.batches import (
    to_list_array,
    select_id_and_text,
    lengths_to_offsets,
    positions_within_runs,
    iter_text_slices,
)
from starwright.llm.token_ids import make_text_encoder
from starwright.session import materialize

CAPACITY = 4096
# Each worker leaves about one sequence partly filled, so this also bounds the resulting padding.
PIECES_PER_WORKER = 4096
# Words are looked up in the cache once per slice, so large slices amortise the cost.
_SLICE_BYTES = 8 * 2**20


def piece_lengths(tokens: int, capacity: int, max_waste: float) -> list[int]:
    """Return a document's piece lengths, limiting the padding fraction to ``max_waste``.

    If a remainder would need more padding, split off a piece that exactly fills a slot of the next
    size class.
    """
    lengths = [capacity] * (tokens // capacity)
    remainder = tokens % capacity
    while remainder:
        slots, padding = divmod(capacity, remainder)
        lengths.append(
            remainder if padding <= max_waste * capacity else capacity // (slots + 1)
        )
        remainder -= lengths[-1]
    return lengths


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_waste: float = 0.02,
    keep_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, and split the token ids into pieces.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` (over little-endian 32-bit ids),
    ``doc_tokens`` and, if ``keep_ids`` is set, ``ids``. With ``max_waste=1``, only documents longer
    than ``capacity`` are split. A null or empty text yields only ``end_id``. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_definition = sc.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            encode = encode or make_text_encoder(tokenizer_definition.value)
            encoded = encode(batch["text"])
            sizes = pc.list_value_length(encoded).to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(sizes), end_id
            ).astype("<i4")
            lengths_by_doc = [
                piece_lengths(size + 1, capacity, max_waste) for size in sizes.tolist()
            ]
            doc_indices = np.repeat(
                np.arange(len(lengths_by_doc)), list(map(len, lengths_by_doc))
            )
            bounds = lengths_to_offsets(np.concatenate(lengths_by_doc))
            pieces = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": bounds[:-1] - lengths_to_offsets(sizes + 1)[doc_indices],
                "length": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(piece) for piece in np.split(ids, bounds[1:-1])
                ],
                "doc_tokens": sizes[doc_indices] + 1,
            }
            yield pa.record_batch(
                pieces | ({"ids": to_list_array(bounds, ids)} if keep_ids else {})
            )

    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    texts = select_id_and_text(docs, id_column, text_column)
    return texts.mapInArrow(
        chunk_batches, schema + (", ids array<int>" if keep_ids else "")
    )


def assign_harmonic_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a zero-based bin index for each piece.

    Leftover pieces that cannot fill a bin of their size class (less than one bin per class) are
    packed into additional shared bins using first-fit decreasing.
    """
    order = np.argsort(capacity // lengths, kind="stable")
    classes, counts = np.unique(capacity // lengths, return_counts=True)
    bin_offsets = lengths_to_offsets(counts // classes)
    class_bins = np.repeat(bin_offsets[:-1], counts) + positions_within_runs(
        counts
    ) // np.repeat(classes, counts)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = class_bins
    leftovers = order[class_bins == np.repeat(bin_offsets[1:], counts)]
    remaining_capacity = np.full(len(leftovers), capacity)
    for piece in leftovers[np.argsort(-lengths[leftovers], kind="stable")]:
        first_fit = np.argmax(remaining_capacity >= lengths[piece])
        remaining_capacity[first_fit] -= lengths[piece]
        bins[piece] = bin_offsets[-1] + first_fit
    return bins


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``rows`` rows.

    A worker's input only exceeds that size when a row is heavily duplicated.
    """
    for first_batch in batches:
        buffered = [first_batch]
        while sum(map(len, buffered)) < rows and (batch := next(batches, None)):
            buffered.append(batch)
        yield pa.concat_batches(buffered)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to the pieces from ``chunk_documents``.

    Pieces are hash-partitioned across workers. The hash also randomises the corpus order and breaks
    ties, so the result does not depend on input partitioning or row order. Sequence ids are unique
    but not consecutive. Other columns are preserved, and empty input produces empty output.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    worker_count = max(1, -(-pieces.count() // PIECES_PER_WORKER))

    def pack_group(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = group_key[0].as_py() << 32
        for batch in _coalesce_batches(batches, 2 * PIECES_PER_WORKER):
            piece_batch = pa.RecordBatch.from_struct_array(
                batch.sort_by("draw")["piece"]
            )
            lengths = piece_batch["length"].to_numpy()
            if lengths.max() > capacity:
                raise ValueError(
                    f"A piece of {lengths.max()} ids exceeds the capacity {capacity}"
                )
            bins = assign_harmonic_bins(lengths, capacity)
            order = np.argsort(bins, kind="stable")
            bins = bins[order]
            starts = lengths_to_offsets(lengths[order])[:-1]
            packed = piece_batch.take(order).append_column(
                "sequence_id", pa.array(next_id + bins)
            )
            yield packed.append_column(
                "offset", pa.array(starts - starts[bins.searchsorted(bins)])
            )
            next_id += int(bins[-1]) + 1

    piece_hash = F.xxhash64("doc_id", "start", "ids_crc32")
    keyed = pieces.select(piece_hash.alias("draw"), F.struct("*").alias("piece"))
    keyed = keyed.withColumn("worker", F.pmod("draw", F.lit(worker_count)))
    new_fields = StructType.fromDDL("sequence_id bigint, offset bigint")
    return keyed.groupBy("worker").applyInArrow(
        pack_group, StructType([*pieces.schema, *new_fields])
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, ``ids`` and ordered ``piece_lengths``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = F.flatten("pieces.ids")
    pad_length = F.when(F.bit_count(F.size(ids)) == 1, 0).otherwise(
        capacity - F.size(ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(ids, F.array_repeat(F.lit(pad_id), pad_length)).alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )
