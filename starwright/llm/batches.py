"""Helpers for processing a task's texts as flat Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate amount of text a task processes at once. A longer text is never split.
SLICE_BYTES = 2 * 2**20
# A task clears its encoding cache once the cache exceeds this size.
CACHE_BYTES = 48 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Both the JVM and the Python worker hold off-heap copies of a batch, so Spark's default size
    costs an executor hundreds of megabytes. The setting does not affect results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 2 * SLICE_BYTES)


def sanitize_text(column: Column | str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    return docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def slice_bounds(sizes: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose ``sizes`` sum to about ``target_size``."""
    if len(sizes):
        ends = np.cumsum(sizes.to_numpy(), dtype=np.int64)
        splits = np.flatnonzero(np.diff(ends // target_size)) + 1
        yield from (
            slice(*bounds) for bounds in pairwise([0, *splits.tolist(), len(sizes)])
        )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``target_size`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_bounds(pc.binary_length(batch["text"]), target_size):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting flat ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the bijective SplitMix64 finaliser."""
    keys = keys ^ (keys >> 30)
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words: text i has ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedWords:
        """Split texts into words on runs of ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = cls.of(word_lists.values, word_lists.offsets.to_numpy())
        empty_indices = np.flatnonzero(words.codes == words.distinct.index("").as_py())
        offsets = words.offsets - np.searchsorted(empty_indices, words.offsets)
        return cls(words.distinct, np.delete(words.codes, empty_indices), offsets)

    def hashes(self, normalize: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Return a 64-bit hash of every word after applying ``normalize``."""
        words = (
            normalize(self.distinct)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[self.codes]


class WordEncoder:
    """Encodes texts word by word, caching each distinct word's encoding until the cache fills."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, words: TokenizedWords) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._known.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        distinct = words.distinct.cast(pa.large_string())
        cache_indices = np.array(pc.index_in(distinct, self._known).fill_null(-1))
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            new_words = distinct.take(cache_misses)
            cache_indices[cache_misses] = len(self._known) + np.arange(len(new_words))
            self._known = pa.concat_arrays([self._known, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        ids_per_word = self._ids.take(cache_indices[words.codes])
        return to_list_array(
            ids_per_word.offsets.to_numpy()[words.offsets], ids_per_word.values
        )
