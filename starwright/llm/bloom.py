"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for every
level up to that one. A lookup probes successive levels until the first miss, so false positives can
raise a count but never lower it. The filter is sharded by key range, and each shard is built
independently and sized for its entries. All bits of one entry lie in the same 64-bit block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starwright.llm.batches import mix64

BITS_PER_ENTRY = 10
_NUM_HASHES = 5
_LEVEL_STRIDE = (
    0x9E3779B97F4A7C15  # a key's entry for level i is hashed from key + i * stride
)
_PROBED_AT_ONCE = (
    2**15
)  # probe batch size, small enough to keep working arrays in the CPU cache
# Level i covers counts from _LEVEL_LOWER_BOUNDS[i] up to, but excluding, the next lower bound.
_LEVEL_LOWER_BOUNDS = np.unique(
    np.append(0, np.ceil(1.5 ** np.arange(100)).astype(np.int64))
)
_LEVEL_COUNTS = (_LEVEL_LOWER_BOUNDS[:-1] + _LEVEL_LOWER_BOUNDS[1:] - 1) / 2


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each unsigned 64-bit key. Shard ids are non-decreasing in the key."""
    return ((keys >> 32) * num_shards >> 32).astype(np.int64)


def shard_runs(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of the keys and the offsets of each shard's keys."""
    shard_ids, starts = np.unique(shard_of(sorted_keys, num_shards), return_index=True)
    return shard_ids, np.append(starts, len(sorted_keys))


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Map each count to its logarithmic level."""
    return _LEVEL_LOWER_BOUNDS.searchsorted(counts, "right") - 1


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return _LEVEL_COUNTS[levels]


def _entries(
    keys: np.ndarray, level: int, blocks: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return each key's block index and bit mask at ``level``. ``blocks`` is the block count."""
    hashes = mix64(keys + level * _LEVEL_STRIDE % 2**64)
    masks = np.zeros_like(hashes)
    for index in range(_NUM_HASHES):
        masks |= 1 << (hashes >> 6 * index & 63)
    return (hashes >> 32) * blocks >> 32, masks


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the blocks of one shard from its keys and their counts."""
    levels = quantise_counts(counts)
    blocks = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 8, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(blocks, *_entries(keys, level, len(blocks)))
    return blocks


class LogFrequencyFilter(NamedTuple):
    """A filter made of concatenated shards. A single shard is a valid filter for its key range."""

    blocks: np.ndarray
    offsets: np.ndarray

    def levels(
        self, keys: np.ndarray, min_levels: np.ndarray | None = None
    ) -> np.ndarray:
        """Look up the level of each key. Absent keys return 0, except for false positives.

        ``min_levels`` is the number of levels known to be inserted for each key. The filter has no
        false negatives, so probing can skip those levels without changing the result.
        """
        levels = (
            np.zeros(len(keys), np.int8)
            if min_levels is None
            else min_levels.astype(np.int8)
        )
        for start in range(0, len(keys), _PROBED_AT_ONCE):
            batch = slice(start, start + _PROBED_AT_ONCE)
            levels[batch] += self._levels_above(keys[batch], levels[batch])
        return levels

    def _levels_above(self, keys: np.ndarray, min_levels: np.ndarray) -> np.ndarray:
        """Count the consecutive levels above ``min_levels`` that match for each key."""
        offsets = self.offsets.astype(np.uint64)
        shard_ids = shard_of(keys, len(offsets) - 1)
        starts, sizes = offsets[shard_ids], np.diff(offsets)[shard_ids]
        keys = keys + min_levels.astype(np.uint64) * _LEVEL_STRIDE
        extra_levels, rows = np.zeros(len(keys), np.int8), np.arange(len(keys))
        for level in range(1, len(_LEVEL_COUNTS)):
            block_indices, masks = _entries(keys, level, sizes)
            blocks = self.blocks[(starts + block_indices).view(np.int64)]
            hits = np.flatnonzero(blocks & masks == masks)
            if not len(hits):
                break
            rows, keys, starts, sizes = (
                array[hits] for array in (rows, keys, starts, sizes)
            )
            extra_levels[rows] = level
        return extra_levels
